"""Nearest neighbours of vectors by cosine: a neighbour graph by NN-descent, and greedy search in it.

The graph starts with the best neighbours in small groups of vectors, some with equal
signs in some dimensions and some at random. In each round, every vector introduces its neighbours, and those that list it, to each other by
joins, and each keeps the nearest it has met. A search starts at the query's own
neighbours and always goes on from the nearest vectors that it has found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import Workspace
from curata.llm.components import connected_components

#: Vectors of a group at the start, at most about, and in how many ways they are grouped.
FIRST_GROUP, FIRST_WAYS = 48, 6
#: Shares in which the vectors of a part are counted, so that no task joins a whole part.
SHARES = 64
#: Vectors that are checked against every other one.
AUDITED = 512


def usable_vectors(embeddings: DataFrame, group: str | None = None) -> DataFrame:
    """id, part and the vector in unit length; without null, zero and partly null or non-finite vectors.

    part is the length and the value of the column group, within which vectors are
    compared; rows without a group are left out.
    """
    value = F.col("embedding").cast("array<double>")
    part = F.concat(F.size(value).cast("string"), F.lit(":"), F.col(group).cast("string") if group else F.lit(""))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), part.alias("part"), value.alias("v")).where("id IS NOT NULL AND part IS NOT NULL AND v IS NOT NULL")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = [], []
            for i, vector in enumerate(batch.column(2)):
                if len(vector) and not vector.values.null_count:
                    v = vector.values.to_numpy()
                    largest = np.abs(v).max()
                    if 0 < largest < np.inf:  # neither zero nor infinite, nor not a number
                        v = v / largest
                        kept.append(i)
                        units.append(v / np.sqrt(np.add.reduce(v * v)))
            ends = np.cumsum([0, *map(len, units)])
            vectors = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0), *units])))
            at = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), vectors], ["id", "part", "v"])

    return rows.mapInArrow(scale, "id long, part string, v array<double>")


def _short(vectors: DataFrame) -> DataFrame:
    """Vectors as bytes, one for each number: good enough to find candidates, and light to shuffle.

    signs holds the signs in several sets of dimensions, each as one number, larger sets for more vectors.
    """
    bits = min(40, max(1, (vectors.count() // FIRST_GROUP * 2).bit_length()))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(v.values.to_numpy(zero_copy_only=False)) for v in batch.column(2)]
            codes = [np.rint(v * (127 / np.abs(v).max())).astype(np.int8).tobytes() for v in rows]
            signs = [[int((v[np.arange(way * bits, (way + 1) * bits) % len(v)] > 0) @ (1 << np.arange(bits))) for way in range(FIRST_WAYS)] for v in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(signs, pa.list_(pa.int64()))],
                                             ["id", "part", "code", "signs"])

    return vectors.mapInArrow(shorten, "id long, part string, code binary, signs array<long>")


def _unit(codes: list[bytes]) -> np.ndarray:
    wide = max(map(len, codes))
    rows = np.frombuffer(b"".join(code.ljust(wide, b"\0") for code in codes), np.int8).reshape(len(codes), wide).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _introduced(groups: DataFrame, codes: DataFrame, best: int) -> DataFrame:
    """For the members (pivot, id) of each pivot's group, the nearest other members as (id, other, near)."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, near = [], [], []
            for members in batch.column(0):
                ids = members.values.field("id").to_numpy()
                if len(ids) < 2:
                    continue
                unit = _unit(members.values.field("code").to_pylist())
                cosine = unit @ unit.T
                np.fill_diagonal(cosine, -2)
                count = min(best, len(ids) - 1)
                at = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
                left.append(np.repeat(ids, count))
                right.append(ids[at.ravel()])
                near.append(np.take_along_axis(cosine, at, 1).ravel())
            columns = [np.concatenate(x) if x else np.zeros(0) for x in (left, right, near)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float32()))], ["id", "other", "near"])

    members = groups.join(codes.select("id", "code"), "id").groupBy("pivot").agg(F.collect_list(F.struct("id", "code")).alias("members"))
    return members.select("members").mapInArrow(meet, "id long, other long, near float").where("id != other")


def _nearest(edges: DataFrame, size: int) -> DataFrame:
    best = edges.groupBy("id", "other").agg(F.max("near").alias("near"))
    lists = best.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("near")).alias("far"), "other"))), 1, size).alias("list"))
    return lists.select("id", F.inline("list")).selectExpr("id", "other", "-far AS near")


def neighbour_graph(codes: DataFrame, space: Workspace, size: int = 24, rounds: int = 6) -> DataFrame:
    """About size nearest vectors of the same part for each one, as edges (id, other, near).

    A vector that very many others list is introduced to a random share of them, about
    twice size, in each round; so no group grows with the data. Every vector also starts
    in a group of random ones, so that those whose signs few others have meet the rest.
    """
    alike = codes.select("id", "part", F.posexplode("signs").alias("way", "sign")).select(F.xxhash64("part", "way", "sign").alias("pivot"), "id")
    crowds = alike.groupBy("pivot").agg(F.count("id").alias("n"))
    starts = alike.join(crowds, "pivot").select(F.expr(f"xxhash64(pivot, pmod(xxhash64(id, pivot), 1 + n div {FIRST_GROUP}))").alias("pivot"), "id")
    sizes = codes.groupBy("part").agg(F.count("id").alias("n")).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    mixed = codes.select("id", "part", F.expr(f"cast(pmod(xxhash64(id), {SHARES}) AS int)").alias("share")).join(sizes, ["part", "share"]).select(
        F.expr(f"xxhash64(part, pmod(xxhash64(id, 'mixed'), 1 + n div {FIRST_GROUP}))").alias("pivot"), "id")
    graph = space.store(_nearest(_introduced(starts.union(mixed), codes, size // 2), size))
    for turn in range(rounds):
        listed = graph.groupBy("other").agg(F.count("id").alias("n"))
        back = graph.join(listed, "other").where(F.expr(f"pmod(xxhash64(id, other, {turn}), n) < {size}")).selectExpr("other AS pivot", "id")
        groups = graph.selectExpr("id AS pivot", "other AS id").union(back).union(codes.selectExpr("id AS pivot", "id")).distinct()
        following = space.store(_nearest(graph.union(_introduced(groups, codes, 8)), size))
        space.drop(graph)
        graph = following
    return graph


def _dot(one: str, other: str):
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest_vectors(embeddings: DataFrame, queries: str, count: int = 5, beam: int = 320, step: int = 80) -> DataFrame:
    """The count nearest other vectors by cosine for the rows of embeddings that the condition queries selects.

    Takes vec_id (unique) and embedding; other columns only serve the condition. Returns
    query_id, rank (from 1), vec_id and score, the exact cosine in double precision, ties
    to the smaller vec_id. Null, zero, and partly null or non-finite vectors take no part.
    The search goes on until the nearest beam vectors found have all been asked for their
    neighbours, step of them in each round. Equal vectors are searched for as one, of
    which the smallest ids are ranked.
    """
    space = Workspace(embeddings.sparkSession, "neighbours")
    usable = space.store(usable_vectors(embeddings))
    equal = Window.partitionBy("part", "v").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = space.store(usable.select("*", F.row_number().over(equal).alias("place"), F.min("id").over(equal).alias("first")).where(f"place <= {count + 1}"))
    vectors = copies.where("place = 1").select("id", "part", "v")
    codes = space.store(_short(vectors))
    graph = neighbour_graph(codes, space)
    both = graph.select("id", "other").union(
        graph.join(graph.groupBy("other").agg(F.count("id").alias("n")), "other").where("pmod(xxhash64(id, other), n) < 48").selectExpr("other AS id", "id AS other"))
    links = space.store(both.groupBy("id").agg(F.collect_set("other").alias("next")))
    asked = space.store(embeddings.where(queries).select(F.col("vec_id").cast("long").alias("query")).distinct()
                        .join(usable.withColumnRenamed("id", "query"), "query").join(vectors.withColumnRenamed("id", "start"), ["part", "v"])
                        .join(codes.select(F.col("id").alias("start"), F.col("code").alias("wanted")), "start").select("query", "start", "wanted"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = np.einsum("ij,ij->i", _unit(batch.column(2).to_pylist()), _unit(batch.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(-value, pa.float32())], ["query", "id", "far"])

    # A beam is the nearest vectors found so far, and whether each was asked for its neighbours.
    beams = space.store(asked.select("query", F.array(F.struct(F.lit(-2.0).cast("float").alias("far"), F.col("start").alias("id"), F.lit(False).alias("done"))).alias("beam")))
    while True:
        ahead = beams.select("query", F.explode(F.slice(F.filter("beam", lambda x: ~x["done"]), 1, step)).alias("x")).selectExpr("query", "x.id AS id")
        met = ahead.join(links, "id").groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("met"))
        fresh = (met.join(beams, "query").join(asked, "query")
                 .select("query", "wanted", F.explode(F.array_except("met", "beam.id")).alias("id")).join(codes.select("id", "code"), "id")
                 .select("query", "id", "wanted", "code").mapInArrow(near, "query long, id long, far float"))
        found = fresh.groupBy("query").agg(F.collect_list(F.struct("far", "id", F.lit(False).alias("done"))).alias("found"))
        gone = F.slice(F.filter("beam", lambda x: ~x["done"]), 1, step)["id"]
        marked = beams.withColumn("gone", gone).withColumn("beam", F.transform("beam", lambda x: F.struct(
            x["far"].alias("far"), x["id"].alias("id"), (x["done"] | F.array_contains("gone", x["id"])).alias("done"))))
        beams = space.store(marked.join(found, "query", "left").select("query", F.slice(F.sort_array(
            F.concat("beam", F.coalesce("found", F.slice("beam", 1, 0)))), 1, beam).alias("beam")))
        if beams.where(F.exists("beam", lambda x: ~x["done"])).isEmpty():
            break
    last = F.element_at("beam", F.least(F.size("beam"), F.lit(1 + 8 * count)))["far"]  # all that tie with it are ranked
    exact = (beams.withColumn("last", last).select("query", "last", F.explode("beam").alias("x")).where("x.far <= last").selectExpr("query", "x.id AS first")
             .join(copies.select("first", "id", "v"), "first").where("id != query").join(usable.selectExpr("id AS query", "v AS wanted"), "query")
             .select("query", "id", _dot("v", "wanted").alias("score")))
    ranked = exact.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, count).alias("best"))
    return ranked.select("query", F.posexplode("best").alias("place", "x")).selectExpr(
        "query AS query_id", "place + 1 AS rank", "x.id AS vec_id", "-x.far AS score")


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """id, n and v of the rows of a block."""
    return rows.field("id").to_numpy(), rows.field("n").to_numpy(), np.stack([v.values.to_numpy() for v in rows.field("v")])


def _block_pairs(rows: DataFrame, key: str, space: Workspace, block: int) -> DataFrame:
    """Every two blocks (one, other) of the rows with an equal key, and each block with itself, once."""
    sizes = rows.groupBy(key).agg(F.count("id").alias("size"))
    dealt = rows.join(sizes, key).withColumn("block", F.expr(f"pmod(xxhash64(id), 1 + size div {block})"))
    blocks = space.store(dealt.groupBy(key, "block").agg(F.collect_list(F.struct("id", "n", "v")).alias("rows")))
    return blocks.selectExpr(key, "block AS first", "rows AS one").join(
        blocks.selectExpr(key, "block AS second", "rows AS other"), key).where("first <= second").select("one", "other")


def _joined(pairs: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect what links of at least that cosine connect in two blocks, one for each vector at most."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(*batch.columns):
                (mine, _, v), (others, _, w) = _matrix(one.values), _matrix(other.values)
                ids, both = np.concatenate([mine, others]), np.concatenate([v, w])
                linked = both @ both.T >= least
                root, before = np.arange(len(ids)), None
                while before is None or (root != before).any():
                    before = root
                    root = np.minimum(root, np.where(linked, root, len(ids)).min(1))
                    root = root[root]
                moved = ids != ids[root]
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root][moved])], ["a", "b"])

    return pairs.mapInArrow(join, "a long, b long")


def _links(vectors: DataFrame, codes: DataFrame, space: Workspace, least: float, size: int, block: int) -> DataFrame:
    """Links (a, b) of at least that cosine, enough to connect all vectors that such links connect.

    A list that is full of links may lack others. Of two linked vectors, one list that
    is not full tells of the link, so only vectors with full lists meet again, in longer
    lists, until no list is full or comparing the rest with each other is less work.
    """
    links, left = None, codes
    while True:
        graph = neighbour_graph(left, space, size=size, rounds=7).where(f"near >= {least - 0.02}")
        pairs = graph.join(vectors.select("id", "v"), "id").join(vectors.selectExpr("id AS other", "v AS w"), "other")
        found = pairs.where(_dot("v", "w") >= least).selectExpr("id AS a", "other AS b")
        links = found if links is None else links.union(found)
        full = graph.groupBy("id").agg(F.count("other").alias("n")).where(f"n >= {size}")
        left = space.store(left.join(full, "id", "left_semi"))
        if left.count() <= 64 * size * size:
            break
        size *= 4
    rest = vectors.join(left.select("id"), "id", "left_semi")
    return space.store(links.union(_joined(_block_pairs(rest, "part", space, block), least)))


def _missed_links(vectors: DataFrame, reached: DataFrame, least: float, turn: int) -> DataFrame:
    """Links (a, b) between different groups, from comparing AUDITED of the vectors with all others."""
    placed = vectors.join(reached.withColumnRenamed("node", "id"), "id", "left").select("id", "part", "v", F.coalesce("component", "id").alias("component"))
    by_part: dict[str, list] = {}
    for row in placed.orderBy(F.xxhash64("id", F.lit(turn))).limit(AUDITED).collect():
        by_part.setdefault(row.part, []).append(row)
    asked = {part: (np.array([r.id for r in rows]), np.array([r.component for r in rows]), np.array([r.v for r in rows])) for part, rows in by_part.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            parts = np.array(batch.column(1).to_pylist(), object)
            for part, (queries, groups, wanted) in asked.items():
                at = np.flatnonzero(parts == part)
                if len(at):
                    v = np.stack([batch.column(2)[int(i)].values.to_numpy() for i in at])
                    row, query = np.nonzero((v @ wanted.T >= least) & (components[at][:, None] != groups))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at][row]), pa.array(queries[query])], ["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def group_near_vectors(embeddings: DataFrame, group: str = "label", least: float = 0.98, block: int = 512) -> DataFrame:
    """Groups of vectors that links of at least that cosine connect, within equal values of the column group.

    Takes vec_id (unique), embedding and group. Returns one row per vector: vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id reachable) and kept
    (whether that is its own). Vectors that are null, zero, partly null or non-finite, or
    have no group, are linked with nothing.

    Equal vectors are searched for as one. The neighbour graph finds which vectors belong
    together, and is made anew with longer lists as long as a comparison of some vectors
    with all others finds a link that it missed. Every group found is then compared as a
    whole in blocks, and only counts leave the blocks.
    """
    space = Workspace(embeddings.sparkSession, "near-vectors")
    usable = space.store(usable_vectors(embeddings, group))
    vectors = space.store(usable.groupBy("part", "v").agg(F.min("id").alias("id"), F.count("id").alias("n")).select("id", "part", "v", "n"))
    codes = space.store(_short(vectors))
    linked, size, turn = _links(vectors, codes, space, least, 12, block), 12, 0
    while True:
        reached = space.store(connected_components(linked, space))
        missed = space.store(_missed_links(vectors, reached, least, turn))
        if missed.isEmpty():
            break
        size, turn = 2 * size, turn + 1
        linked = linked.union(missed).union(_links(vectors, codes, space, least, size, block))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for one, other in zip(*batch.columns):
                (mine, n, v), (others, m, w) = _matrix(one.values), _matrix(other.values)
                near = (v @ w.T >= least) & (mine[:, None] != others)
                ids.append(mine)
                links.append(near @ m)
                if mine[0] != others[0]:  # two blocks, which meet only once
                    ids.append(others)
                    links.append(n @ near)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], ["first", "links"])

    members = vectors.join(reached.withColumnRenamed("node", "id"), "id")
    counts = _block_pairs(members, "component", space, block).mapInArrow(count, "first long, links long").groupBy("first").agg(F.sum("links").alias("links"))
    result = (usable.join(vectors.withColumnRenamed("id", "first"), ["part", "v"]).select("id", "first", "n")
              .join(counts, "first", "left").join(reached.withColumnRenamed("node", "first"), "first", "left")
              .select("id", F.expr("n - 1 + coalesce(links, 0)").alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(result, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
