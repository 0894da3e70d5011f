"""Passages that documents share, by a sparse suffix array.

Only the suffixes at minimiser positions are kept: places whose run of RUN words
has the least hash of WINDOW neighbouring runs, so that two copies of a passage of
RUN + WINDOW - 1 words or more keep the same places. Places with the same run are
sorted by the words after it, and again by the words before it. No other document
reaches further to that side than a neighbour in that order does. Where the two
neighbours leave a possible passage open, hashes of just those passages decide. Each
match is extended to the left and right on the whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import Workspace
from curata.llm.near_text import _scramble, _WordHashes

RUN, WINDOW = 20, 31
#: Bytes of each word's hash by which the words around a run are sorted and compared.
WORD_BYTES = 4

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_hashes(text: str | None, hashes: dict) -> np.ndarray:
    parts = (text or "").encode().split()
    return np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))


def _powers(base: int, size: int) -> np.ndarray:
    """base to the powers 0 to size - 1, modulo 2^64."""
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A weighted running sum of the words, and the factors that shift a part of it back to the text's start."""
    base = 0x9E3779B97F4A7C15
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)), dtype=np.uint64)])
    return total, _powers(pow(base, -1, 2**64), len(words) + 1)


def _span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words in the ranges [start, end)."""
    total, back = sums
    return _scramble((total[ends] - total[starts]) * back[starts])


def _over_windows(values: np.ndarray, best) -> np.ndarray:
    """best (np.minimum or np.maximum) over every WINDOW neighbouring values, by windows of doubled size."""
    size = 1
    while 2 * size <= WINDOW:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (WINDOW - size)], values[WINDOW - size:])


def suffix_places(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser positions of a text, the hashes of the runs that begin there, and of all words that a passage of min_words around could hold."""
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = total, back = _sums(words)
    runs = _scramble((total[RUN:] - total[:-RUN]) * back[:len(words) - RUN + 1])
    # A run is the least of some window if it equals the largest of the minima around it.
    minima = np.pad(_over_windows(runs, np.minimum), WINDOW - 1)
    places = np.flatnonzero(_over_windows(minima, np.maximum) == runs)
    starts = np.maximum(places + RUN - min_words, 0)
    around = _span_hashes(sums, starts, np.minimum(places + min_words, len(words)))
    return places, runs[places], _scramble(around + (places - starts).astype(np.uint64))


def contexts(words: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the size words before its run, nearest first, and those after it, as WORD_BYTES bytes each."""
    short = _scramble(words).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
    # Rows with the same doc_id may hold a shorter text than the one a place was found in.
    padded = np.pad(short, ((size, size + max(int(places.max()) + RUN - len(words), 0)), (0, 0)))
    steps = np.arange(size)
    before, after = padded[places[:, None] + size - 1 - steps], padded[places[:, None] + size + RUN + steps]
    return before.reshape(len(places), -1), after.reshape(len(places), -1)


def _common_words(one: bytes, other: bytes) -> int:
    """How many words two contexts have in common from their start on."""
    differing = int.from_bytes(one) ^ int.from_bytes(other)
    return (len(one) - (differing.bit_length() + 7) // 8) // WORD_BYTES


def sorted_neighbours(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For sorted rows (side, run, near, far, id, place), the best neighbour of another document.

    Yields side, run, id, place, the words in common on the near and on the far side, and
    the neighbour's id and place; -1 stands for none. At either end of the rows a neighbour
    may lie elsewhere, so there the near side counts as equal and the neighbour as none.
    """
    def matches(segment: list[tuple], before: tuple | None, after: tuple | None, edge: bool) -> Iterator[tuple]:
        around = [row for row in (before, after) if row and row[:2] == segment[0][:2]]
        for side, run, near, far, doc_id, place in segment:
            best = max(((_common_words(near, o[2]), _common_words(far, o[3]), o[4], o[5]) for o in around), default=(-1, -1, -1, -1))
            yield side, run, doc_id, place, *((len(near) // WORD_BYTES, -1, -1, -1) if edge else best)

    before, segment, first = None, [], True
    for _, group in groupby(rows, key=lambda row: (row[0], row[1], row[4])):
        following = list(group)  # the places of one run in one document
        if segment:
            yield from matches(segment, before, following[0], first)
            before, first = segment[-1], False
        segment = following
    if segment:
        yield from matches(segment, before, None, True)


def passages_around(words: np.ndarray, places: np.ndarray, least: np.ndarray, most: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the passages of min_words that begin least to most words before one of the places, and that place."""
    counts = most - least + 1
    held = np.repeat(places, counts)
    starts = held - np.repeat(least, counts) - (np.arange(len(held)) - np.repeat(np.cumsum(counts) - counts, counts))
    fits = (starts >= 0) & (starts + min_words <= len(words))
    starts, held = starts[fits], held[fits]
    # The place within the passage counts, as a run may occur in it twice.
    return _scramble(_span_hashes(_sums(words), starts, starts + min_words) + (held - starts).astype(np.uint64)), held


def _ends(rows: DataFrame, *keys: str) -> DataFrame:
    """For equal keys, the places (id, place) of the smallest and the largest id."""
    return rows.groupBy(*keys).agg(F.min(F.struct("id", "place")).alias("low"), F.max(F.struct("id", "place")).alias("high"))


def _partners(rows: DataFrame, ends: DataFrame, *keys: str) -> DataFrame:
    """Each place of rows with one of another document that has equal keys, if there is any."""
    return rows.join(ends.where("low.id < high.id"), list(keys)).select("id", "place", F.expr("IF(id = low.id, high, low)").alias("other"))


def shared_spans(one: np.ndarray, other: np.ndarray, seeds: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """Word ranges [start, end) of one that other also holds around the seeds, at least min_words long."""
    spans: set[tuple[int, int]] = set()
    reached: dict[int, int] = {}  # by the distance between the two places: where the last match ended
    for a, b in sorted(seeds):
        if reached.get(a - b, -1) > a or a >= len(one) or b >= len(other):
            continue
        size = min(len(one) - a, len(other) - b)
        differs = np.flatnonzero(one[a:a + size] != other[b:b + size])
        end = a + (int(differs[0]) if len(differs) else size)
        size = min(a, b)
        differs = np.flatnonzero(one[a - size:a] != other[b - size:b])
        start = a - size + (int(differs[-1]) + 1 if len(differs) else 0)
        reached[a - b] = end
        if end - start >= min_words:
            spans.add((start, end))
    whole: list[tuple[int, int]] = []  # those that lie in no other one
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not whole or end > whole[-1][1]:
            whole.append((start, end))
    return whole


def find_shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least min_words words (50 or more) that a document shares with another one.

    Words are parted by ASCII white space and compared as they are. Takes doc_id and
    text; other columns are ignored. Returns one row per passage and document that
    was found to hold it too: doc_id, start_char and end_char (code points of the text),
    n_words, other_doc_id. Every copy of a passage gets rows, not every pair of copies.
    Rows without a doc_id or text have no passages; rows with the same doc_id are one
    document, and their common text is not a shared passage.
    """
    if min_words < RUN + WINDOW - 1:
        raise ValueError(f"min_words is {min_words}; copies of fewer than {RUN + WINDOW - 1} words may have no place in common")
    space = Workspace(docs.sparkSession, "passages")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [suffix_places(word_hashes(text.as_py(), hashes), min_words) for text in batch.column(1)]
            if found:
                places, runs, around = map(np.concatenate, zip(*found))
                ids = np.repeat(batch.column(0).to_numpy(), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids), pa.array(places.astype(np.int32))],
                                                 ["run", "around", "id", "place"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for doc_id, held, text in zip(*batch.columns):
                places = held.values.field("place").to_numpy().astype(np.int64)
                sides = contexts(word_hashes(text.as_py(), hashes), places, reach)
                before, after = ([row.tobytes() for row in side] for side in sides)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([0, 1], len(places)).astype(np.int32)), pa.concat_arrays([held.values.field("run")] * 2),
                     pa.array(after + before, pa.binary()), pa.array(before + after, pa.binary()),
                     pa.array(np.full(2 * len(places), doc_id.as_py(), np.int64)), pa.concat_arrays([held.values.field("place")] * 2)],
                    ["side", "run", "near", "far", "id", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(sorted_neighbours(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), met_types)], met_names)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for doc_id, held, text in zip(*batch.columns):
                places, least, most = (held.values.field(name).to_numpy().astype(np.int64) for name in ("place", "least", "most"))
                passage, at = passages_around(word_hashes(text.as_py(), hashes), places, least, most, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(passage.view(np.int64)), pa.array(np.full(len(at), doc_id.as_py(), np.int64)), pa.array(at.astype(np.int32))],
                                                 ["passage", "id", "place"])

    reach = min_words - RUN
    met_names = ["side", "run", "id", "place", "near", "far", "other_id", "other_place"]
    met_types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    every = space.store(texts.mapInArrow(suffixes, "run long, around long, id long, place int"))
    repeated = every.groupBy("run").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    found = space.store(every.join(repeated.select("run"), "run"))
    space.drop(every)
    # Places amid the same words as one of another document are settled by it. The others are sorted, with two of each settled kind.
    kinds = space.store(_ends(found, "run", "around"))
    alone = kinds.where("low.id = high.id").select("run", "around")
    open_runs = alone.select("run").distinct()
    chosen = found.join(alone, ["run", "around"], "left_semi").selectExpr("run", "id", "place", "false AS settled").union(
        kinds.where("low.id < high.id").join(open_runs, "run", "left_semi")
        .select("run", F.explode(F.array("low", "high")).alias("x")).selectExpr("run", "x.id", "x.place", "true AS settled"))
    chosen = space.store(chosen.distinct())
    suffix_rows = space.store(chosen.groupBy("id").agg(F.collect_list(F.struct("run", "place")).alias("held")).join(texts, "id").select("id", "held", "text") \
        .mapInArrow(surroundings, "side int, run long, near binary, far binary, id long, place int"))
    order = ["side", "run", "near", "far", "id", "place"]
    met = space.store(suffix_rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "side int, run long, id long, place int, near int, far int, other_id long, other_place int"))
    # Passages that begin `least` to `most` words before the run may be shared; the neighbours hold them all
    # unless some begin further back than the one after reaches and end further on than the one before does.
    sides = met.groupBy("run", "id", "place").agg(*[F.max(F.when(F.col("side") == side, F.col(value))).alias(f"{value}_{name}")
                                                    for side, name in enumerate(("after", "before")) for value in ("near", "far")])
    sides = space.store(sides.join(chosen, ["run", "id", "place"]).selectExpr(
        "run", "id", "place", f"greatest({reach} - near_after, 0) AS least", "near_before AS most",
        f"NOT settled AND greatest(far_after + 1, {reach} - near_after) <= least(near_before, {reach} - far_before - 1) AS unsure",
        # One neighbour may hold all that both do; then the other one is not needed.
        "CASE WHEN far_after >= near_before THEN 1 WHEN far_before >= near_after THEN 0 ELSE -1 END AS needless"))
    unsure = sides.where("unsure").select("run").distinct()
    held = sides.where("least <= most").join(unsure, "run", "left_semi").groupBy("id") \
        .agg(F.collect_list(F.struct("place", "least", "most")).alias("held")).join(texts, "id").select("id", "held", "text")
    held = space.store(held.mapInArrow(passages, "passage long, id long, place int"))
    met = met.where(f"other_id >= 0 AND near + far >= {reach}").join(sides.select("run", "id", "place", "needless"), ["run", "id", "place"]) \
        .where("side != needless").selectExpr("id", "place", "struct(other_id AS id, other_place AS place) AS other")
    met = met.union(_partners(found, kinds, "run", "around")).union(_partners(held, _ends(held, "passage"), "passage"))
    pairs = space.store(met.selectExpr("least(id, other.id) AS a", "greatest(id, other.id) AS b",
                                       "IF(id < other.id, place, other.place) AS at_a", "IF(id < other.id, other.place, place) AS at_b")
                        .groupBy("a", "b").agg(F.collect_set(F.struct("at_a", "at_b")).alias("seeds")))
    space.drop(found, kinds, chosen, suffix_rows, sides, held)
    both = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b", "seeds"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for a, b, text_a, text_b, seeds in zip(*batch.columns):
                ids, sides = (a.as_py(), b.as_py()), (text_a.as_py(), text_b.as_py())
                words = [word_hashes(text, hashes) for text in sides]
                places = [(s["at_a"], s["at_b"]) for s in seeds.as_py()]
                for me in (0, 1):
                    spans = shared_spans(words[me], words[1 - me], [(pair[me], pair[1 - me]) for pair in places], min_words)
                    if spans:
                        chars = [m.span() for m in _WORD.finditer(sides[me])]
                        rows += [(ids[me], chars[s][0], chars[e - 1][1], e - s, ids[1 - me]) for s, e in spans]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_char", "end_char", "n_words", "other_doc_id"])

    return both.mapInArrow(extend, "doc_id long, start_char long, end_char long, n_words long, other_doc_id long").distinct()
