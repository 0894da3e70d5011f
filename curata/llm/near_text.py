"""Near-duplicate texts by MinHash: groups of documents whose sets of word shingles are almost equal.

One pass makes a signature of each set by one-permutation hashing: the hash range
is split into bins and the least hash of each bin kept; an empty bin takes that of
another bin, found along a fixed random path (optimal densification). Bands of the
signature are bucket keys. In each bucket, documents become centres of stars of
candidate pairs, more of them in each round, and only to documents that are not yet
in their group, until the bucket has nothing left to compare. Each pair is confirmed on the
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import Workspace
from curata.llm.components import connected_components

BINS, ROWS = 256, 6
BANDS = BINS // ROWS
SKETCH_LONGS = 16
#: First hash of each bin, and the path of bins that an empty one looks through.
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(56))
_RANDOM = np.random.default_rng(20)
_PATHS = (_RANDOM.integers(0, BINS, (BINS, 1)) + np.arange(BINS) * (2 * _RANDOM.integers(0, BINS // 2, (BINS, 1)) + 1)) % BINS
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                 0xC4CEB9FE1A85EC53], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX[4]
    values = (values ^ (values >> np.uint64(29))) * _MIX[5]
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, words: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of that many words; fewer words are one run.

    Words are parted by ASCII white space, and A-Z are in lower case.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _scramble(runs + single[k:len(single) - size + 1 + k])
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a set that is not empty: one 64-bit number for each band of its signature."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    source = np.arange(BINS)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        source[empty] = _PATHS[empty, filled[_PATHS[empty]].argmax(1)]
    signature = _scramble(shingles[first[source]] + np.arange(BINS, dtype=np.uint64) * _MIX[0])
    bands = signature[:BANDS * ROWS].reshape(BANDS, ROWS)
    return _scramble((bands * _MIX[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 1024 hash classes: whether the set holds an odd number of its members.

    Two sets differ in at least as many members as their sketches differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, prints, bands, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words, hashes)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print binary, bands array<long>, sketch array<long>")


def _may_link(percent: int, one: str, other: str) -> str:
    """SQL condition on two columns or structs with size and sketch: the sets may share percent of their union.

    No link is lost: the smaller of two such sets has at least percent of the larger one's size, and they
    differ in at most (100 - percent) / (100 + percent) of their sizes together, hence sketches do too.
    """
    differing = " + ".join(f"bit_count({one}.sketch[{i}] ^ {other}.sketch[{i}])" for i in range(SKETCH_LONGS))
    return (f"100 * least({one}.size, {other}.size) >= {percent} * greatest({one}.size, {other}.size) "
            f"AND {100 + percent} * ({differing}) <= {100 - percent} * ({one}.size + {other}.size)")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets share at least percent of their union."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (shingle_set(text.as_py(), words, hashes) for text in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that near-duplicate links connect.

    Two documents are linked when their sets of distinct runs of so many words share
    at least percent of their union. Takes doc_id and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles (the set's size), component_id
    (the smallest doc_id reachable) and kept (whether that is the row's own). A text
    without words is linked with nothing. Rows with the same doc_id count as one
    document; a row without a doc_id is kept and has no component_id.

    Documents with equal sets are one class from the start and only its smallest
    doc_id is compared, so thousands of exact copies cost nothing more.
    """
    space = Workspace(docs.sparkSession, "near-text")
    signed = space.store(_signatures(docs, words))
    classes = space.store(signed.where("doc_id IS NOT NULL AND print IS NOT NULL").groupBy("print")
                          .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
                               F.first("sketch").alias("sketch")))
    members = classes.select(F.explode("bands").alias("bucket"), "id", "size")
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = space.store(members.join(shared.select("bucket"), "bucket"))
    # At first each document meets the smallest one of all its buckets only, which settles most groups.
    centres = members.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("centre"))
    pairs = members.join(centres, "bucket").where("id != centre.id").where(_sizes_allow(percent, "size", "centre.size")) \
        .groupBy("id").agg(F.min("centre.id").alias("a")).selectExpr("a", "id AS b")
    prints = classes.select("id", F.struct("size", "sketch").alias("set"))
    compared = space.store(pairs.join(prints.withColumnsRenamed({"id": "a", "set": "set_a"}), "a")
                           .join(prints.withColumnsRenamed({"id": "b", "set": "set_b"}), "b")
                           .where(_may_link(percent, "set_a", "set_b")).select("a", "b"))
    all_links, all_compared = space.store(_confirmed(compared, docs, words, percent)), compared
    groups = connected_components(all_links, space)
    # State of the search: the members of buckets that still hold several groups. Each leaves its bucket once it was
    # a centre there, since it has then been compared with all others.
    several = _with_groups(members, groups).groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high")
    started = space.store(members.join(several.select("bucket"), "bucket", "left_semi").join(prints, "id")
                          .select("bucket", "id", "set"))
    space.drop(members)
    members, stars = started, 1
    while True:
        stars *= 16
        known = _with_groups(members, groups)
        # A bucket is open while its members are in different groups. Its next centres
        # are one from the smallest of these groups and a growing random share of all.
        sizes = known.groupBy("bucket", "component").agg(F.count("id").alias("n"), F.min("id").alias("first"))
        buckets = sizes.groupBy("bucket") \
            .agg(F.count("n").alias("groups"), F.sum("n").alias("open"), F.min(F.struct("n", "first")).alias("least")).where("groups > 1")
        centres = space.store(
            known.join(buckets, "bucket")
            .where(f"id = least.first OR pmod(xxhash64(id, bucket), open) < {stars}")
            .select("bucket", F.col("component").alias("own"), F.col("id").alias("centre"), F.col("set").alias("centre_set")))
        if centres.isEmpty():
            break
        # The join itself tests the sketches, so that only pairs that may be linked become rows.
        pairs = known.join(centres, "bucket").where("component != own").where(_may_link(percent, "set", "centre_set")) \
            .selectExpr("least(id, centre) AS a", "greatest(id, centre) AS b").distinct()
        pairs = space.store(pairs.join(all_compared, ["a", "b"], "left_anti"))
        following = space.store(members.join(centres.select("bucket").distinct(), "bucket", "left_semi")
                                .join(centres.selectExpr("bucket", "centre AS id"), ["bucket", "id"], "left_anti"))
        space.drop(members, centres)
        members = following
        if pairs.isEmpty():
            continue
        found = space.store(_confirmed(pairs, docs, words, percent))
        all_compared = all_compared.union(pairs)
        if not found.isEmpty():
            all_links = all_links.union(found)
            groups = connected_components(all_links, space)
    reached = classes.select("print", "id").join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select("print", F.coalesce("component", "id").alias("component"))
    return signed.join(reached, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """members with the component of each id, its own id if it has no link yet."""
    return members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _sizes_allow(percent: int, one: str, other: str) -> str:
    """Sets can only share so much of their union if the smaller one has at least that share of the larger one."""
    return f"100 * least({one}, {other}) >= {percent} * greatest({one}, {other})"
