"""The tree of conversation prefixes, to see which openings conversations share and what caching them saves.

Totals of subtrees are passed upwards in one pass over the nodes, deepest first: each node sends its
totals to its parent through a priority queue that is ordered like the nodes. The tree is cut into
shards, subtrees that few conversations pass through, which tasks process side by side; the nodes
above them follow once the shards' totals are known.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import Workspace

#: Messages that a queue holds in memory; more are spilled.
QUEUE_LIMIT = 1_000_000
#: Conversation ids that are joined into one text before a node's digest is taken.
_CHUNK_IDS = 10_000

_ROOT = bytes(16)
_PREFIXES = "node binary, parent binary, depth int, chars long, conv_id long, ends boolean"
_TOTALS = ("node binary, parent binary, conv_id long, depth int, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_chars long")


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [field.split() for field in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


class SpillingQueue:
    """A priority queue of tuples; past limit entries, all are written as a sorted run to a scratch file.

    A scratch file has no name and belongs to its task alone, like the files that Spark's own sorts spill.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for waiting in sorted(self.heap):
                pickle.dump(waiting, file)
            file.seek(0)
            self.heap = []
            heapq.heappush(self.runs, (pickle.load(file), len(self.runs), file))

    def peek(self) -> tuple | None:
        heads = self.heap[:1] + [run[0] for run in self.runs[:1]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] < self.runs[0][0]:
            return heapq.heappop(self.heap)
        entry, number, file = self.runs[0]
        try:
            heapq.heapreplace(self.runs, (pickle.load(file), number, file))
        except EOFError:
            heapq.heappop(self.runs)
            file.close()
        return entry


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included; only hashes of the turns are shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.md5(role), text))).alias("words"),
                          F.length(text).cast("long").alias("chars"), "is_turn")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list | None = None
        for batch in batches:
            out = []
            for conv_id, words, chars, is_turn in _rows(batch):
                if last is None or last[4] != conv_id:
                    if last:
                        out.append(tuple(last))
                    last = [_ROOT, None, 0, 0, conv_id, True]
                if is_turn:
                    out.append((*last[:5], False))
                    last = [xxhash.xxh3_128_digest(last[0] + words), last[0], last[2] + 1, chars, conv_id, True]
            yield _batch(out, _PREFIXES)
        if last:
            yield _batch([tuple(last)], _PREFIXES)

    ordered = hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "words")
    return ordered.select("conv_id", "words", "chars", "is_turn").mapInArrow(chain, _PREFIXES)


def _pass_totals(nodes: DataFrame, limit: int) -> DataFrame:
    """Totals of every node's subtree, shard by shard.

    nodes has node, parent, conv_id, depth, n_convs, chars, shard (the node at its top) and what
    other shards found below the node: children, leaves, saved. The parent of a shard's top lies in
    no shard of nodes; its parent_conv_id stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(limit)
        for batch in batches:
            out = []
            for node, parent, conv_id, depth, n_convs, chars, shard, children, leaves, saved in _rows(batch):
                saved += (n_convs - 1) * chars
                while (message := queue.peek()) and message[:2] == (-depth, node):
                    _, _, child, child_conv, *totals = queue.pop()
                    children, leaves, saved = children + 1, leaves + totals[2], saved + totals[3]
                    out.append((child, node, child_conv, depth + 1, conv_id, *totals))
                totals = (n_convs, children, leaves or 1, saved)
                if node == shard:
                    out.append((node, parent, conv_id, depth, None, *totals))
                else:
                    queue.push((1 - depth, parent, node, conv_id, *totals))
            yield _batch(out, _TOTALS)

    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.select("node", "parent", "conv_id", "depth", "n_convs", "chars", "shard", "children", "leaves",
                          "saved").mapInArrow(run, _TOTALS)


def build_prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      queue_limit: int = QUEUE_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations' prefixes.

    Takes turns (conv_id, turn, role, text), ordered by turn with null first; turns of one place are
    ordered by their hashes. Null roles and texts count as empty, rows without a conv_id are left
    out, and other columns play no part. conversations may list more conv_ids, of conversations without turns.

    A node is a sequence of turns (role and text) with which conversations start. Returns two tables:

    - nodes: node (a key), conv_id (the smallest conversation through it), depth (its number of
      turns), parent_conv_id (its parent's conv_id; null for the root), n_convs (conversations
      through it), n_children, n_leaves (of its subtree) and saved_chars: characters of its
      subtree's turns that need no second look if each node is read once for all its conversations.
    - ends: node and conv_id of every conversation that ends there.

    No conversations give no nodes. Subtrees with at most the square root of all conversations are
    shards, so both their sizes and the number of nodes above them grow with that root only. The turns
    of one conversation are read as one stream.
    """
    space = Workspace(turns.sparkSession, "prefix-tree")
    source = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("is_turn"))
    if conversations is not None:
        source = source.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), True)
    prefixes = space.store(_prefixes(source.where("conv_id IS NOT NULL")))
    nodes = space.store(prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")))
    total = nodes.agg(F.coalesce(F.max("n_convs"), F.lit(0))).first()[0]
    nodes = nodes.withColumn("is_upper", (F.col("n_convs") > math.isqrt(total)) | (F.col("depth") == 0))
    upper = space.store(nodes.where("is_upper"))

    inner = upper.select("node")
    entries = (prefixes.join(inner.withColumnRenamed("node", "parent"), "parent").join(inner, "node", "left_anti")
               .select("conv_id", F.col("node").alias("shard")))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    lower = space.store(_pass_totals(nodes.where("NOT is_upper").join(entries, "conv_id").select("*", *nothing), queue_limit))
    below = lower.where("parent_conv_id IS NULL").groupBy("parent").agg(
        F.count("node").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_chars").alias("saved"))
    top = upper.join(below.withColumnRenamed("parent", "node"), "node", "left").na.fill(0, ["children", "leaves", "saved"])
    top = _pass_totals(top.withColumn("shard", F.lit(_ROOT)), queue_limit)

    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    totals = (lower.join(parents, "parent", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")).drop("upper_conv_id")
              .unionByName(top).drop("parent"))
    return totals, prefixes.where("ends").select("node", "conv_id")


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of each node's conv_ids as comma-joined decimals in ascending order: node, digest.

    The ids are sorted over all tasks and joined into chunks first, so a node where very many conversations
    end is a short stream of chunks for the task that digests it.
    """
    chunks, digests = "node binary, first long, ids string", "node binary, digest string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            out = []
            for own, conv_id in _rows(batch):
                if ids and (own != node or len(ids) == _CHUNK_IDS):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = own
                ids.append(conv_id)
            yield _batch(out, chunks)
        if ids:
            yield _batch([(node, ids[0], ",".join(map(str, ids)))], chunks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for own, _, ids in _rows(batch):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        out.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(out, digests)
        if state:
            yield _batch([(node, state.hexdigest())], digests)

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, chunks)
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, digests)
