"""Ranked lexical search of a set of queries over all documents, by hashed max-sketches.

A document's impacts (what each term adds to a score) are folded into a short vector that
keeps the largest impact of all terms with the same hash. Looking up a query's terms there
gives an upper bound of its score. Documents are then scored exactly in descending order of
their bounds, until no bound reaches the last of the best scores found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.llm.common import Workspace

#: Coordinates of a document's sketch.
WIDTH = 1024
#: Queries and terms (with repeats) that are searched for at once, on average; more are searched for in blocks.
BLOCK_QUERIES, BLOCK_TERMS = 1_000, 200_000
#: Documents whose sketches a task holds at once.
_SLICE = 2_000

#: Lower case for A-Z and a blank for every other ASCII character but a-z and digits.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII, only A-Z in lower case."""
    return text.translate(_FOLD).split()


class Queries:
    """A block of queries as numbers: the vocabulary, each query's terms and the lookup matrix for sketches."""

    def __init__(self, texts: list[list[str]]):
        counts = [Counter(term for text in own for term in terms_of(text.encode())) for own in texts]
        self.vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.vocabulary[t] for t in own], np.int64) for own in counts]
        self.repeats = [np.array(list(own.values()), np.int64) for own in counts]
        self.places = np.array([crc32(term) % WIDTH for term in self.vocabulary], np.int64)
        self.lookups = np.zeros((WIDTH, len(texts)))
        for i, (terms, repeats) in enumerate(zip(self.terms, self.repeats)):
            np.add.at(self.lookups[:, i], self.places[terms], repeats)


class Best:
    """The best documents found so far for each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.count]
        order = order[scores[order] > 0]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.count:
            self.least[query] = scores[order[-1]]


def search_slice(queries: Queries, best: Best, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
    """Update best with some documents: their ids, numbers of distinct terms, and all terms and impacts in a row."""
    owner = np.repeat(np.arange(len(ids)), sizes)
    sketches = np.zeros(len(ids) * WIDTH)
    np.maximum.at(sketches, owner * WIDTH + queries.places[terms], impacts)
    bounds = sketches.reshape(-1, WIDTH) @ queries.lookups
    starts = np.cumsum(sizes) - sizes
    repeats = np.zeros(len(queries.vocabulary), np.int64)
    for query in np.flatnonzero(bounds.max(axis=0) >= best.least):
        own = bounds[:, query]
        left = np.flatnonzero(own >= best.least[query])
        left = left[np.argsort(-own[left], kind="stable")]
        repeats[queries.terms[query]] = queries.repeats[query]
        done, step = 0, 2 * best.count
        while done < len(left) and own[left[done]] >= best.least[query]:
            some = left[done:done + step]
            lengths = sizes[some]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(starts[some] - ends + lengths, lengths)
            sums = np.append(0, np.cumsum(repeats[terms[at]] * impacts[at]))
            best.add(query, sums[ends] - sums[ends - lengths], ids[some])
            done, step = done + step, step * 2
        repeats[queries.terms[query]] = 0


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, n (its terms with repeats), terms and counts (those in vocabulary)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                if words:
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(index, "doc_id long, n long, terms array<int>, counts array<int>")


def _search_block(space: Workspace, docs: DataFrame, texts: list[list[str]], count: int) -> DataFrame:
    """The best documents of each query within each task's share of docs: query (its place in texts), doc_id, score."""
    queries = Queries(texts)
    index = space.store(_index(docs, queries.vocabulary))
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    n_docs, n_terms = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = Best(len(queries.terms), count)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                ids, lengths, terms, counts = batch.slice(start, _SLICE).columns
                sizes = np.diff(terms.offsets.to_numpy())
                terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                spread = 75 + 25 * lengths.to_numpy() * n_docs // n_terms
                impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(spread, sizes)))
                search_slice(queries, best, ids.to_numpy(), sizes, terms, impacts)
        found = np.repeat(np.arange(len(best.ids)), [len(ids) for ids in best.ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(np.concatenate([*best.ids, np.empty(0, np.int64)]), pa.int64()),
             pa.array(np.concatenate([*best.scores, np.empty(0, np.int64)]), pa.int64())], ["query", "doc_id", "score"])

    return index.where("size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The count documents with the highest scores for each query.

    Takes docs (doc_id, text) and queries (item_id, text); other columns play no part. Returns
    item_id, rank (from 1), doc_id and score, in whole numbers. Only scores above 0 are listed,
    equal ones by ascending doc_id. The score is BM25's: rare terms weigh more, repeats add less
    and less, and long documents gain less from a term (k1 is 1.2 and b a quarter). Statistics
    cover all documents with a term.

    Null and wordless texts find nothing and are not found. Rows of docs without a doc_id are
    left out; rows with the same doc_id are documents of their own. Distinct texts of one
    item_id are one query.

    Each task keeps its best documents per query only, so what is sorted in the end is bounded by
    tasks x queries x count. Queries come to the driver in blocks of bounded size.
    """
    space = Workspace(docs.sparkSession, "search")
    items = space.store(queries.where("text IS NOT NULL").groupBy("item_id").agg(F.collect_set("text").alias("texts")))
    size = items.agg(F.count("texts"), F.coalesce(F.sum(F.aggregate("texts", F.lit(0), lambda n, t: n + F.length(t))), F.lit(0))).first()
    blocks = max(math.ceil(size[0] / BLOCK_QUERIES), math.ceil(size[1] / 6 / BLOCK_TERMS), 1)
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                                  f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = _search_block(space, docs, [sorted(r.texts) for r in own], count).join(names, "query")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
