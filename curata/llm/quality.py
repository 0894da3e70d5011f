"""A quality classifier for texts: a small byte-level convolutional network in NumPy.

A text's bytes are read in overlapping chunks that cover all of it. Learned
filters see each chunk's bytes as embedding vectors, and how far the chunk
repeats itself at each distance up to MAX_LAG bytes. The largest answer of each
filter over all chunks goes into one logistic unit, which gives the probability
of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.llm.common import map_rows

CHUNK, STEP = 32, 16
EMBEDDING, FILTERS, MAX_LAG = 6, 32, 24
#: Bytes that are scored at once, which bounds memory for very long texts.
BLOCK = 1 << 20


def repeats_by_lag(data: np.ndarray, chunks: int) -> np.ndarray:
    """For each chunk and lag, the share of the chunk's bytes that equal the byte so many places before; last the largest."""
    out = np.empty((chunks, MAX_LAG + 1), np.float32)
    same = np.zeros(len(data), np.uint8)
    for lag in range(1, MAX_LAG + 1):
        same[:lag] = 0
        np.equal(data[lag:], data[:-lag], out=same[lag:].view(bool))
        steps = same.reshape(-1, STEP).sum(1, dtype=np.uint8)
        out[:, lag - 1] = steps[:-1] + steps[1:]
    out[:, MAX_LAG] = out[:, :MAX_LAG].max(1)
    return out / CHUNK


class TextNetwork:
    """The network's weights; scores texts and learns by Adam from labelled ones."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = CHUNK * EMBEDDING + MAX_LAG + 1
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, width**-0.5, (width, FILTERS)).astype(np.float32),
            "offsets": np.zeros(FILTERS, np.float32),
            "output": rng.normal(0, FILTERS**-0.5, FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def _blocks(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Padded bytes of a text and its chunks' repeats, block by block; blocks overlap as chunks do."""
        for start in range(0, max(len(text), 1), BLOCK):
            part = text[start:start + BLOCK + CHUNK - STEP]
            size = max(CHUNK, -(-len(part) // STEP) * STEP)
            data = np.frombuffer(part.ljust(size, b"\0"), np.uint8)
            chunks = size // STEP - 1
            yield data, repeats_by_lag(data, chunks)

    def _answers(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """What each filter answers to each chunk."""
        flat, filters = self.weights["embedding"][data], self.weights["filters"]
        windows = np.lib.stride_tricks.as_strided(flat, (len(repeats), CHUNK * EMBEDDING), (flat.strides[0] * STEP, flat.strides[1]))
        return windows @ filters[:CHUNK * EMBEDDING] + repeats @ filters[CHUNK * EMBEDDING:]

    def pooled(self, text: bytes) -> np.ndarray:
        """The largest answer of each filter over the whole text."""
        return np.max([self._answers(*block).max(0) for block in self._blocks(text)], axis=0)

    def score(self, text: bytes) -> float:
        """Probability between 0 and 1 that the text is good."""
        hidden = np.maximum(self.pooled(text) + self.weights["offsets"], 0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.weights["output"] + self.weights["bias"][0], -30, 30))))

    def _strongest(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each filter, its largest answer over all blocks, and the bytes and repeats of the chunk that gives it."""
        value, seen, repeated = np.full(FILTERS, -np.inf, np.float32), np.zeros((FILTERS, CHUNK), np.uint8), np.zeros((FILTERS, MAX_LAG + 1), np.float32)
        for data, repeats in blocks:
            answers = self._answers(data, repeats)
            at = answers.argmax(0)
            own = answers[at, np.arange(FILTERS)]
            better = own > value
            value[better] = own[better]
            seen[better] = data[at[better, None] * STEP + np.arange(CHUNK)]
            repeated[better] = repeats[at[better]]
        return value, seen, repeated

    def _gradients(self, texts: list[list[tuple[np.ndarray, np.ndarray]]], labels: np.ndarray) -> dict[str, np.ndarray]:
        total = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for blocks, label in zip(texts, labels.tolist()):
            value, data, repeats = self._strongest(blocks)  # only the chunks with the largest answers learn
            value += self.weights["offsets"]
            hidden = np.maximum(value, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ self.weights["output"] + self.weights["bias"][0], -30, 30))) - label
            total["output"] += error * hidden
            total["bias"] += error
            back = error * self.weights["output"] * (value > 0)
            total["offsets"] += back
            seen = self.weights["embedding"][data].reshape(FILTERS, -1)
            total["filters"] += np.concatenate([seen, repeats], axis=1).T * back
            np.add.at(total["embedding"], data,
                      (self.weights["filters"][:CHUNK * EMBEDDING].T * back[:, None]).reshape(FILTERS, CHUNK, EMBEDDING))
        return {name: value / len(texts) for name, value in total.items()}

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 32, rate: float = 0.01,
            seed: int = 0) -> None:
        """Learn from whole texts."""
        rng = np.random.default_rng(seed)
        blocks = [list(self._blocks(text)) for text in texts]
        moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in self.weights.items()}
        step, passes = 0, -(-steps * batch // len(texts))
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                rows, step = order[start:start + batch], step + 1
                now = rate * max(1 - step / steps, 0.01)
                for name, slope in self._gradients([blocks[i] for i in rows], labels[rows]).items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    self.weights[name] -= now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)


def _sample(docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int) -> list[Row]:
    """Labelled texts, at most max_rows / 2 from each class and max_bytes / 2 bytes of them.

    The ids are chosen first, by a hash, so only the chosen texts leave the documents.
    """
    spark = docs.sparkSession
    chosen = [tuple(row) for label in (0, 1) for row in labels.where(F.col("quality") == label).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2).collect()]
    ids = spark.createDataFrame(chosen, "doc_id long, quality int")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(ids), "doc_id").withColumn("size", F.length("text"))
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    sizes = found.select("doc_id", "quality", "size").withColumn("before", F.sum("size").over(order) - F.col("size"))
    fitting = sizes.where((F.col("before") + F.col("size") <= max_bytes // 2) | (F.col("before") == 0)).select("doc_id").distinct()
    return found.join(F.broadcast(fitting), "doc_id").orderBy("doc_id", "text").collect()


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 24_000_000,
                        seed: int = 0) -> TextNetwork:
    """Fit the network on the texts of docs (doc_id, text) that labels (doc_id, quality, 0 or 1) mark.

    The sample is bounded: at most max_rows whole texts of max_bytes together, half of
    each from either class, chosen by a hash of doc_id. Texts of any length take part; the
    first of a class does even if it is longer. The output is then set to the class shares
    of all labels. Rows without a label are ignored and a null text is an empty one. With
    no labels of one class the model always answers with the other's label; with none at all, 0.5.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    model = TextNetwork(seed)
    if len(counts) < 2:
        model.weights["output"][:] = 0
        model.weights["bias"][:] = {0: -30.0, 1: 30.0}.get(next(iter(counts), None), 0.0)
        return model
    sample = _sample(docs, labels, max_rows, max_bytes)
    marks = np.array([row.quality for row in sample], np.float32)
    if 0 < marks.sum() < len(marks):
        model.fit([bytes(row.text) for row in sample], marks, seed=seed)
        seen = marks.sum() / (len(marks) - marks.sum())
        model.weights["bias"] += np.float32(np.log(counts[1] / counts[0] / seen))
    return model


def score_quality(docs: DataFrame, model: TextNetwork) -> DataFrame:
    """All columns of docs with score, the probability that the whole text is good (a null text is an empty one)."""

    def score(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (texts,) in batches:
            yield [pa.array([model.score((text.as_py() or "").encode()) for text in texts], pa.float64())]

    return map_rows(docs, [F.col("text")], score, "score double")
