"""Byte-level BPE encoding and decoding of whole documents.

Encoding looks words (the matches of the split pattern) up in two tiers. A
minimal perfect hash over the vocabulary resolves words that are tokens
themselves; the others are merged pair by pair, lowest rank first, with a heap
over a linked list of their bytes, in O(n log n) for a word of n bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import row_slices, text_pieces, tokenizer_file

#: The split pattern that belongs to the vocabulary's ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(PATTERN)

#: Words that a Python worker remembers before it starts afresh.
MEMO_WORDS = 700_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in rank order; each line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    tokens = [token for _, token in sorted(ranked)]
    if [rank for rank, _ in sorted(ranked)] != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks are not the numbers from 0 without gaps")
    return tokens


class PerfectHash:
    """A minimal perfect hash of a fixed list of distinct keys: key i of n has a slot of its own in 0..n-1.

    Level by level, keys that are alone at their position of a table get the
    next free slots, and the others move on to a smaller table.
    """

    def __init__(self, keys: list[bytes], spread: float = 2.0):
        hashes = self._hash(keys)
        if len(np.unique(hashes)) != len(keys):
            raise ValueError("keys are repeated")
        self.levels: list[np.ndarray] = []
        left, order = np.arange(len(keys)), []
        while len(left):
            size = int(len(left) * spread) + 1
            at = self._position(hashes[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            level = np.full(size, -1, np.int32)
            level[at[alone]] = np.arange(alone.sum()) + sum(map(len, order))
            self.levels.append(level)
            order.append(left[alone])
            left = left[~alone]
        self.index = np.concatenate(order) if order else np.zeros(0, np.int64)
        self.keys = keys

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    @staticmethod
    def _position(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(2 * (level * 0x9E3779B97F4A7C1 + 0x5851F42D4C957F2D) + 1 & 2**64 - 1)
        return ((mixed >> np.uint64(17)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The position of each key in the list that was hashed, -1 for keys outside it."""
        found = np.full(len(keys), -1, np.int64)
        hashes, left = self._hash(keys), np.arange(len(keys))
        for k, level in enumerate(self.levels):
            slots = level[self._position(hashes[left], k, len(level))]
            found[left[slots >= 0]] = self.index[slots[slots >= 0]]
            left = left[slots < 0]
        known = self.keys
        return np.fromiter((i if i >= 0 and known[i] == key else -1 for i, key in zip(found.tolist(), keys)),
                           np.int64, len(keys))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: adjacent parts merge while their union is a token, lowest rank first, then leftmost."""
    n = len(word)
    after = list(range(1, n + 1)) + [n]  # where the part at this place ends, 0 once it was merged into another
    before = list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if not middle or middle >= end or after[middle] != end:
            continue  # one of the two parts has changed since
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
            if (rank := ranks.get(word[start:after[end]])) is not None:
                heapq.heappush(heap, (rank, start, after[end]))
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heapq.heappush(heap, (rank, before[start], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Encodes texts with one vocabulary; remembers the words it has met.

    Sent to executors as a broadcast value, it lives as long as a Python worker,
    so that later tasks find the words of earlier ones.
    """

    def __init__(self, tokens: list[bytes], memo_words: int = MEMO_WORDS):
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.memo: dict[str, bytes] = {}
        self.memo_words = memo_words

    def _learn(self, words: set[str]) -> None:
        if len(self.memo) + len(words) > self.memo_words:
            self.memo.clear()
        new = [word for word in words if word not in self.memo]
        raw = [word.encode() for word in new]
        for word, key, rank in zip(new, raw, self.whole.find(raw).tolist()):
            self.memo[word] = np.array([rank] if rank >= 0 else merge_word(key, self.ranks), "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian 32-bit integers."""
        out = []
        for piece in text_pieces(text):
            words = _SPLIT.findall(piece)
            if new := set(words).difference(self.memo):
                self._learn(new if len(self.memo) + len(new) <= self.memo_words else set(words))
            out.append(b"".join(map(self.memo.__getitem__, words)))
        return b"".join(out)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document.

    Takes doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, ids array<int>. A null or empty text has no ids; repeated rows
    are encoded each. Special tokens' names in a text are ordinary text.
    The vocabulary file (read once, on the driver) is the only thing broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        Encoder(read_ranks(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken"))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in row_slices(text or "" for text in texts):
                parts = [encoder.encode(text or "") for text in texts[start:end]]
                ends = np.cumsum([0] + [len(part) // 4 for part in parts])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(parts), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Bytes of every row of token ids, the inverse of encode_documents.

    Takes doc_id and ids; returns doc_id, ids and decoded (binary). Null ids
    decode to no bytes; an id outside the vocabulary fails the job.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(tokens.value, object)
        for batch in batches:
            column = batch.column(1)
            texts = [b"" if ids.values is None else b"".join(table[ids.values.to_numpy(zero_copy_only=False)])
                     for ids in column]
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary")
