"""Packing tokenized documents into training sequences of a fixed length.

Documents are laid end to end in their stored order. Dynamic programming then
chooses where each sequence ends: at the end of a document, of a sentence or,
at a higher price, inside one, so that padding plus cut penalties is
least. The best start for each possible end is the minimum over a sliding
window, which a monotone queue gives in constant time per place.
"""

from __future__ import annotations

import struct
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curata.llm.common import row_slices, text_pieces, tokenizer_file

#: Cost in tokens of ending a sequence inside a document: after a sentence, or inside one.
SENTENCE_CUT, WORD_CUT = 4, 16
#: Sequences may end inside a sentence at multiples of this many tokens.
WORD_CUT_STEP = 16
END_OF_DOCUMENT = 2
#: Words, with the marks written to them, that a Python worker remembers before it starts afresh.
MEMO_WORDS = 1_200_000

#: The vocabulary's own split pattern.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """A word-wise tokenizer that remembers the ids of whatever stands between blanks.

    No token reaches over a blank, so only what is new is split into words, and the
    library is asked once for each of them.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        with open(path, encoding="utf-8") as source:
            self.definition = source.read()
        self.memo: dict[str, bytes] = {}
        self.memo_words = memo_words
        self.normalizer = self.words = None

    def __getstate__(self):
        return self.__dict__ | {"memo": {}, "normalizer": None, "words": None}

    def _load(self) -> None:
        self.words = Tokenizer.from_str(self.definition)
        self.normalizer = self.words.normalizer
        self.words.normalizer = None
        self.words.encode_special_tokens = True

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token ends a sentence."""
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        return ends

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers, without special tokens."""
        if self.words is None:
            self._load()
        out = []
        for piece in text_pieces(text):
            # The library lower-cases letter by letter; only a capital sigma makes a difference.
            plain = unicodedata.normalize("NFC", piece).lower() if "Σ" not in piece else \
                self.normalizer.normalize_str(piece)
            parts = plain.replace("\n", " ").split(" ")
            if new := set(parts).difference(self.memo):
                if len(self.memo) + len(new) > self.memo_words:
                    self.memo.clear()
                    new = set(parts)
                for part in new:
                    if part.isalpha():
                        self._word_ids(part)
                    else:
                        self.memo[part] = b"".join(map(self._word_ids, _SPLIT.findall(part)))
            out.append(b"".join(map(self.memo.__getitem__, parts)))
        return b"".join(out)

    def _word_ids(self, word: str) -> bytes:
        if word in self.memo:
            return self.memo[word]
        ids = self.words.encode(word, add_special_tokens=False).ids
        self.memo[word] = known = struct.pack(f"<{len(ids)}I", *ids)
        return known


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Places at which sequences end, with the least padding plus penalties; at most length tokens stay after the last.

    places rise from above 0 in steps of at most length; a sequence may start at
    0 or at any of them. The cost of the sequence from i to j is its padding
    length - (j - i) and the penalty of j.
    """
    queue = deque([(0.0, 0, -1)])  # cost up to a start plus its place, the place, its index
    came_from, total = [], int(places[-1])
    least, end = (0.0, -1) if total <= length else (np.inf, -1)
    for index, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist())):
        while queue[0][1] < place - length:
            queue.popleft()
        best, _, start = queue[0]
        came_from.append(start)
        value = best + length + penalty
        if place >= total - length and value - place <= least:
            least, end = value - place, index
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, index))
    cuts = []
    while end >= 0:
        cuts.append(int(places[end]))
        end = came_from[end]
    return cuts[::-1]


def tail_lengths(rest: int, length: int) -> list[int]:
    """How to cut the last tokens of a run: lengths that are powers of two need no padding."""
    parts: list[int] = []
    best, best_cost = [rest] if rest else [], (length - rest) if rest & (rest - 1) else 0
    while rest:
        power = 1 << rest.bit_length() - 1
        parts.append(power)
        rest -= power
        cost = len(parts) * WORD_CUT + ((length - rest) if rest & (rest - 1) else 0)
        if cost < best_cost:
            best, best_cost = parts + [rest] * bool(rest), cost
    return best


class Packer:
    """Packs a run of documents; pieces that fill no sequence yet wait for the next documents."""

    def __init__(self, first_sequence: int, length: int, sentence_ends: np.ndarray):
        self.sequence, self.length, self.sentence_ends = first_sequence, length, sentence_ends
        self.waiting: list[tuple[int | None, int, int, np.ndarray]] = []

    def add(self, docs: list[tuple[int | None, np.ndarray]], last: bool = False) -> list[tuple]:
        """Pieces (doc_id, start, ids as bytes, doc_tokens, sequence_id, offset) of the sequences now complete."""
        runs = self.waiting + [(doc_id, len(ids), 0, ids) for doc_id, ids in docs]
        if not runs:
            return []
        ids = np.concatenate([run[3] for run in runs])
        ends = np.cumsum([len(run[3]) for run in runs])
        cuts = self._cuts(ids, ends)
        stop = cuts[-1] if cuts else 0
        if last:
            cuts += (np.cumsum(tail_lengths(int(ends[-1]) - stop, self.length), dtype=int) + stop).tolist()
            stop = int(ends[-1])
        edges = np.unique(np.concatenate([[0], ends[ends < stop], cuts])).astype(np.int64)
        owner = np.searchsorted(ends, edges[:-1], side="right")
        window = np.searchsorted(cuts, edges[:-1], side="right")
        opens, begins = np.concatenate([[0], cuts]), np.concatenate([[0], ends])
        pieces = []
        for a, b, run, seq in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(), window.tolist()):
            doc_id, total, start, _ = runs[run]
            pieces.append((doc_id, start + a - int(begins[run]), ids[a:b].tobytes(), total,
                           self.sequence + seq, a - int(opens[seq])))
        self.sequence += len(cuts)
        keep = int(np.searchsorted(ends, stop, side="right"))
        self.waiting = [(doc_id, total, start + (skip := max(0, stop - int(begins[keep + i]))), rest[skip:])
                        for i, (doc_id, total, start, rest) in enumerate(runs[keep:])]
        return pieces

    def _cuts(self, ids: np.ndarray, ends: np.ndarray) -> list[int]:
        penalty = np.full(len(ids) + 1, np.inf)
        penalty[WORD_CUT_STEP::WORD_CUT_STEP] = WORD_CUT
        penalty[np.flatnonzero(self.sentence_ends[ids]) + 1] = SENTENCE_CUT
        penalty[ends] = 0
        places = np.flatnonzero(np.isfinite(penalty[1:])) + 1
        return choose_cuts(places, penalty[places], self.length)


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, length: int = 4096,
                   memo_words: int = MEMO_WORDS) -> DataFrame:
    """Sequences of at most length tokens from all documents, as their pieces.

    Takes doc_id and text; other columns are ignored. A document's tokens are its
    text's ids (a null or empty text has none) and the id 2. Returns one row per
    piece: doc_id, start (the document's tokens before it), token_bytes (its ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    (the place in that sequence). Repeated rows are packed each.

    Every input partition is packed on its own, in stored order, without a shuffle.
    Sequences are to be padded to length, unless they hold a power of two of tokens;
    the end of a partition is cut into such lengths where that saves padding.

    Fewer memo_words take less memory and more time: at the default a worker needs some 400 MB for them.
    """
    tokenizer = WordTokenizer(vocabulary_path or tokenizer_file("word_bpe_49k.json"), memo_words)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, tokenizer.sentence_ends()))
    names = ["doc_id", "start", "token_bytes", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    stop = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sentence_ends = shared.value
        packer = Packer(TaskContext.get().partitionId() << 33, length, sentence_ends)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if pieces else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in row_slices(text or "" for text in texts):
                yield rows(packer.add([(doc_ids[i], np.frombuffer(words.encode(texts[i] or "") + stop, "<u4"))
                                       for i in range(start, end)]))
        yield rows(packer.add([], last=True))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, token_bytes binary, doc_tokens long, sequence_id long, offset long")
