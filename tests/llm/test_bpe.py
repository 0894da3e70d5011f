import random

import pytest
import tiktoken

from curata.llm import bpe
from curata.llm.common import text_pieces, tokenizer_file


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                             special_tokens={})


ODD = [None, "", " ", "\n\n  a b \t", "it's they'LL 12345 éè 中文\U0001f600!!", "a" * 5000,
       "ab" * 3000, "<|endoftext|> x", "é\u0000﻿ ‮", "word " * 2000]


def test_perfect_hash_gives_every_key_its_own_slot(tokens):
    table = bpe.PerfectHash(tokens)
    assert sorted(table.index.tolist()) == list(range(len(tokens)))
    assert table.find(tokens).tolist() == list(range(len(tokens)))
    assert table.find([b"\xff\xfe\xfd no token", b""]).tolist() == [-1, -1]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(7)
    letters = "aeiounrst  '.,\néßпр中1 "
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, None, 1), (None, "no id", 2)],
                                 "doc_id long, text string, ids long")
    rows = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_long_texts_are_cut_where_no_word_crosses(library, tokens):
    text = "The cat's  dog \n ran, 12 times. " * 50
    assert "".join(text_pieces(text, 37)) == text
    assert sum((library.encode_ordinary(p) for p in text_pieces(text, 37)), []) == library.encode_ordinary(text)


def test_memory_of_words_starts_afresh_when_full(library, tokens):
    encoder = bpe.Encoder(tokens, memo_words=3)
    for text in ("one two three four five six", "one seven", "two three"):
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs)).count() == 0
