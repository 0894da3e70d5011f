import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curata.llm import packing
from curata.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def library():
    made = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    made.encode_special_tokens = True
    return made


def test_word_ids_equal_the_library(library):
    words = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(1)
    texts = ["", "It's ΑΣ Σ. ΟΔΟΣ", "J̌ǰ K Å İ ß ﬁ", "<|endoftext|> a", "x\u0085y z\u001cq 12,5", "''s 'll"]
    texts += ["".join(rng.choices("aBcé 'S.,!1中\n", k=200)) for _ in range(100)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_cuts_have_the_least_cost():
    rng = random.Random(5)
    for _ in range(200):
        places = np.cumsum([rng.randrange(1, 9) for _ in range(rng.randrange(1, 25))])
        penalties = np.array([rng.choice([0, 1, 5]) for _ in places])
        cost, best = {0: 0}, lambda j: min(cost[i] + 10 - (j - i) for i in cost if j - i <= 10)
        for place, penalty in zip(places.tolist(), penalties.tolist()):
            cost[place] = best(place) + penalty
        cuts = packing.choose_cuts(places, penalties, 10)
        by_place = dict(zip(places.tolist(), penalties.tolist()))
        assert all(0 < b - a <= 10 for a, b in zip([0] + cuts, cuts)) and places[-1] - (cuts or [0])[-1] <= 10
        least = min(c for place, c in cost.items() if place >= places[-1] - 10)
        assert sum(10 - (b - a) + by_place[b] for a, b in zip([0] + cuts, cuts)) == least


def test_tail_is_cut_into_lengths_without_padding():
    assert packing.tail_lengths(0, 4096) == []
    assert packing.tail_lengths(1024, 4096) == [1024]
    assert packing.tail_lengths(4095, 4096) == [4095]
    assert packing.tail_lengths(1536, 4096) == [1024, 512]


def test_every_token_lies_in_one_piece(spark, sf001, library):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(None, "no id"), (-1, None), (-2, ""), (-3, "word " * 30000), (-4, "a. b"), (-4, "a. b")],
                                table.schema)
    docs = table.union(odd).repartition(3)
    pieces = packing.pack_documents(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.token_bytes, "<u4").tolist()
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        if p.doc_id != -4:
            by_doc.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
    assert by_doc.keys() == texts.keys() - {-4}
    for doc_id, parts in by_doc.items():
        want = library.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        assert sum((ids for _, ids, _ in sorted(parts)), []) == want and {n for *_, n in parts} == {len(want)}
        assert [start for start, *_ in sorted(parts)] == np.cumsum([0] + [len(i) for _, i, _ in sorted(parts)])[:-1].tolist()
    padding = total = 0
    for parts in by_sequence.values():
        size = sum(n for _, n in parts)
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist() and size <= 4096
        padding += 4096 - size if size & (size - 1) else 0
        total += size
    assert padding < 0.01 * total


def test_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequences_do_not_depend_on_the_words_remembered(spark):
    docs = spark.createDataFrame([(n, f"word{n % 7} {n}, and more. " * 9) for n in range(40)], "doc_id long, text string").coalesce(1)
    many, few = (packing.pack_documents(docs, length=64, memo_words=size).collect() for size in (1000, 5))
    assert many == few
