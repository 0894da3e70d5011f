import math
import random
import re
from collections import Counter

from curata.llm import ranked_search
from curata.llm.ranked_search import rank_documents

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(_LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain(docs, queries, count):
    """Score every document for every query."""
    docs = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    total = sum(n for _, _, n in docs)
    holders = Counter(t for _, own, _ in docs for t in own)
    weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item_id, text in queries:
        scores = []
        for doc_id, own, n in docs:
            m = 75 + 25 * n * len(docs) // total
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if t in own)
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1) if score]
    return sorted(out)


def ranked(spark, docs, queries, count):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    return sorted(tuple(r) for r in rank_documents(docs, queries, count).collect())


def samples():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)] + ["Été", "ÉTÉ", "STRASSE", "naïve", "\U0001F600"]
    text = lambda n: rng.choice([" ", "--", "_"]).join(vocabulary[int(len(vocabulary) * rng.random() ** 4)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 400))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(7, docs[7][1]), (2000, None), (2001, ""), (2002, "-"), (None, text(20))]
    return docs, [(i, text(rng.randrange(1, 60))) for i in range(30)] + [(50, None), (51, " "), (52, "unheard"), (53, docs[7][1])]


def test_equals_scoring_all_pairs(spark):
    docs, queries = samples()
    assert ranked(spark, docs, queries, 5) == plain(docs, queries, 5)


def test_blocks_of_queries_give_the_same(spark, monkeypatch):
    docs, queries = samples()
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 12)
    assert ranked(spark, docs, queries, 20) == plain(docs, queries, 20)


def test_no_rows_and_one_long_text(spark):
    assert ranked(spark, [], [(1, "a")], 20) == []
    assert ranked(spark, [(1, "a")], [], 20) == []
    docs = [(1, "common rare " + "common " * 300_000), (2, "common word"), (3, "another")]
    assert ranked(spark, docs, [(1, "rare common")], 20) == plain(docs, [(1, "rare common")], 20)
