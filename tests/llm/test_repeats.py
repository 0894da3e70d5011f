import random

from curata.llm.repeats import find_shared_passages


def test_finds_every_copy_of_long_passages_only(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages, want, rows = [fresh(50), fresh(80), fresh(49), fresh(300)], {}, []
    for i in range(60):
        words = fresh(rng.randrange(0, 200))
        for k in rng.sample(range(4), rng.randrange(0, 3)):
            text_before = " ".join(words)
            start = len(text_before) + bool(words)
            words += passages[k] + fresh(rng.randrange(1, 60))
            if k != 2:
                want.setdefault(i, set()).add((start, start + len(" ".join(passages[k]))))
        rows.append((i, " ".join(words), "x"))
    rows += [(None, " ".join(passages[0]), "x"), (90, None, "x"), (91, "", "x"), (92, " ".join(fresh(100)) , "x"), (92, rows[0][1], "x")]
    docs = spark.createDataFrame(rows[:64], "doc_id long, text string, places string")
    got = {}
    for r in find_shared_passages(docs).collect():
        got.setdefault(r.doc_id, set()).add((r.start_char, r.end_char))
        assert r.doc_id != r.other_doc_id
    assert got == want
    assert find_shared_passages(docs.limit(0)).count() == 0


def test_passages_around_a_common_notice(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    notice, before = fresh(40), [fresh(10) for _ in range(8)]
    texts = [fresh(60) + (before[i % 1500] if i % 1500 < 8 else fresh(10)) + notice + fresh(60) for i in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    want = {(i, i + 1500, 50) for i in range(8)} | {(i + 1500, i, 50) for i in range(8)}
    assert {(r.doc_id, r.other_doc_id, r.n_words) for r in find_shared_passages(docs).collect()} == want


def test_passages_around_the_second_place_of_a_run(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want = [], set()
    for pair in range(8):
        phrase, left, right = fresh(44), fresh(3), fresh(3)
        for doc_id in (2 * pair, 2 * pair + 1):
            before = " ".join(fresh(40) + phrase + fresh(40)) + " "
            rows.append((doc_id, before + " ".join(left + phrase + right + fresh(40))))
            want.add((doc_id, len(before), 50))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.start_char, r.n_words) for r in find_shared_passages(docs).collect()} == want


def test_covers_what_comparing_all_passages_finds(spark):
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    bases, docs = [fresh(400) for _ in range(3)], []
    for i in range(120):
        words = list(bases[i % 3])
        for _ in range(rng.randrange(1, 12)):  # edits, which part the copies at other places in each document
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = fresh(rng.randrange(3))
        docs.append(words + (words[100:260] if i % 10 == 0 else []))
    holders = {}
    for i, words in enumerate(docs):
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at:at + 50]), set()).add(i)
    want = {(i, at + k) for i, words in enumerate(docs) for at in range(len(words) - 49) if len(holders[tuple(words[at:at + 50])]) > 1 for k in range(50)}
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string")
    got = set()
    for r in find_shared_passages(table).collect():
        text = " ".join(docs[r.doc_id])
        first = text[:r.start_char].count(" ")
        assert text[r.start_char:r.end_char] in " ".join(docs[r.other_doc_id]) and r.n_words >= 50
        got |= {(r.doc_id, first + k) for k in range(r.n_words)}
    assert got == want


def test_rows_with_the_same_id(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (1, "short"), (1, ""), (2, " ".join(["x"] + words[:150] + ["y"])), (3, " ".join(words[90:] + ["z"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.other_doc_id, r.n_words) for r in find_shared_passages(docs).collect()}
    assert {(1, 2, 150), (2, 1, 150), (1, 3, 110), (3, 1, 110)} <= got
