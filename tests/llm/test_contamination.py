import random
import re

from curata.llm.contamination import find_benchmark_passages

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def plain(docs, benchmark, window):
    """Compare every place of every document with every window of every item."""
    out = []
    for doc_id, text in docs:
        own, hit, items = words(text), set(), set()
        for item_id, item in benchmark:
            theirs = words(item)
            n = min(window, len(theirs))
            runs = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    items.add(item_id)
        out.append((str(doc_id), len(own), sorted(hit), sorted(items)))
    return sorted(out)


def found_in(spark, docs, benchmark, window=10):
    docs = spark.createDataFrame([(i, t, "n", 5) for i, t in docs], "doc_id long, text string, window string, n_words int")
    items = spark.createDataFrame([(i, t, "n") for i, t in benchmark], "item_id long, text string, length string")
    found, item_sets = find_benchmark_passages(docs, items, window)
    sets = {r.item_set: sorted(r.item_ids) for r in item_sets.collect()}
    out = []
    for row in found.collect():
        hit = [i for span in row.spans or () for i in range(span.start, span.start + span.length)]
        assert len(hit) == len(set(hit))
        out.append((str(row.doc_id), row.n_words, hit, sets.get(row.item_set, [])))
    return sorted(out)


def test_equals_comparing_all_places(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "été", "x1", "Ünder", "\U0001F600"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    benchmark = [(i, text(rng.randrange(10, 25))) for i in range(12)] + [(1, "a b a b"), (20, None), (21, " .,"), (22, "Ünder x1 x1")]
    docs = []
    for i in range(60):
        inner = (rng.choice(benchmark)[1] or "") if i % 3 else ""
        docs.append((i, text(rng.randrange(0, 60)) + " " + inner[rng.randrange(9):] + " " + text(9)))
    docs += [(100, None), (101, ""), (102, "..."), (103, "a " * 500), (None, benchmark[0][1]), (104, benchmark[0][1])]
    assert found_in(spark, docs, benchmark) == plain(docs, benchmark, 10)


def test_repeated_words_and_short_items(spark):
    benchmark = [(1, "ha " * 40), (2, "ho"), (3, "ha ha hi")]
    docs = [(1, "ha " * 300 + "hi"), (2, "ho ho he"), (3, "ha " * 9), (3, "ho"), (3, "ho")]
    assert found_in(spark, docs, benchmark) == plain(docs, benchmark, 10)


def test_very_long_text(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    long = " ".join(f"w{i}" for i in range(200_000))
    [(_, n, hit, items)] = found_in(spark, [(1, f"{long} {passage} {long}")], [(7, f"before {passage} after")])
    assert (n, hit, items) == (400_012, list(range(200_000, 200_012)), [7])


def test_no_rows(spark):
    assert found_in(spark, [], [(1, "a b")]) == []
    assert found_in(spark, [(1, "a b")], []) == [("1", 2, [], [])]
