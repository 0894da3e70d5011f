import random

import numpy as np

from curata.llm.near_text import group_near_duplicates, parity_sketch


def plain_groups(rows, words, percent):
    """Every pair compared, and the smallest id reachable over the links."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text in rows:
        parts = (text or "").translate(lower).encode().split()
        size = min(words, len(parts))
        sets[doc_id] = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
    group = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
        if not changed:
            break
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(200)}" for _ in range(60)] for _ in range(4)]
    rows = []
    for i in range(90):
        text = list(base[i % 4])
        for _ in range(rng.randrange(0, 7)):
            text[rng.randrange(60)] = f"X{rng.randrange(300)}"
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE\t"), (205, "one two"), (206, "é x"), (207, "É x"), (208, "a b " * 20000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, bucket string, id int")
    for words in (2, 5):
        got = sorted(map(tuple, group_near_duplicates(docs, words=words).collect()))
        assert got == plain_groups(rows, words, 80)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in group_near_duplicates(docs).collect())
    assert [g[0] for g in got] == [0, 0, 1, 1, 2] and got[2:] == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert got[:2] == [(0, 0, True)] * 2
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_never_differ_more_than_the_sets():
    random = np.random.default_rng(3)
    for size, changed in ((1, 0), (1, 1), (40, 5), (900, 100), (5000, 4000)):
        one = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
        other = np.unique(np.concatenate([one[changed:], random.integers(0, 2**63, changed).astype(np.uint64)]))
        bits = sum(int(word).bit_count() for word in (parity_sketch(one) ^ parity_sketch(other)).view(np.uint64))
        assert bits <= len(np.setxor1d(one, other))
        assert bool(bits) == bool(changed)
