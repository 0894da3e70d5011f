import random

from curata.llm.lines import drop_repeated_lines


def plain(rows, min_chars=20, min_docs=3):
    """The same rule over a list of (doc_id, text) in plain Python."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(lower)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        old = (text or "").split("\n")
        new = [x for x in old if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(old), len(old) - len(new), "\n".join(new)))
    return sorted(out)


def test_equals_plain_rule(spark):
    rng = random.Random(3)
    pool = ["All rights reserved, worldwide.", " ALL rights reserved, worldwide.\t", "ééééééééééééééééééé", "éééééééééééééééééééé",
            "short", "", "  ", "Ünique Zeile, die oft vorkommt", "ünique Zeile, die oft vorkommt", "x" * 30, "x" * 30 + "\r"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)) + [f"a line of document {i} alone"])) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "x" * 30), (104, ("long line number one " * 9 + "\n") * 4000)]
    docs = spark.createDataFrame([(i, t, "n", 5) for i, t in rows], "doc_id long, text string, line string, n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == plain(rows)


def test_repeated_ids_count_once_and_rows_without_id_stay(spark):
    line = "a line that several rows hold"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, line)], "doc_id long, text string")
    assert sorted(r.n_dropped for r in drop_repeated_lines(docs).collect()) == [0] * 5
    docs = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    got = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, 0, line), (0, 0, line), (1, 1, ""), (1, 1, ""), (2, 1, ""), (3, 0, line)]


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
