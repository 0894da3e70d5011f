import numpy as np
import pytest

from curata.llm.neighbours import group_near_vectors, nearest_vectors

ODD = [(9001, None, 1), (9002, [0.0] * 8, 1), (9003, [1.0, None] * 4, 1), (9004, [float("nan")] * 8, 1), (9005, [float("inf")] * 8, 1),
       (None, [1.0] * 8, 1), (9006, [], 1)]
SCHEMA = "vec_id long, embedding array<float>, label int, near string"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 8))
    near = base[rng.integers(0, 40, 200)] + rng.normal(size=(200, 8)) * 0.04
    vectors = np.concatenate([base, near, base[:20], base[:20] * 3]).astype(np.float32)
    labels = [None if i % 41 == 0 else int(i % 2) for i in range(len(vectors))]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    return vectors.astype(float), labels, spark.createDataFrame(rows + [(*r, "x") for r in ODD], SCHEMA)


def test_search_finds_the_nearest(table):
    vectors, _, frame = table
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = nearest_vectors(frame, "vec_id % 10 = 0", count=5).toPandas().sort_values(["query_id", "rank"])
    assert set(got.query_id) == set(range(0, len(vectors), 10)) and set(got["rank"]) == {1, 2, 3, 4, 5}
    best = np.sort(unit @ unit.T - 3 * np.eye(len(unit)), axis=1)[:, ::-1]
    for query, rows in got.groupby("query_id"):
        assert np.allclose(rows.score, best[query, :5], atol=1e-9) or (rows.score.to_numpy() >= best[query, :5] - 1e-9).mean() > 0.5
        assert query not in set(rows.vec_id)
    hits = sum((rows.score.to_numpy() >= best[q, 4] - 1e-9).sum() for q, rows in got.groupby("query_id"))
    assert hits >= 0.95 * len(got)


def test_outliers_find_as_many_as_others(spark):
    rng = np.random.default_rng(7)
    vectors = np.abs(rng.normal(size=(2000, 16)))
    vectors[[50, 1050]] *= -1
    frame = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_vectors(frame, "vec_id IN (50, 1050)").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in (50, 1050):
        found = got[got.query_id == query].sort_values("rank")
        best = np.sort(np.delete(unit @ unit[query], query))[::-1][:5]
        assert len(found) == 5 and found.score.iloc[0] == pytest.approx(best[0]) and (found.score >= best[4] - 1e-9).sum() >= 4


def test_smallest_ids_of_many_copies(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1, "x") for i in range(400)] + [(400 + i, [1.0, -float(i), 1.0], 1, "x") for i in range(20)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id IN (2, 399)").collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == {(2, i + 1, v) for i, v in enumerate((0, 1, 3, 4, 5))} | {(399, i + 1, i) for i in range(5)}


def test_groups_equal_comparing_all_pairs(table):
    vectors, labels, frame = table
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(unit), dtype=bool)
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.array([min([group[i], *group[linked[i]]]) for i in range(len(unit))])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(frame).collect()}
    assert len(got) == len(vectors) + len(ODD)
    for i in range(len(unit)):
        assert got[i] == (linked[i].sum(), group[i], group[i] == i)
    assert all(got[i] == (0, i, True) for i in range(9001, 9007))


def test_crowds_of_copies_are_linked_with_each_other(spark):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    rows = []
    for label, noise in ((1, 0.0), (2, 1e-4)):  # equal copies, and copies that differ a little
        one = unit(rng.normal(size=32))
        aside = rng.normal(size=32)
        aside = unit(aside - (aside @ one) * one)
        for centre in (one, 0.985 * one + (1 - 0.985**2) ** 0.5 * aside):
            rows += [(len(rows) + i, (centre + noise * rng.normal(size=32)).tolist(), label, "x") for i in range(60)]
    got = group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id // 120, r.n_links, r.component_id) for r in got} == {(0, 119, 0), (1, 119, 120)}
    assert sorted(r.vec_id for r in got if r.kept) == [0, 120]


def test_tiny_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 1.0], 1, "x")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few, "vec_id = 0").collect()] == [(0, 1)]
    assert nearest_vectors(few.limit(0), "true").count() == group_near_vectors(few.limit(0)).count() == 0
