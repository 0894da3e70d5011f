"""Laws the results must obey on the real tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from curata.operators import features, metrics, recommend
from curata.plans.common import Tables


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return Tables(spark, sf01)


@pytest.fixture(scope="module")
def recs(tables):
    return recommend.recommend_baseline(tables.viewers, tables.titles, tables.interactions).cache()


def test_no_seen_title_is_recommended(recs, tables):
    seen = features.seen_items(tables.interactions)
    assert recs.join(seen, ["user_id", "item_id"]).count() == 0


def test_ranks_are_dense_and_scores_fall(recs):
    w = Window.partitionBy("user_id").orderBy("rank")
    checked = recs.select("user_id", "rank", "score", F.lag("score").over(w).alias("prev"),
                          F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("n"),
                          F.max("rank").over(Window.partitionBy("user_id")).alias("top"))
    assert checked.where("top != n").count() == 0
    assert checked.where("prev IS NOT NULL AND score > prev + 1e-9").count() == 0
    assert recs.where("score < 0 OR score > 1 OR rank < 1 OR rank > 10").count() == 0


def test_affinities_sum_to_one(tables):
    sums = features.genre_affinity(tables.interactions, tables.titles).groupBy("user_id").agg(F.sum("affinity").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_hits_never_fall_as_the_window_grows(tables):
    rows = metrics.pac_window_curve(tables.rec_impressions, tables.engagements).orderBy("window_hours").collect()
    hits = [r["total_hits"] for r in rows]
    assert hits == sorted(hits)
    assert len({r["total_recommended"] for r in rows}) == 1
    per = metrics.pac_per_impression(tables.rec_impressions, tables.engagements)
    assert per.where("hits < 0 OR hits > recommended OR recommended > 10 OR pac < 0 OR pac > 1").count() == 0


def test_results_ignore_input_partitioning(spark, tables):
    again = recommend.recommend_baseline(tables.viewers.repartition(3), tables.titles.repartition(2),
                                         tables.interactions.repartition(11))
    first = recommend.recommend_baseline(tables.viewers, tables.titles, tables.interactions)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_sketches_stay_within_their_error(tables):
    x = tables.interactions
    reach = metrics.approx_title_reach(x).join(
        x.groupBy("item_id").agg(F.count_distinct("user_id").alias("exact")), "item_id")
    bad = reach.where((F.abs(F.col("approx_users") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2))))
    assert bad.count() == 0
    q = metrics.approx_rating_quantiles(x).collect()
    exact = {}
    for r in x.where("rating IS NOT NULL").select("item_id", "rating").collect():
        exact.setdefault(r["item_id"], []).append(r["rating"])
    import math
    for r in q:
        vals = sorted(exact[r["item_id"]])
        n = len(vals)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(p * n)
            lo, hi = max(1, rank - int(0.01 * n)), min(n, rank + int(0.01 * n))
            assert got in vals[lo - 1:hi]


def _within_rank(values, got, q):
    import math
    vals = sorted(values)
    n = len(vals)
    rank = math.ceil(q * n)
    slack = int(0.01 * n)
    return got in vals[max(1, rank - slack) - 1:min(n, rank + slack)]


def test_delay_percentiles_stay_within_their_error(tables):
    imp = metrics.distinct_impressions(tables.rec_impressions).select("recset_id", "engine", F.col("ts").alias("its"))
    rows = (tables.engagements.select("recset_id", "action_type", "ts").join(imp, "recset_id")
            .select("engine", "action_type", (F.col("ts") - F.col("its")).alias("d")).collect())
    groups = {}
    for r in rows:
        groups.setdefault((r["engine"], r["action_type"]), []).append(r["d"])
    got = metrics.approx_engagement_delay(tables.rec_impressions, tables.engagements).collect()
    assert {(r["engine"], r["action_type"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["engine"], r["action_type"])]
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _within_rank(values, v, q)


def test_daily_reach_stays_within_its_error(tables):
    imp = metrics.distinct_impressions(tables.rec_impressions)
    exact = (imp.groupBy(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day"), "engine")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("exact")))
    got = metrics.approx_daily_reach(tables.rec_impressions).join(exact, ["day", "engine"], "full")
    assert got.where("n IS NULL OR impressions IS NULL OR n != impressions").count() == 0
    assert got.where(F.abs(F.col("approx_viewers") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2))).count() == 0


def test_block_size_does_not_change_rankings(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from curata.operators import kernels

    pop = np.linspace(1.0, 0.2, 5)
    pool = kernels.PoolArrays(
        item_id=np.arange(1, 6, dtype=np.int64), interaction_count=np.array([5, 4, 3, 2, 1], dtype=np.int64),
        avg_rating=np.full(5, 3.0), popularity=pop, rating_score=np.full(5, 0.6), base=0.55 * pop + 0.25 * 0.6,
        genre_ids=np.array([0, 1, 0, 1, 0]), genre_counts=np.array([1, 1, 2, 0, 1]))
    batch = pa.RecordBatch.from_pydict({
        "user_id": pa.array([1, 2, 3, 4], pa.int64()),
        "seen_pos": pa.array([[0], None, [1, 2], [0, 1, 2, 3, 4]], pa.list_(pa.int32())),
        "g_idx": pa.array([[0, 1], [], None, [1]], pa.list_(pa.int32())),
        "g_w": pa.array([[2, 1], [], None, [3]], pa.list_(pa.int64())),
        "total": pa.array([3, 0, None, 3], pa.int64()),
    })

    def ranked():
        return pa.Table.from_batches(list(kernels.baseline_top_k([batch], pool, 3))).to_pylist()

    whole = ranked()
    monkeypatch.setattr(kernels, "BLOCK_CELLS", 5)
    assert kernels.block_size(pool.size) == 1
    assert ranked() == whole
    assert sorted({r["user_id"] for r in whole}) == [1, 2, 3]
