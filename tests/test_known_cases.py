"""Small inputs with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from curata.operators import features, metrics, neural, nn, recommend
from curata.operators.neural import evaluate_logits
from tests import frames


@pytest.fixture()
def scoring_case(spark):
    v = frames.viewers(spark, [1, 2, 3, 4])
    t = frames.titles(spark, [(1, "Action,Comedy"), (2, "Action"), (3, "Comedy, Drama"), (4, ""), (5, None)])
    x = frames.interactions(spark, [(1, 1, 5), (2, 1, 4), (2, 2, 5), (3, 1, 3), (3, 2, 2), (3, 3, None)])
    return v, t, x


def ranked(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["item_id"], round(r["score"], 6)))
    return out


def test_baseline_scores_and_ties(scoring_case):
    v, t, x = scoring_case
    got = ranked(recommend.recommend_baseline(v, t, x, k=10))
    assert got == {
        1: [(2, 0.710865), (3, 0.375), (4, 0.0), (5, 0.0)],
        2: [(3, 0.325), (4, 0.0), (5, 0.0)],
        3: [(4, 0.0), (5, 0.0)],
        4: [(1, 0.75), (2, 0.610865), (3, 0.275), (4, 0.0), (5, 0.0)],
    }


def test_pool_is_cut_before_the_seen_filter(scoring_case):
    v, t, x = scoring_case
    got = ranked(recommend.recommend_baseline(v, t, x, k=10, candidates_limit=2))
    assert got == {1: [(2, 0.710865)], 4: [(1, 0.75), (2, 0.610865)]}


def test_affinity_profiles(scoring_case):
    _, t, x = scoring_case
    got = {(r["user_id"], r["genre"]): r["affinity"] for r in features.genre_affinity(x, t).collect()}
    assert got == {(1, "Action"): 0.5, (1, "Comedy"): 0.5, (2, "Action"): 0.75, (2, "Comedy"): 0.25}


def test_pac_case(spark):
    imp = frames.impressions(spark, [
        ("rs-000001", 1, 1000, "[10, 20, 30]"), ("rs-000002", 1, 2000, "[40]"), ("rs-000003", 1, 3000, "[]"),
        ("rs-000004", 1, 4000, "[10, 20"), ("rs-000005", 1, 5000, "[10, 10]")])
    eng = frames.engagements(spark, [
        ("rs-000001", 10, 1000, "click"), ("rs-000001", 10, 1500, "click"), ("rs-000001", 20, 999, "click"),
        ("rs-000001", 20, 4601, "click"), ("rs-000001", 20, 1200, "like"), ("rs-000001", 30, 1100, "click"),
        ("rs-000002", 40, 5600, "click"), ("rs-000002", 10, 2100, "click"), ("rs-000005", 10, 5001, "click")])
    row = metrics.pac_summary(imp, eng, now=10_000, start_ts=0, k=2, window_hours=1).first()
    assert (row["impressions"], row["total_hits"], row["total_recommended"]) == (5, 4, 5)
    assert row["pac_mean"] == pytest.approx(0.5)
    assert row["pac_micro"] == pytest.approx(0.8)
    assert row["action_types"] == ["click"]


def test_no_impressions_gives_zeros(spark):
    imp = frames.impressions(spark, [("rs-000001", 1, 1000, "[1]")])
    eng = frames.engagements(spark, [])
    row = metrics.pac_summary(imp, eng, now=10_000_000, action_types=" like , click,").first()
    assert (row["impressions"], row["total_hits"], row["total_recommended"]) == (0, 0, 0)
    assert (row["pac_mean"], row["pac_micro"]) == (0.0, 0.0)
    assert row["action_types"] == ["click", "like"]
    with pytest.raises(ValueError):
        metrics.pac_summary(imp, eng, now=1000, action_types=" , ")
    with pytest.raises(ValueError):
        metrics.pac_summary(imp, eng, now=1000, start_ts=2000, end_ts=1000)


def test_repeated_ids_count_twice_and_bad_lists_count_empty(spark):
    imp = frames.impressions(spark, [("rs-000001", 1, 0, "[7, 7, 8]"), ("rs-000002", 1, 0, '[7, "8"]'),
                                     ("rs-000003", 1, 0, '{"items": [7]}'), ("rs-000004", 1, 0, "null")])
    eng = frames.engagements(spark, [("rs-000001", 7, 10, "click"), ("rs-000001", 7, 11, "click"),
                                     ("rs-000002", 7, 10, "click")])
    got = {r["recset_id"]: (r["recommended"], r["hits"]) for r in metrics.pac_per_impression(imp, eng).collect()}
    assert got == {"rs-000001": (3, 2), "rs-000002": (0, 0), "rs-000003": (0, 0), "rs-000004": (0, 0)}


def test_pac_by_viewer_history(spark):
    imp = frames.impressions(spark, [
        ("rs-000001", 1, 0, "[1, 2]"), ("rs-000002", 1, 0, "[3]"), ("rs-000003", 2, 0, "[1, 2]"),
        ("rs-000004", 3, 0, "[]"), ("rs-000005", 3, 0, "[5]")])
    imp = imp.withColumn("engine", F.when(F.col("recset_id").isin("rs-000003", "rs-000004"), "nn")
                         .otherwise(F.col("engine")))
    eng = frames.engagements(spark, [("rs-000001", 1, 10, "click"), ("rs-000003", 1, 5, "click"),
                                     ("rs-000003", 2, 7, "click"), ("rs-000005", 5, 90_000, "click")])
    x = frames.interactions(spark, [(2, 1, 4)] * 3 + [(3, 1, None)] * 6)
    got = {(r["engine"], r["segment"], r["min_interactions"]):
           (r["viewers"], r["impressions"], r["total_hits"], r["total_recommended"],
            round(r["pac_mean"], 9), round(r["pac_micro"], 9))
           for r in metrics.pac_by_history(imp, eng, x).collect()}
    assert got == {
        ("baseline", "0", 0): (1, 2, 1, 3, 0.25, round(1 / 3, 9)),
        ("nn", "1-4", 1): (1, 1, 2, 2, 1.0, 1.0),
        ("nn", "5-19", 5): (1, 1, 0, 0, 0.0, 0.0),
        ("baseline", "5-19", 5): (1, 1, 0, 1, 0.0, 0.0),
    }


def test_pac_by_action_counts_each_action_alone(spark):
    imp = frames.impressions(spark, [("rs-000001", 1, 1000, "[10, 20, 30]"), ("rs-000002", 1, 2000, "[40]"),
                                     ("rs-000003", 1, 3000, "[]")])
    eng = frames.engagements(spark, [
        ("rs-000001", 10, 1000, "click"), ("rs-000001", 20, 1200, "like"), ("rs-000001", 10, 1300, "like"),
        ("rs-000001", 30, 1100, "CLICK"), ("rs-000001", 99, 1100, "click"), ("rs-000002", 40, 92_001, "click")])
    got = {r["action_type"]: (r["impressions"], r["lists_engaged"], r["total_hits"], r["total_recommended"],
                              round(r["pac_mean"], 9), round(r["pac_micro"], 9))
           for r in metrics.pac_by_action(imp, eng).collect()}
    assert got == {
        "click": (3, 1, 1, 4, round(1 / 9, 9), 0.25),
        "like": (3, 1, 2, 4, round(2 / 9, 9), 0.5),
        "CLICK": (3, 1, 1, 4, round(1 / 9, 9), 0.25),
    }


def test_history_segment_labels(spark):
    df = spark.createDataFrame([(n,) for n in (0, 9, 10, 500)], "n long")
    label, low = metrics.history_segment(F.col("n"), (0, 10))
    assert [tuple(r) for r in df.select(label, low).collect()] == [("0-9", 0), ("0-9", 0), ("10+", 10), ("10+", 10)]
    with pytest.raises(ValueError):
        metrics.history_segment(F.col("n"), (1, 5))


def routing_tables(spark):
    v = frames.viewers(spark, [1, 2, 3, 4])
    t = frames.titles(spark, [(i, "Drama") for i in range(1, 7)])
    rows = [(1, i, 4) for i in (1, 2, 3, 4)]
    rows += [(2, 1, 5), (2, 1, 5), (2, 2, 3), (2, 2, 3), (2, 2, 3)]
    rows += [(3, i, 4) for i in (1, 2, 3, 4)] + [(3, 4, 2)]
    rows += [(4, 1, 5)]
    x = frames.interactions(spark, rows)
    req = spark.createDataFrame([("r1", 1, None, None, "auto", 0), ("r2", 2, 3, None, None, 0),
                                 ("r3", 3, 3, None, "auto", 0), ("r4", 4, 3, None, "auto", 0),
                                 ("r5", 4, 3, None, "nn", 0), ("r6", 9, 3, None, "other", 0)],
                                "request_id string, user_id bigint, k int, platform string, engine string, ts bigint")
    return v, t, x, req


def test_evaluation_case(spark):
    df = spark.createDataFrame([(0.0, 1), (2.0, 1), (-1.0, 0), (3.0, 0)], "logit double, label int")
    df = df.withColumn("p_like", 1 / (1 + F.exp(-F.col("logit"))))
    row = evaluate_logits(df).first()
    assert row["n"] == 4
    assert row["loss"] == pytest.approx(1.045481, abs=1e-6)
    assert row["accuracy"] == pytest.approx(0.75)
    empty = evaluate_logits(df.where("false")).first()
    assert (empty["n"], empty["loss"], empty["accuracy"]) == (0, 0.0, 0.0)


def test_split_is_exact_and_repeatable(spark):
    pairs = spark.createDataFrame([(i, i, i, i % 2) for i in range(9)],
                                  "interaction_id bigint, user_idx bigint, item_idx bigint, label int")
    a = {r["interaction_id"]: r["split"] for r in neural.train_val_split(pairs).collect()}
    b = {r["interaction_id"]: r["split"] for r in neural.train_val_split(pairs.repartition(5)).collect()}
    assert sorted(a.values()).count("val") == 1 and len(a) == 9
    assert a == b


def test_fixed_model_logits(spark):
    model = nn.fixed_model(spark, 5, 5)
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "user_id bigint, item_id bigint")
    got = {(r["user_id"], r["item_id"]): r["logit"] for r in neural.score_pairs(pairs, model).collect()}
    assert got[(1, 1)] == pytest.approx(0.163614750, abs=1e-9)
    assert got[(1, 2)] == pytest.approx(-0.014913619, abs=1e-9)
    assert got[(2, 1)] == pytest.approx(0.190322161, abs=1e-9)


def test_init_embeddings_are_seeded_normals(spark):
    emb = neural.init_embeddings(300, 200, spark, seed=42)
    again = neural.init_embeddings(300, 200, spark, seed=42).repartition(7)
    assert emb.exceptAll(again).count() == 0
    stats = emb.select("kind", F.explode("vec").alias("x")).groupBy("kind").agg(
        F.mean("x").alias("m"), F.stddev("x").alias("s")).collect()
    for r in stats:
        assert abs(r["m"]) < 0.0005 and abs(r["s"] - 0.01) < 0.0005
    assert not math.isnan(stats[0]["s"])
