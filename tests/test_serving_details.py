"""Detailed responses, pools larger than one block and gapless engagement ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.operators import engagement, neural, nn, recommend
from curata.plans.common import Tables
from curata.plans.neural import fixed_model_for


def sorted_rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_a_pool_in_blocks_ranks_like_one_pool(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    model = fixed_model_for(t)
    tables = t.viewers, t.titles, t.interactions
    users = t.viewers.select(F.col("id").alias("user_id")).where("user_id % 7 = 0")

    def results():
        return [sorted_rows(df) for df in (
            recommend.recommend_baseline(*tables, 8, 60, users=users), neural.recommend_nn(*tables, model, 8, 60, users=users),
            recommend.unseen_candidates(*tables, 60))]

    whole = results()
    monkeypatch.setattr(recommend, "POOL_BLOCK", 25)
    for one, other in zip(whole, results()):
        assert len(one) == len(other)
        for a, b in zip(one, other):
            assert a == pytest.approx(b)


def test_engagement_ids_have_no_gap(spark, monkeypatch):
    monkeypatch.setattr(engagement, "ROWS_NUMBERED_TOGETHER", 10)
    events = spark.range(57).selectExpr(
        "id DIV 2 AS event_id", "'a' AS recset_id", "1L AS user_id", "CAST(NULL AS bigint) AS item_id", "'click' AS action_type",
        "'web' AS platform", "5L AS ts", "if(id % 3 = 0, 'unknown_item', 'ok') AS status")
    assert [r.id for r in engagement.engagement_rows(events, 100).orderBy("id").collect()] == list(range(100, 138))


def test_lists_are_only_as_long_as_each_user_asked(spark, sf001):
    t = Tables(spark, sf001)
    asked = spark.createDataFrame([(1, 3), (2, 7)], "user_id long, k int")
    model = fixed_model_for(t)
    for recs in (recommend.recommend_baseline(t.viewers, t.titles, t.interactions, 7, users=asked),
                 neural.recommend_nn(t.viewers, t.titles, t.interactions, model, 7, users=asked)):
        assert {r["user_id"]: r["count"] for r in recs.groupBy("user_id").count().collect()} == {1: 3, 2: 7}


def test_best_positions_equal_a_stable_sort():
    key = np.random.default_rng(5).integers(0, 6, (40, 30)).astype(float)
    key[key == 5] = np.inf
    for k in (1, 7, 30, 99):
        rows, ranks, cols = nn.best_positions(key, k)
        want = np.argsort(key, axis=1, kind="stable")[:, :k]
        assert len(rows) == want.size and (want[rows, ranks] == cols).all()
