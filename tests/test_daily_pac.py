"""The published daily table after late events."""

import os

import pytest
from pyspark.sql import functions as F

from curata.operators import metrics
from curata.plans import daily_pac
from curata.sources.store import Store
from tests.conftest import data_dir
from tests.helpers import assert_same


def days_written(folder):
    return {day: max(os.path.getmtime(os.path.join(folder, day, f)) for f in os.listdir(os.path.join(folder, day)))
            for day in os.listdir(folder) if day.startswith("day=")}


def test_restated_days_equal_sql(spark, sf01, scratch):
    assert_same(daily_pac.restate_daily_pac_job(spark, sf01, scratch), sf01, daily_pac.RESTATE_DAILY_PAC_SQL)
    again = daily_pac.restate_daily_pac_job(spark, sf01, scratch)
    assert again.where("restated").isEmpty()


def test_odd_rows(spark, scratch):
    assert_same(daily_pac.restate_daily_pac_job(spark, data_dir("odd"), scratch), data_dir("odd"), daily_pac.RESTATE_DAILY_PAC_SQL)


def test_only_touched_days_are_written_again(spark, sf001, scratch):
    published = daily_pac.publish_daily_pac(spark, Store.at(spark, sf001), scratch)
    before = days_written(f"{scratch}/daily_pac")
    store = Store.at(spark, sf001)
    served = store.table("rec_impressions").where("k > 0").orderBy("ts").first()
    late = store.table("engagements").limit(1).select(
        F.lit(10_000_000).alias("id"), F.lit(served.recset_id).alias("recset_id"), "user_id", "item_id", "action_type",
        "platform", (F.lit(served.ts) + 5).alias("ts"), "created_at")
    store = store.append("engagements", late, scratch)
    published = daily_pac.publish_daily_pac(spark, store, scratch)
    after = days_written(f"{scratch}/daily_pac")
    assert len(before) > 1 and [day for day in after if after[day] != before[day]] == [min(before)]
    whole = metrics.pac_daily_trend(store.table("rec_impressions"), store.table("engagements")).select(published.columns)
    got, want = ({(r.day, r.engine): tuple(r)[:6] for r in table.collect()} for table in (published, whole))
    assert got.keys() == want.keys() and all(got[key] [1:] == pytest.approx(want[key][1:]) for key in want)
    assert days_written(f"{scratch}/daily_pac") == after
