"""Interactions that are added to a store: engagements, streamed ratings, and the title counts kept with them."""

import os

from curata.operators.features import item_stats
from curata.plans import feedback
from curata.sources.store import Store
from curata.streaming import ratings
from tests.conftest import data_dir
from tests.helpers import assert_same


def recounted(store):
    return item_stats(store.table("titles"), store.table("interactions"))


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_feedback_counts_once(spark, sf001, scratch):
    lists = feedback.refresh_from_feedback_job(spark, sf001, scratch)
    assert_same(lists, sf001, feedback.REFRESH_FROM_FEEDBACK_SQL)
    before, store = Store.at(spark, sf001), Store.at(spark, scratch)
    total = before.table("interactions").count() + before.table("engagements").count()
    assert store.table("interactions").select("id").distinct().count() == total
    again = feedback.refresh_from_feedback_job(spark, sf001, scratch)
    assert Store.at(spark, scratch).version == store.version and same_rows(lists, again)
    engaged = before.table("engagements").select("user_id", "item_id")
    assert lists.join(engaged, ["user_id", "item_id"]).isEmpty()


def test_feedback_with_odd_rows(spark, scratch):
    assert_same(feedback.refresh_from_feedback_job(spark, data_dir("odd"), scratch), data_dir("odd"), feedback.REFRESH_FROM_FEEDBACK_SQL)
