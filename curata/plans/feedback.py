"""Folding what viewers did with served lists into the stored interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.recommend import recommend_baseline
from curata.plans.common import output_dir
from curata.plans.interactions import add_interactions, keep_title_counts, title_statistics
from curata.plans.recommendation import recommend_baseline_sql
from curata.sources.store import Store

REFRESH_FROM_FEEDBACK_SQL = f"""
WITH interactions AS (
  SELECT id, user_id, item_id, rating FROM main.interactions
  UNION ALL SELECT NULL, user_id, item_id, NULL FROM engagements)
SELECT user_id, rank, item_id, score FROM ({recommend_baseline_sql()})
"""


def fold_engagements(store: Store, out: str) -> Store:
    """Add every engagement that was not added before as one more interaction, without rating and weight.

    The store keeps the ids of the engagements it has folded, so running this again adds nothing,
    and of two runs at once the later one finds the engagements of the other folded.
    """
    new = store.table("engagements").join(store.table("folded_engagements"), "id", "left_anti")
    low, high = new.agg(F.min("id"), F.max("id")).first()
    if high is None:
        return store
    rows = new.select((F.col("id") - low + store.next_id("interactions")).alias("id"), "user_id", "item_id",
                      F.col("action_type").alias("event_type"), F.lit(None).alias("rating"), F.lit(None).alias("weight"),
                      "platform", "ts", F.current_timestamp().alias("created_at"))
    store = add_interactions(store, rows, out)
    return store.append("folded_engagements", new.select("id"), out)


def refresh_from_feedback_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold all engagements into the interactions, then list the ten best unseen titles for every viewer.

    An engaged title counts as seen and becomes more popular; mean ratings and genre profiles stay.
    """
    out = output_dir(spark, "refresh_from_feedback", out_dir)
    store = Store.update(spark, tables_dir, out, lambda store: fold_engagements(keep_title_counts(store, out), out))
    lists = recommend_baseline(store.table("viewers"), store.table("titles"), store.table("interactions"),
                               stats=title_statistics(store))
    return lists.select("user_id", "rank", "item_id", "score")
