"""A published table of daily Precision at Curation that is restated only for the days that late rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import day_of_ts
from curata.operators import metrics
from curata.plans.common import output_dir
from curata.plans.engagements import ADMITTED_EVENTS_SQL, log_engagement_batch_job
from curata.plans.metrics import PAC_DAILY_TREND_SQL
from curata.schemas import DEFAULT_WINDOW_HOURS
from curata.sources.store import Store, exists

SCHEMA = ("engine string, impressions long, total_hits long, total_recommended long, pac_mean double, "
          "pac_micro double, day date")
LOGS = ("rec_impressions", "engagements")

RESTATE_DAILY_PAC_SQL = f"""
WITH late AS (
  WITH engagements AS (
    SELECT recset_id, item_id, action_type, ts FROM main.engagements
    UNION ALL SELECT recset_id, item_id, action_type, ts FROM ({ADMITTED_EVENTS_SQL}) WHERE status = 'ok')
  SELECT * FROM ({PAC_DAILY_TREND_SQL}))
SELECT late.day, late.engine, late.impressions, late.total_recommended, before.total_hits AS hits_before,
       late.total_hits AS hits_after, late.pac_mean, late.pac_micro, late.total_hits <> before.total_hits AS restated
FROM late JOIN ({PAC_DAILY_TREND_SQL}) before ON before.day = late.day AND before.engine = late.engine
"""


def _new_parts(spark: SparkSession, store: Store, marks: str) -> dict[str, list[str]] | None:
    """Parts of both logs that the published table doesn't cover yet; None if it has to be made anew."""
    if not exists(spark, marks):
        return None
    covered = {(r.table_name, r.path) for r in spark.read.parquet(marks).collect()}
    stored = {(name, path) for name in LOGS for path in store.paths[name]}
    if not covered <= stored:
        return None
    return {name: [path for path in store.paths[name] if (name, path) not in covered] for name in LOGS}


def _changed_days(spark: SparkSession, store: Store, parts: dict[str, list[str]]) -> DataFrame:
    """Days of new impressions, and of the impressions that new engagements belong to."""
    served = store.table("rec_impressions").select("recset_id", "ts")
    touched = served.limit(0)
    if parts["engagements"]:
        touched = served.join(spark.read.parquet(*parts["engagements"]).select("recset_id"), "recset_id", "left_semi")
    if parts["rec_impressions"]:
        touched = touched.unionByName(spark.read.parquet(*parts["rec_impressions"]).select("recset_id", "ts"))
    return touched.select(day_of_ts("ts").alias("day")).distinct()


def publish_daily_pac(spark: SparkSession, store: Store, out: str) -> DataFrame:
    """Bring the daily table in out up to date with a store and return it.

    The table lies in one folder per day and notes the parts of both logs that it covers. Only days
    that later parts touch are computed again, from the impressions of those days and the engagements
    in reach of them, and only their folders are replaced. A log that was rewritten starts it anew.
    """
    table, marks = f"{out}/daily_pac", f"{out}/daily_pac_parts"
    impressions, engagements = (store.table(name) for name in LOGS)
    parts = _new_parts(spark, store, marks)
    mode = "static"
    if parts is not None:
        days = spark.createDataFrame(_changed_days(spark, store, parts).collect(), "day date")
        first, last = days.agg(F.unix_seconds(F.min("day").cast("timestamp")), F.unix_seconds(F.max("day").cast("timestamp"))).first()
        if first is None:
            return spark.read.schema(SCHEMA).parquet(table)
        end = last + 24 * 3600
        impressions = (impressions.where(F.col("ts").between(first, end - 1))
                       .join(F.broadcast(days), day_of_ts("ts") == days["day"], "left_semi"))
        engagements = engagements.where(F.col("ts").between(first, end + DEFAULT_WINDOW_HOURS * 3600))
        mode = "dynamic"
    (metrics.pac_daily_trend(impressions, engagements).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy("day").parquet(table))
    covered = [(name, path) for name in LOGS for path in store.paths[name]]
    spark.createDataFrame(covered, "table_name string, path string").coalesce(1).write.mode("overwrite").parquet(marks)
    return spark.read.schema(SCHEMA).parquet(table)


def restate_daily_pac_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish daily PaC, log the incoming engagement events, and show what they change on which day."""
    out = output_dir(spark, "restate_daily_pac", out_dir).rstrip("/")
    before = publish_daily_pac(spark, Store.continued(spark, tables_dir, out), out)
    before = spark.createDataFrame(before.select("day", "engine", F.col("total_hits").alias("hits_before")).collect(),
                                   "day date, engine string, hits_before long")
    log_engagement_batch_job(spark, tables_dir, out)
    after = publish_daily_pac(spark, Store.at(spark, out), out)
    return after.join(before, ["day", "engine"], "left").select(
        "day", "engine", "impressions", "total_recommended", F.coalesce("hits_before", F.lit(0)).alias("hits_before"),
        F.col("total_hits").alias("hits_after"), "pac_mean", "pac_micro",
        (F.coalesce("hits_before", F.lit(0)) != F.col("total_hits")).alias("restated"))
