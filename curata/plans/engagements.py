"""Jobs that admit incoming engagement events and append them to the engagement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import engagement
from curata.plans.common import Tables, output_dir
from curata.sources.store import Store, new_part, table_path

_VALID = """coalesce(recset_id IS NOT NULL AND length(recset_id) >= 8 AND user_id IS NOT NULL AND user_id >= 1
   AND item_id IS NOT NULL AND item_id >= 1 AND action_type IS NOT NULL AND length(action_type) BETWEEN 1 AND 32
   AND (platform IS NULL OR length(platform) BETWEEN 1 AND 16) AND (ts IS NULL OR ts >= 0), false)"""

VALIDATE_ENGAGEMENTS_SQL = f"SELECT event_id, received_at, {_VALID} AS valid FROM engagement_events"

ADMITTED_EVENTS_SQL = f"""
WITH ev AS (SELECT *, {_VALID} AS valid FROM engagement_events),
own AS (SELECT recset_id, min(user_id) AS owner_id FROM rec_impressions GROUP BY recset_id)
SELECT ev.event_id, ev.recset_id, ev.user_id, ev.item_id, ev.action_type,
       coalesce(ev.platform, 'web') AS platform,
       coalesce(ev.ts, epoch_us(ev.received_at) // 1000000) AS ts, ev.received_at,
       CASE WHEN NOT ev.valid THEN 'invalid_field'
            WHEN own.owner_id IS NULL THEN 'unknown_recset'
            WHEN own.owner_id <> ev.user_id THEN 'owner_mismatch'
            WHEN ev.item_id NOT IN (SELECT id FROM titles) THEN 'unknown_item'
            ELSE 'ok' END AS status
FROM ev LEFT JOIN own ON own.recset_id = ev.recset_id
"""

ADMIT_ENGAGEMENTS_SQL = f"SELECT event_id, received_at, status FROM ({ADMITTED_EVENTS_SQL})"

LOG_ENGAGEMENT_BATCH_SQL = f"""
SELECT event_id, recset_id, user_id, item_id, action_type, platform, ts, status FROM ({ADMITTED_EVENTS_SQL})
"""

ENGAGEMENT_REJECT_SUMMARY_SQL = f"""
SELECT status, action_type, count(*) AS events, count(DISTINCT event_id) AS distinct_event_ids
FROM ({ADMITTED_EVENTS_SQL}) GROUP BY ALL
"""


def _admitted(t: Tables) -> DataFrame:
    return engagement.admit_engagements(t.engagement_events, t.rec_impressions, t.titles)


def validate_engagements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field checks of every incoming engagement event."""
    ev = Tables(spark, tables_dir).engagement_events
    return engagement.validate_engagements(ev).select("event_id", "received_at", "valid")


def admit_engagements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission status of every incoming engagement event."""
    return _admitted(Tables(spark, tables_dir)).select("event_id", "received_at", "status")


def append_admitted(spark: SparkSession, tables_dir: str, admitted: DataFrame, out: str,
                    batch: tuple[str, int] | None = None) -> DataFrame:
    """Append the admitted events to the engagement log recorded in out; returns the new rows as written.

    batch names the stream and micro-batch that they come from, if any.
    """
    def append(store: Store) -> Store:
        rows = engagement.engagement_rows(admitted, store.next_id("engagements"))
        store = store.append("engagements", rows, out, extra=("event_id",))
        return store.with_batch(*batch) if batch else store

    return Store.update(spark, tables_dir, out, append).newest_part("engagements")


def log_engagements_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the admitted events to the engagement log, with defaults and new ids; returns the new rows."""
    out = output_dir(spark, "log_engagements", out_dir)
    return append_admitted(spark, tables_dir, _admitted(Tables(spark, tables_dir, out)), out).drop("created_at")


def engagement_reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct event ids per admission status and action type as sent."""
    return engagement.reject_summary(_admitted(Tables(spark, tables_dir)))


def log_engagement_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit a batch of events, append accepted ones to the log and keep rejects with a reason.

    Continues the store that earlier jobs recorded in out_dir, so clicks on lists
    served there are known and later batches add to the log. Rejects are added to
    `engagement_rejects.parquet`. Returns every event of the batch with its status,
    read back from the written output so the result does not recompute the batch.
    """
    out = output_dir(spark, "log_engagement_batch", out_dir)
    admitted_path = new_part(out, "admitted_events")
    _admitted(Tables(spark, tables_dir, out)).write.parquet(admitted_path)
    admitted = spark.read.parquet(admitted_path)
    append_admitted(spark, tables_dir, admitted, out)
    (admitted.where(F.col("status") != "ok")
     .write.mode("append").parquet(table_path(out, "engagement_rejects")))
    return admitted.select("event_id", "recset_id", "user_id", "item_id", "action_type", "platform", "ts", "status")
