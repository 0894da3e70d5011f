"""Admission and logging of incoming engagement events.

Every event gets a status instead of an error, so one bad event never stops a
batch: 'invalid_field' (field checks), 'unknown_recset', 'owner_mismatch',
'unknown_item' (lookups), else 'ok'. Admission is loose on purpose: the title
need not be in the served list, the time may precede the impression, the
platform may differ and duplicates are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import epoch_seconds
from curata.schemas import DEFAULT_PLATFORM

MIN_RECSET_LEN = 8
MAX_ACTION_LEN = 32
MAX_PLATFORM_LEN = 16

# Rows of the engagement log that one task numbers.
ROWS_NUMBERED_TOGETHER = 100_000


def field_checks_pass() -> Column:
    """True when an event passes the field checks; NULL platform and NULL ts are allowed."""
    recset = F.col("recset_id").isNotNull() & (F.length("recset_id") >= MIN_RECSET_LEN)
    ids = (F.col("user_id").isNotNull() & (F.col("user_id") >= 1)
           & F.col("item_id").isNotNull() & (F.col("item_id") >= 1))
    action = F.col("action_type").isNotNull() & F.length("action_type").between(1, MAX_ACTION_LEN)
    platform = F.col("platform").isNull() | F.length("platform").between(1, MAX_PLATFORM_LEN)
    ts = F.col("ts").isNull() | (F.col("ts") >= 0)
    return F.coalesce(recset & ids & action & platform & ts, F.lit(False))


def validate_engagements(events: DataFrame) -> DataFrame:
    """Events plus `valid`, the result of the field checks."""
    return events.withColumn("valid", field_checks_pass())


def admit_engagements(events: DataFrame, impressions: DataFrame, titles: DataFrame) -> DataFrame:
    """Events plus `status`, with defaults applied: NULL platform is 'web', NULL ts the arrival second.

    Impression owners are looked up once per recset_id (the impression table is cut to
    the events' lists and made distinct first), and titles by id, so the lookups never multiply events.
    """
    lists = events.select("recset_id").distinct()
    owners = impressions.join(lists, "recset_id", "left_semi").groupBy("recset_id").agg(F.min("user_id").alias("owner_id"))
    known = titles.select(F.col("id").alias("item_id")).distinct().withColumn("item_known", F.lit(True))
    checked = (validate_engagements(events)
               .join(owners, "recset_id", "left")
               .join(known, "item_id", "left"))
    status = (F.when(~F.col("valid"), F.lit("invalid_field"))
              .when(F.col("owner_id").isNull(), F.lit("unknown_recset"))
              .when(F.col("owner_id") != F.col("user_id"), F.lit("owner_mismatch"))
              .when(F.col("item_known").isNull(), F.lit("unknown_item"))
              .otherwise(F.lit("ok")))
    return checked.select(
        *[c for c in events.columns if c not in ("platform", "ts")],
        F.coalesce("platform", F.lit(DEFAULT_PLATFORM)).alias("platform"),
        F.coalesce(F.col("ts"), epoch_seconds("received_at")).alias("ts"),
        status.alias("status"))


def engagement_rows(admitted: DataFrame, first_id: int) -> DataFrame:
    """Rows for the engagement log from admitted events, numbered from first_id without a gap.

    Rows are dealt into groups of about ROWS_NUMBERED_TOGETHER by a hash of their
    values, each group is numbered by itself and starts where the one before it ends.
    """
    columns = ["event_id", "recset_id", "user_id", "item_id", "action_type", "platform", "ts"]
    ok = admitted.where(F.col("status") == "ok").select(*columns)
    groups = ok.count() // ROWS_NUMBERED_TOGETHER + 1
    dealt = ok.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*columns))
    return dealt.withColumn("place", place).join(starts, "part").select(
        (F.lit(first_id - 1) + F.col("start") + F.col("place")).cast("long").alias("id"), *columns,
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"))


def reject_summary(admitted: DataFrame) -> DataFrame:
    """Per (status, action_type as sent): events and distinct event ids."""
    return (admitted.groupBy("status", "action_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_event_ids")))
