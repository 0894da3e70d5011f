"""PaC per daily reporting period from impression and engagement streams.

Both inputs carry an event-time watermark; impressions are de-duplicated
within it, joined to allowed engagements by a left outer interval join
([ts, ts + window]), grouped per impression inside its day window and then
per day. Output is in append mode, so a day's row is written once, after the
watermark has passed the end of the day and of every attribution window in
it, and is never revised.

A file stream has no end, so the job also reads a small control stream of
its own: to close the input it appends one far-future marker row to each
control stream, which moves the watermark past every real day. The marker's
own day is never closed and never emitted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata import schemas
from curata.functions import day_of_ts, parse_id_list
from curata.operators.metrics import parse_actions
from curata.plans.common import output_dir
from curata.sources.store import exists, table_path
from curata.streaming.sources import stream_of

# Event time of the end-of-input marker rows (9999-12-30 00:00:00 UTC).
END_OF_INPUT_TS = 253402214400
END_OF_INPUT_ID = "~end-of-input~"
LATENESS = "40 days"


def _control(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(folder)


def pac_stream(impressions: DataFrame, engagements: DataFrame, k: int = 10, window_hours: int = 24,
               action_types: str = "click", period: str = "1 day", lateness: str = LATENESS) -> DataFrame:
    """Streaming PaC per period of the impression time (append mode)."""
    actions = parse_actions(action_types)
    imp = (impressions
           .select("recset_id", F.timestamp_seconds("ts").alias("its"),
                   F.slice(parse_id_list("item_ids_json"), 1, k).alias("top"))
           .withWatermark("its", lateness)
           .dropDuplicatesWithinWatermark(["recset_id"]))
    eng = (engagements.where(F.col("action_type").isin(actions))
           .select(F.col("recset_id").alias("e_recset_id"), F.col("item_id").alias("e_item_id"),
                   F.timestamp_seconds("ts").alias("ets"))
           .withWatermark("ets", lateness))
    joined = imp.join(eng, F.expr(
        f"recset_id = e_recset_id AND ets >= its AND ets <= its + INTERVAL {int(window_hours)} HOURS"),
        "leftOuter")
    listed = F.when(F.array_contains("top", F.col("e_item_id")), F.col("e_item_id"))
    per_impression = (joined.groupBy(F.window("its", period).alias("w"), "recset_id")
                      .agg(F.first("top").alias("top"), F.collect_set(listed).alias("engaged"))
                      .select("w", F.size("top").alias("n"),
                              F.size(F.filter("top", lambda x: F.array_contains("engaged", x))).alias("hits")))
    total_hits = F.sum("hits").cast("long")
    total_rec = F.sum("n").cast("long")
    return (per_impression.groupBy(F.window(F.window_time("w"), period).alias("p"))
            .agg(F.count(F.lit(1)).alias("impressions"), total_hits.alias("total_hits"),
                 total_rec.alias("total_recommended"),
                 F.avg(F.when(F.col("n") > 0, F.col("hits") / F.col("n")).otherwise(F.lit(0.0))).alias("pac_mean"))
            .select(day_of_ts(F.unix_seconds(F.col("p.start"))).cast("timestamp_ntz").alias("period_start"),
                    "impressions", "total_hits", "total_recommended",
                    "pac_mean",
                    F.coalesce(F.try_divide(F.col("total_hits"), F.col("total_recommended")), F.lit(0.0))
                    .cast("double").alias("pac_micro")))


def stream_pac_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, close_input: bool = True,
                   files_per_batch: int | None = None, timeout_s: int | None = None) -> DataFrame:
    """Run streaming PaC over the impression and engagement logs; returns the emitted day rows.

    With close_input the end-of-input markers are appended after the available
    input is consumed and the query runs once more, so every day is emitted.
    With close_input=False a rerun with the same out_dir resumes from its checkpoint
    and takes in what has arrived since. Closing is final: a rerun ends a closing that was
    stopped half-way and gives the same days, but refuses input that has arrived since,
    because the watermark lies after every real day and the new days would be lost.
    """
    out = output_dir(spark, "stream_pac", out_dir).rstrip("/")
    ctl_imp, ctl_eng = f"{out}/control/rec_impressions", f"{out}/control/engagements"
    for folder, schema in ((ctl_imp, schemas.REC_IMPRESSIONS), (ctl_eng, schemas.ENGAGEMENTS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def input_files() -> DataFrame:
        files = [f for name in ("rec_impressions", "engagements") for f in spark.read.parquet(table_path(tables_dir, name)).inputFiles()]
        return spark.createDataFrame([(f,) for f in files], "file string")

    closing = f"{out}/closing"
    if exists(spark, closing) and not input_files().exceptAll(spark.read.parquet(closing)).isEmpty():
        raise ValueError(f"the run in {out} has closed its input; measure later data in a new out_dir")

    def run_once() -> None:
        impressions = stream_of(spark, table_path(tables_dir, "rec_impressions"), schemas.REC_IMPRESSIONS,
                                files_per_batch).unionByName(_control(spark, ctl_imp, schemas.REC_IMPRESSIONS))
        engagements = stream_of(spark, table_path(tables_dir, "engagements"), schemas.ENGAGEMENTS,
                                files_per_batch).unionByName(_control(spark, ctl_eng, schemas.ENGAGEMENTS))
        query = (pac_stream(impressions, engagements).writeStream.format("parquet")
                 .option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/days")
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError("stream did not finish in time")
        if query.exception() is not None:
            raise query.exception()

    if not exists(spark, closing):
        run_once()
    if close_input or exists(spark, closing):
        if not exists(spark, closing):
            input_files().coalesce(1).write.parquet(closing)
        stamp = datetime.datetime(2000, 1, 1)
        ends = ((ctl_imp, schemas.REC_IMPRESSIONS, (END_OF_INPUT_ID, 0, "web", END_OF_INPUT_TS, 0, "baseline", "[]", stamp)),
                (ctl_eng, schemas.ENGAGEMENTS, (0, END_OF_INPUT_ID, 0, 0, "click", "web", END_OF_INPUT_TS, stamp)))
        for folder, schema, end in ends:
            if spark.read.schema(schema).parquet(folder).isEmpty():
                spark.createDataFrame([end], schema).write.mode("append").parquet(folder)
        run_once()
    return spark.read.parquet(f"{out}/days")
