"""Jobs that work one after the other on the same store."""

import datetime

import pytest
from pyspark.sql import functions as F
from curata.functions import parse_id_list
from curata.plans import engagements, metrics as metric_jobs, seeding
from curata.sources.store import Store, table_path
from curata.streaming import pac


def with_events(spark, source, folder, events):
    """A folder with the tables of source and other incoming events."""
    for name in ("titles", "viewers", "interactions", "rec_impressions", "engagements"):
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(folder, name))
    events.write.parquet(table_path(folder, "engagement_events"))
    return folder


def test_overlapping_appends_both_stay(spark, sf001, scratch):
    """Each append starts before the other one is recorded."""
    rows = Store.at(spark, sf001).table("engagements").drop("id").limit(10)
    turns = []

    def append(store):
        turns.append(store.version)
        if len(turns) == 1:
            Store.update(spark, sf001, scratch, append)
        numbered = rows.withColumn("id", F.monotonically_increasing_id() % 1000 + store.next_id("engagements"))
        return store.append("engagements", numbered.coalesce(1), scratch)

    Store.update(spark, sf001, scratch, append)
    stored = Store.at(spark, sf001).table("engagements").count()
    log = Store.at(spark, scratch).table("engagements")
    assert turns == [0, 0, 1]
    assert log.count() == stored + 20 == log.select("id").distinct().count()


def test_unchanged_store_records_nothing(spark, sf001, scratch):
    assert Store.update(spark, sf001, scratch, lambda store: store).version == 0
    assert not Store.at(spark, scratch).version


def test_seeded_folder_opens_as_a_full_store(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in seeding.seed_catalog_job(spark, sf001, scratch).collect()}
    assert {r.table_name: r.row_count for r in Store.at(spark, scratch).row_counts().collect()} == counts
    again = {r.table_name: r.row_count for r in seeding.seed_catalog_job(spark, sf001, scratch).collect()}
    assert again["viewers"] == counts["viewers"] and again["interactions"] > counts["interactions"] > 0


def test_loaders_write_what_they_reject(spark, sf001, scratch):
    for name in ("users", "items", "ratings"):
        getattr(seeding, f"load_{name}_job")(spark, sf001, f"{scratch}/{name}")
        rejected = spark.read.parquet(f"{scratch}/{name}/rejected_lines.parquet")
        assert {"line_no", "reason"} <= set(rejected.columns)


def test_only_whole_json_lists_count(spark):
    texts = ["[1, 2]", "[]", " [ -3 ] ", "[1, 2]]", "[1, 2] x", "[1,2][3]", '["1"]', "[1.5]", "null", "{}", "[1,", None, "[99999999999999999999]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_id_list("t").alias("ids")).collect()
    assert [r.ids for r in rows] == [[1, 2], [], [-3]] + [[]] * 10


def test_report_reads_engagements_of_its_range_only(spark, sf001):
    plan = metric_jobs.pac_report_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "action_type" in line]
    assert scans and all("GreaterThanOrEqual(ts," in line and "LessThanOrEqual(ts," in line for line in scans)


def test_closed_stream_run_ends_its_closing_and_refuses_later_input(spark, sf001, scratch, monkeypatch):
    folder, out = f"{scratch}/tables", f"{scratch}/run"
    for name in ("rec_impressions", "engagements"):
        spark.read.parquet(table_path(sf001, name)).write.parquet(table_path(folder, name))
    want = pac.stream_pac_job(spark, folder, f"{scratch}/straight")
    runs = []

    def stopped(*args):
        runs.append(args)
        if len(runs) == 2:
            raise RuntimeError("stopped while closing")
        return whole(*args)

    whole = pac.pac_stream
    monkeypatch.setattr(pac, "pac_stream", stopped)
    with pytest.raises(RuntimeError, match="while closing"):
        pac.stream_pac_job(spark, folder, out)
    days = pac.stream_pac_job(spark, folder, out)
    assert days.count() > 0 and days.exceptAll(want).isEmpty() and want.exceptAll(days).isEmpty()
    assert pac.stream_pac_job(spark, folder, out).count() == days.count()
    Store.at(spark, sf001).table("engagements").limit(1).write.mode("append").parquet(table_path(folder, "engagements"))
    with pytest.raises(ValueError, match="closed"):
        pac.stream_pac_job(spark, folder, out)
