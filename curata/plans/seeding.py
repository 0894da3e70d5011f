"""Jobs that load a catalog dump into the store.

Dimensions (viewers, titles) are replaced whole by id, the latest dump line
winning; ratings are appended as new interactions with fresh ids. Every write
goes to a new table version under the output folder, never over a table that
is being read. Rejected lines are written with their line_no and reason.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.plans.common import Tables, output_dir
from curata.plans.interactions import add_interactions
from curata.sources import dump
from curata.sources.store import Store, open_store, table_path


def _now_literal():
    """One job timestamp (UTC wall clock), shared by every row the job writes."""
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return F.lit(now).cast("timestamp_ntz")


def load_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre dictionary as (genre_id, genre)."""
    return dump.load_genres(Tables(spark, tables_dir).genre_lines)


def _with_rejects(parsed: dump.Parsed, spark: SparkSession, job: str, out_dir: str | None) -> DataFrame:
    """The parsed rows; rejected lines go to `rejected_lines.parquet` under out_dir, with line_no and reason."""
    _write_rejects([parsed.rejected], output_dir(spark, job, out_dir))
    return parsed.rows


def load_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Viewer rows parsed from the dump, the last line per id winning; rejected lines are written."""
    return _with_rejects(dump.load_users(Tables(spark, tables_dir).dump_lines), spark, "load_users", out_dir)


def load_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title rows parsed from the dump, with genre names decoded from the flags; rejected lines are written."""
    t = Tables(spark, tables_dir)
    return _with_rejects(dump.load_items(t.dump_lines, dump.load_genres(t.genre_lines)), spark, "load_items", out_dir)


def load_ratings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Interaction rows parsed from the dump's rating lines; rejected lines are written."""
    return _with_rejects(dump.load_ratings(Tables(spark, tables_dir).dump_lines), spark, "load_ratings", out_dir)


def decode_genre_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre names selected by the flag fields of every dump title line."""
    t = Tables(spark, tables_dir)
    return dump.decode_genre_flags(t.dump_lines, dump.load_genres(t.genre_lines))


def rating_rows(parsed: DataFrame, first_id: int, created_at) -> DataFrame:
    """Parsed ratings as stored interactions with ids from first_id, in line_no order.

    id = first_id + (line_no - smallest line_no): unique (line_no is unique
    within a dump), ordered like line_no and the same on a retry.
    """
    low = parsed.agg(F.min("line_no")).first()[0] or 0
    return parsed.select(
        (F.lit(first_id - int(low)) + F.col("line_no")).alias("id"),
        "user_id", "item_id", "event_type", "rating", "weight", "platform", "ts",
        created_at.alias("created_at"))


def conform_dump_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed dump ratings as rows of the stored interaction schema, with fresh ids."""
    t = Tables(spark, tables_dir)
    return rating_rows(dump.load_ratings(t.dump_lines).rows, t.store.next_id("interactions"), _now_literal())


def upsert(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Replace whole rows by key: current rows without an incoming row, plus every incoming row."""
    return current.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def incoming_viewers(t: Tables, created_at) -> tuple[DataFrame, DataFrame]:
    parsed = dump.load_users(t.dump_lines)
    return parsed.rows.withColumn("created_at", created_at), parsed.rejected


def incoming_titles(t: Tables, created_at) -> tuple[DataFrame, DataFrame]:
    parsed = dump.load_items(t.dump_lines, dump.load_genres(t.genre_lines))
    return parsed.rows.withColumn("created_at", created_at), parsed.rejected


def _versioned(spark: SparkSession, store: Store, name: str, df: DataFrame, out: str) -> DataFrame:
    new = store.replace(name, df, out)
    return new.table(name)


def upsert_viewers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New viewer table version: stored viewers merged with the dump's viewer lines by id."""
    t = Tables(spark, tables_dir)
    rows, _ = incoming_viewers(t, _now_literal())
    out = output_dir(spark, "upsert_viewers", out_dir)
    return _versioned(spark, t.store, "viewers", upsert(t.viewers, rows), out)


def upsert_titles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New title table version: stored titles merged with the dump's title lines by id."""
    t = Tables(spark, tables_dir)
    rows, _ = incoming_titles(t, _now_literal())
    out = output_dir(spark, "upsert_titles", out_dir)
    return _versioned(spark, t.store, "titles", upsert(t.titles, rows), out)


def _write_rejects(parts: list[DataFrame], out: str) -> None:
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    rejected.write.mode("overwrite").parquet(table_path(out, "rejected_lines"))


def seed_catalog_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     platform: str = "web") -> DataFrame:
    """Load the dump into the store without reset; one row per stored table with its row count.

    Viewers and titles are upserted, ratings appended (repeats of stored
    ratings are appended again), impressions and engagements untouched. The store is
    recorded in out_dir, which any job can then open.
    """
    out = output_dir(spark, "seed_catalog", out_dir)
    t = Tables(spark, tables_dir)
    created_at = _now_literal()
    users, items = incoming_viewers(t, created_at), incoming_titles(t, created_at)
    ratings = dump.load_ratings(t.dump_lines, platform)

    def load(store: Store) -> Store:
        store = store.rewrite("viewers", upsert(store.table("viewers"), users[0]), out)
        store = store.rewrite("titles", upsert(store.table("titles"), items[0]), out)
        return add_interactions(store, rating_rows(ratings.rows, store.next_id("interactions"), created_at), out)

    store = Store.update(spark, tables_dir, out, load)
    _write_rejects([users[1], items[1], ratings.rejected], out)
    return store.row_counts()


def reseed_with_reset_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          platform: str = "web") -> DataFrame:
    """Rebuild all five tables from the dump alone, emptying both logs first; idempotent."""
    out = output_dir(spark, "reseed_with_reset", out_dir)
    t = Tables(spark, tables_dir)
    created_at = _now_literal()
    users, items = incoming_viewers(t, created_at), incoming_titles(t, created_at)
    ratings = dump.load_ratings(t.dump_lines, platform)

    def load(old: Store) -> Store:
        store = Store(spark, batches=old.batches).empty("engagements", out).empty("rec_impressions", out)
        store = store.rewrite("viewers", users[0], out).rewrite("titles", items[0], out)
        return store.rewrite("interactions", rating_rows(ratings.rows, 1, created_at), out)

    store = Store.update(spark, tables_dir, out, load)
    _write_rejects([users[1], items[1], ratings.rejected], out)
    return store.row_counts()


def open_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service start-up: create missing stored tables empty, check existing ones; row counts."""
    return open_store(spark, tables_dir)
