"""Ratings that arrive as dump lines, appended to the stored interactions with current title statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata import schemas
from curata.plans.common import output_dir
from curata.plans.interactions import add_interactions, keep_title_counts, title_statistics
from curata.plans.seeding import rating_rows
from curata.sources import dump
from curata.sources.store import Store, table_path
from curata.streaming.jobs import run_to_end
from curata.streaming.sources import batch_path, stream_of

#: Name under which a store notes the micro-batches of this stream.
LINES = "dump_lines"

STREAM_RATINGS_SQL = r"""
WITH parts AS (
  SELECT regexp_split_to_array(regexp_replace(decode(raw), '^\s+|\s+$', '', 'g'), '\s+') AS p
  FROM dump_lines WHERE file = 'u.data'),
accepted AS (
  SELECT try_cast(p[1] AS BIGINT) AS user_id, try_cast(p[2] AS BIGINT) AS item_id, try_cast(p[3] AS INT) AS rating
  FROM parts WHERE len(p) >= 4 AND len(list_filter(p[1:4], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0
    AND try_cast(p[1] AS BIGINT) IS NOT NULL AND try_cast(p[2] AS BIGINT) IS NOT NULL
    AND try_cast(p[3] AS INT) IS NOT NULL AND try_cast(p[4] AS BIGINT) IS NOT NULL),
together AS (SELECT item_id, rating, 1 AS added FROM accepted
             UNION ALL SELECT item_id, rating, 0 FROM interactions)
SELECT t.id AS item_id, CAST(coalesce(sum(added), 0) AS BIGINT) AS added, count(x.item_id) AS interaction_count,
       coalesce(avg(x.rating), 0.0) AS avg_rating
FROM titles t LEFT JOIN together x ON x.item_id = t.id GROUP BY t.id
"""


def append_ratings(spark: SparkSession, tables_dir: str, out: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch's ratings and count them; lines that hold no rating are kept with a reason."""
    if Store.continued(spark, tables_dir, out).has_batch(LINES, batch_id):
        return
    parsed = dump.load_ratings(batch)
    parsed.rejected.write.mode("overwrite").parquet(batch_path(f"{out}/rejected_lines", batch_id))
    parsed.rows.groupBy("item_id").count().write.mode("overwrite").parquet(batch_path(f"{out}/added", batch_id))

    def append(store: Store) -> Store:
        rows = rating_rows(parsed.rows, store.next_id("interactions"), F.current_timestamp())
        return add_interactions(store, rows, out).with_batch(LINES, batch_id)

    Store.update(spark, tables_dir, out, append)


def stream_ratings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None, timeout_s: int | None = None) -> DataFrame:
    """Append ratings as their lines arrive; per title, how many came and its statistics with them.

    Runs until the available input is consumed; a restart with the same out_dir goes on from the
    checkpoint. The store in out_dir is complete after every batch: its title counts are added up
    from those of its parts, so a batch counts only its own ratings.
    """
    out = output_dir(spark, "stream_ratings", out_dir).rstrip("/")
    Store.update(spark, tables_dir, out, lambda store: keep_title_counts(store, out))
    source = stream_of(spark, table_path(tables_dir, "dump_lines"), schemas.DUMP_LINES, files_per_batch)
    writer = (source.writeStream.option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(lambda df, bid: append_ratings(spark, tables_dir, out, df, bid))
              .trigger(availableNow=True))
    run_to_end(writer, timeout_s)
    added = (spark.read.schema("item_id long, count long").parquet(f"{out}/added")
             .groupBy("item_id").agg(F.sum("count").alias("added")))
    return title_statistics(Store.at(spark, out)).join(added, "item_id", "left").select(
        "item_id", F.coalesce("added", F.lit(0)).alias("added"), "interaction_count", "avg_rating")
