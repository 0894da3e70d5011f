"""Repairing the stored interactions, and checking that new viewers get full lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import parse_id_list
from curata.operators.features import user_history
from curata.plans.common import Tables, output_dir
from curata.plans.metrics import lists_sql
from curata.schemas import DEFAULT_K, MAX_K, MIN_NN_HISTORY
from curata.sources.store import Store, new_part, read_parquet

#: What makes two interactions copies of each other.
CONTENT = ("user_id", "item_id", "event_type", "rating", "weight", "platform", "ts")

DEDUPE_INTERACTIONS_SQL = f"""
SELECT * FROM interactions WHERE id IN (SELECT min(id) FROM interactions GROUP BY {", ".join(CONTENT)})
"""

COLD_START_COVERAGE_SQL = f"""
WITH asked AS (SELECT recset_id, coalesce(min(k), {DEFAULT_K}) AS asked FROM rec_responses GROUP BY recset_id),
short AS (SELECT v.id AS user_id FROM viewers v LEFT JOIN interactions x ON x.user_id = v.id
          GROUP BY v.id HAVING count(x.id) < {MIN_NN_HISTORY}),
served AS (SELECT engine, user_id, max(CAST(len(top) >= asked AS INT)) AS complete
           FROM ({lists_sql(k=MAX_K)}) JOIN asked USING (recset_id) JOIN short USING (user_id) GROUP BY ALL)
SELECT engine, count(*) AS viewers, CAST(sum(complete) AS BIGINT) AS full_viewers, sum(complete) / count(*) AS share
FROM served GROUP BY engine
"""


def dedupe_interactions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the oldest of all interactions that are equal but for id and created_at; returns what stays.

    The store in out_dir gets a new version of the table. `removed_interactions` parts there list each
    removed id with the id that stays in its place.
    """
    out = output_dir(spark, "dedupe_interactions", out_dir)

    def dedupe(store: Store) -> Store:
        rows = store.table("interactions")
        first = rows.groupBy(*CONTENT).agg(F.min(F.struct("id", "created_at")).alias("kept"), F.count("id").alias("copies"))
        repeated = first.where("copies > 1").select(F.struct(*CONTENT).alias("content"), F.col("kept.id").alias("kept_id"))
        (rows.select("id", F.struct(*CONTENT).alias("content")).join(repeated, "content").where("id != kept_id")
         .select("id", "kept_id").write.parquet(new_part(out, "removed_interactions")))
        return store.rewrite("interactions", first.select("kept.*", *CONTENT), out)

    return Store.update(spark, tables_dir, out, dedupe).table("interactions")


def cold_start_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine: viewers with fewer than five interactions it served, and how many of them got a full list.

    A list is full if it holds as many titles as its request asked for; broken lists are not.
    """
    t = Tables(spark, tables_dir)
    short = user_history(t.viewers, t.interactions).where(F.col("n_interactions") < MIN_NN_HISTORY).select("user_id")
    asked = (read_parquet(spark, tables_dir, "rec_responses").groupBy("recset_id")
             .agg(F.coalesce(F.min("k"), F.lit(DEFAULT_K)).alias("asked")))
    served = (t.rec_impressions.join(short, "user_id", "left_semi").join(asked, "recset_id")
              .withColumn("is_full", (F.size(parse_id_list("item_ids_json")) >= F.col("asked")).cast("int")))
    viewers = served.groupBy("engine", "user_id").agg(F.max("is_full").alias("is_full"))
    return viewers.groupBy("engine").agg(F.count("user_id").alias("viewers"), F.sum("is_full").alias("full_viewers"),
                                         F.avg("is_full").alias("share"))
