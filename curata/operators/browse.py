"""Browsing views: first rows by id and the newest rows per key, for every key at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LIMIT = 200


def check_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be in 1..{MAX_LIMIT}")


def list_users(viewers: DataFrame, limit: int = 10) -> DataFrame:
    """The limit viewers with the smallest ids."""
    check_limit(limit)
    return viewers.select("id", "age", "gender", "occupation", "zip_code").orderBy("id").limit(limit)


def list_items(titles: DataFrame, limit: int = 10) -> DataFrame:
    """The limit titles with the smallest ids, with the raw genres text."""
    check_limit(limit)
    return titles.select("id", "title", "release_date", "genres").orderBy("id").limit(limit)


def newest_per_key(df: DataFrame, key: str, order: list, limit: int) -> DataFrame:
    """The first `limit` rows of each key in the given order, with pos 1..n.

    The literal bound lets Spark plan a per-partition WindowGroupLimit before
    the shuffle, so a key with very many rows sends only `limit` rows per task.
    """
    check_limit(limit)
    pos = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("pos", pos.cast("int")).where(F.col("pos") <= limit)


def recent_interactions(interactions: DataFrame, limit: int = 20, keys: DataFrame | None = None) -> DataFrame:
    """Newest interactions per user: ts desc with NULL last, then id desc."""
    if keys is not None:
        interactions = interactions.join(keys.select("user_id"), "user_id", "left_semi")
    ranked = newest_per_key(interactions, "user_id", [F.col("ts").desc_nulls_last(), F.col("id").desc()], limit)
    return ranked.select("user_id", "pos", "item_id", "event_type", "rating", "weight", "platform", "ts")


def recent_impressions(impressions: DataFrame, limit: int = 10, keys: DataFrame | None = None) -> DataFrame:
    """Newest distinct impressions per user: ts desc, then recset_id asc."""
    imp = impressions.dropDuplicates(["recset_id"])
    if keys is not None:
        imp = imp.join(keys.select("user_id"), "user_id", "left_semi")
    ranked = newest_per_key(imp, "user_id", [F.col("ts").desc(), F.col("recset_id").asc()], limit)
    return ranked.select("user_id", "pos", "recset_id", "platform", "ts", "k", "engine", "item_ids_json")


def recent_engagements(engagements: DataFrame, limit: int = 50, keys: DataFrame | None = None) -> DataFrame:
    """Newest engagements per served list: ts desc, then id desc."""
    if keys is not None:
        engagements = engagements.join(keys.select("recset_id"), "recset_id", "left_semi")
    ranked = newest_per_key(engagements, "recset_id", [F.col("ts").desc(), F.col("id").desc()], limit)
    return ranked.select("recset_id", "pos", "id", "user_id", "item_id", "action_type", "platform", "ts")
