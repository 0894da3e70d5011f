"""Per-user and per-title features: history, seen sets, title statistics and genre profiles.

Aggregations run before joins, so a title or viewer that holds a large share of
all interactions is reduced by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import split_genres

# Liked means a stored rating of at least this value.
LIKE_THRESHOLD = 4
# A liked rating r adds r - NEUTRAL_RATING to each of its title's genres.
NEUTRAL_RATING = 3


def user_history(viewers: DataFrame, interactions: DataFrame) -> DataFrame:
    """(user_id, n_interactions) for every viewer; rows of any kind count, 0 when none."""
    counts = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_interactions"))
    return (viewers.select(F.col("id").alias("user_id"))
            .join(counts, "user_id", "left")
            .select("user_id", F.coalesce("n_interactions", F.lit(0)).cast("long").alias("n_interactions")))


def seen_items(interactions: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs: any interaction makes a title seen."""
    return interactions.select("user_id", "item_id").distinct()


def title_counts(interactions: DataFrame) -> DataFrame:
    """What interactions add to each title's statistics: (item_id, interactions, rating_sum, ratings).

    Counts of several sets of interactions can be added up, so the counts of stored rows are kept
    and only new rows are counted.
    """
    return interactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("rating_sum"),
        F.count("rating").alias("ratings"))


def add_title_counts(counts: DataFrame) -> DataFrame:
    """One row of counts per title from the counts of several sets of interactions."""
    return counts.groupBy("item_id").agg(*[F.sum(c).alias(c) for c in ("interactions", "rating_sum", "ratings")])


def stats_from_counts(titles: DataFrame, counts: DataFrame) -> DataFrame:
    """item_stats from one row of counts per title."""
    return (titles.select(F.col("id").alias("item_id"), "title", "genres")
            .join(counts, "item_id", "left")
            .select("item_id", "title", "genres",
                    F.coalesce("interactions", F.lit(0)).cast("long").alias("interaction_count"),
                    F.coalesce(F.try_divide(F.col("rating_sum").cast("double"), F.col("ratings")), F.lit(0.0)).alias("avg_rating")))


def item_stats(titles: DataFrame, interactions: DataFrame) -> DataFrame:
    """(item_id, title, genres, interaction_count, avg_rating) for every title.

    Rows of any kind count; the mean ignores NULL ratings and is 0.0 when a
    title has none. Interactions of unknown titles are ignored.
    """
    return stats_from_counts(titles, title_counts(interactions))


def item_genres(titles: DataFrame) -> DataFrame:
    """(item_id, pos, genre): one row per stripped, non-empty genre entry, 1-based position."""
    return (titles.select(F.col("id").alias("item_id"), F.posexplode(split_genres("genres")).alias("p", "genre"))
            .select("item_id", (F.col("p") + 1).cast("int").alias("pos"), "genre"))


def liked_items(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """Interactions rated at least 4, joined to their title's raw genres text."""
    liked = interactions.where(F.col("rating") >= LIKE_THRESHOLD)
    return (liked.join(titles.select(F.col("id").alias("item_id"), "genres"), "item_id", "inner")
            .select(F.col("id").alias("interaction_id"), "user_id", "item_id", "rating", "genres"))


def genre_sums(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """(user_id, genre, weight): integer sums of rating - 3 over the genre entries of liked titles.

    Partial aggregation before the shuffle reduces a heavy user's rows to one
    per genre per task.
    """
    liked = (interactions.where(F.col("rating") >= LIKE_THRESHOLD).select("user_id", "item_id", "rating")
             .join(titles.select(F.col("id").alias("item_id"), split_genres("genres").alias("g")), "item_id"))
    return (liked.select("user_id", (F.col("rating") - NEUTRAL_RATING).cast("long").alias("w"),
                         F.explode("g").alias("genre"))
            .groupBy("user_id", "genre").agg(F.sum("w").alias("weight")))


def genre_weights(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """(user_id, genre, weight, total): genre sums and the user's total over all entries.

    Each liked row adds rating - 3 to every genre entry of its title, so the
    total grows once per genre entry, not once per title.
    """
    sums = genre_sums(interactions, titles)
    total = F.sum("weight").over(Window.partitionBy("user_id"))
    return sums.select("user_id", "genre", "weight", total.alias("total"))


def genre_affinity(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """(user_id, genre, affinity): each user's genre sums divided by their total; sums to 1."""
    w = genre_weights(interactions, titles)
    return (w.where(F.col("weight") > 0)
            .select("user_id", "genre", (F.col("weight") / F.col("total")).alias("affinity")))


def id_space(viewers: DataFrame, titles: DataFrame) -> DataFrame:
    """One row: the largest viewer id and title id (0 for an empty table), not row counts."""
    ids = (viewers.select(F.col("id").alias("u"), F.lit(None).cast("long").alias("i"))
           .unionByName(titles.select(F.lit(None).cast("long").alias("u"), F.col("id").alias("i"))))
    return ids.agg(F.coalesce(F.max("u"), F.lit(0)).cast("long").alias("num_users"),
                   F.coalesce(F.max("i"), F.lit(0)).cast("long").alias("num_items"))
