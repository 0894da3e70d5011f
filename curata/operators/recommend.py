"""The baseline recommender: top-k unseen pool titles per viewer.

score = 0.55 * popularity + 0.25 * mean rating + 0.20 * genre match, where
popularity = ln(1 + count) / ln(1 + max count in the pool), the rating part is
avg_rating / 5 clamped to 0..1 and the genre match is the user's affinity summed
over the title's genre entries, clamped to 0..1.

Plan: title statistics are aggregated (map-side combine) and cut to the pool,
a top-N of at most `candidates_limit` rows. Blocks of at most POOL_BLOCK of its
titles are the only thing broadcast; the best titles of several blocks are merged
per user. Each user's seen pool positions and integer
genre weights are aggregated by user (bounded by the pool and the genre
vocabulary), and a vectorized kernel scores blocks of users against the pool
inside the tasks; the users x pool pairs are never shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions import split_genres
from curata.operators import kernels
from curata.operators.features import genre_sums, item_stats
from curata.session import new_run_dir, spread
from curata.schemas import DEFAULT_CANDIDATES, DEFAULT_K, RATING_SCALE, W_POPULARITY, W_RATING

# Titles of the candidate pool that are collected and broadcast together; a larger pool is scored in blocks.
POOL_BLOCK = 100_000

RECS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("popularity_score", T.DoubleType()),
    T.StructField("avg_rating_score", T.DoubleType()),
    T.StructField("genre_match_score", T.DoubleType()),
    T.StructField("interaction_count", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
])

UNSEEN_SCHEMA = "user_id bigint, item_id bigint"

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("genre_match_score", T.DoubleType()),
])


def _check_limit(candidates_limit: int) -> None:
    if candidates_limit < 1:
        raise ValueError("candidates_limit must be at least 1")


def candidate_pool(stats: DataFrame, candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """The most interacted-with titles: (pool_rank, item_id, interaction_count, avg_rating, genres).

    Ordered by interaction_count desc, then item_id asc, cut to candidates_limit
    rows before any seen filter (a top-N, planned as TakeOrderedAndProject).
    """
    _check_limit(candidates_limit)
    top = stats.orderBy(F.desc("interaction_count"), F.asc("item_id")).limit(candidates_limit)
    order = Window.orderBy(F.desc("interaction_count"), F.asc("item_id"))
    return top.select(F.row_number().over(order).cast("int").alias("pool_rank"),
                      "item_id", "interaction_count", "avg_rating", "genres")


def item_scores(pool: DataFrame) -> DataFrame:
    """Popularity and rating components of every pool title; both lie in 0..1."""
    max_count = F.greatest(F.max("interaction_count").over(Window.partitionBy()), F.lit(1))
    return pool.select(
        "pool_rank", "item_id", "interaction_count", "avg_rating", "genres",
        (F.log1p(F.col("interaction_count").cast("double")) / F.log1p(max_count.cast("double")))
        .alias("popularity_score"),
        F.least(F.greatest(F.col("avg_rating") / F.lit(RATING_SCALE), F.lit(0.0)), F.lit(1.0))
        .alias("avg_rating_score"))


def pool_blocks(pool: DataFrame, candidates_limit: int) -> list[DataFrame]:
    """The pool in blocks of at most POOL_BLOCK titles by pool_rank; several blocks read a stored copy of it."""
    if candidates_limit <= POOL_BLOCK:
        return [pool]
    spark = pool.sparkSession
    path = f"{new_run_dir(spark, 'candidate-pool')}/pool"
    pool.write.parquet(path)
    stored = spark.read.schema(pool.schema).parquet(path)
    return [stored.where(F.col("pool_rank").between(start + 1, start + POOL_BLOCK))
            for start in range(0, max(stored.count(), 1), POOL_BLOCK)]


def best_of_blocks(lists: list[DataFrame], k: int, order: list) -> DataFrame:
    """Each user's k best rows by order from the ranked lists of all pool blocks."""
    if len(lists) == 1:
        return lists[0]
    ranked = reduce(DataFrame.unionByName, lists).withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order, F.desc("interaction_count"), "item_id")))
    return ranked.where(F.col("rank") <= k)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """df with a broadcast hint if its known number of rows is small enough for one."""
    return F.broadcast(df) if rows <= POOL_BLOCK else df


def pool_positions(spark: SparkSession, item_ids) -> DataFrame:
    """(item_id, pos) of one pool block's titles, to find the ones that users have seen."""
    return small_side(spark.createDataFrame([(int(i), p) for p, i in enumerate(item_ids)], "item_id bigint, pos int"),
                      len(item_ids))


def pool_arrays(scored_pool: DataFrame) -> tuple[kernels.PoolArrays, list[str]]:
    """Collect one pool block into NumPy arrays, plus its genre vocabulary."""
    rows = (scored_pool.select("pool_rank", "item_id", "interaction_count", "avg_rating",
                               "popularity_score", "avg_rating_score", split_genres("genres").alias("g"))
            .orderBy("pool_rank").collect())
    vocab: dict[str, int] = {}
    genre_ids = [vocab.setdefault(g, len(vocab)) for r in rows for g in r["g"]]
    pop = np.array([r["popularity_score"] for r in rows], dtype=np.float64)
    rate = np.array([r["avg_rating_score"] for r in rows], dtype=np.float64)
    arrays = kernels.PoolArrays(
        item_id=np.array([r["item_id"] for r in rows], dtype=np.int64),
        interaction_count=np.array([r["interaction_count"] for r in rows], dtype=np.int64),
        avg_rating=np.array([r["avg_rating"] for r in rows], dtype=np.float64),
        popularity=pop, rating_score=rate,
        base=W_POPULARITY * pop + W_RATING * rate,
        genre_ids=np.array(genre_ids, dtype=np.int64),
        genre_counts=np.array([len(r["g"]) for r in rows], dtype=np.int64))
    return arrays, list(vocab)


def seen_positions(interactions: DataFrame, pool_ids: DataFrame) -> DataFrame:
    """(user_id, seen_pos): the pool positions of the titles each user has interacted with."""
    return (interactions.select("user_id", "item_id").join(pool_ids, "item_id")
            .groupBy("user_id").agg(F.collect_set("pos").alias("seen_pos")))


def user_profiles(users: DataFrame, interactions: DataFrame, titles: DataFrame, pool_ids: DataFrame,
                  vocab: DataFrame) -> DataFrame:
    """One row per user: seen pool positions and integer genre weights over the pool's genres."""
    sums = genre_sums(interactions, titles).join(vocab, "genre", "left")
    in_pool = F.col("g").isNotNull()
    prof = (sums.groupBy("user_id")
            .agg(F.collect_list(F.when(in_pool, F.col("g"))).alias("g_idx"),
                 F.collect_list(F.when(in_pool, F.col("weight"))).alias("g_w"),
                 F.sum("weight").alias("total")))
    joined = users.join(seen_positions(interactions, pool_ids), "user_id", "left").join(prof, "user_id", "left")
    return spread(joined, "user_id")


def interactions_of(interactions: DataFrame, users: DataFrame | None) -> DataFrame:
    """The interactions of the given users only, before anything is aggregated (all without users)."""
    return interactions if users is None else interactions.join(users.select("user_id"), "user_id", "left_semi")


def _prepare(viewers: DataFrame, titles: DataFrame, interactions: DataFrame, candidates_limit: int,
             users: DataFrame | None, stats: DataFrame | None = None):
    """For every pool block: its broadcast arrays and the users' profiles."""
    spark = viewers.sparkSession
    scored = item_scores(candidate_pool(stats or item_stats(titles, interactions), candidates_limit))
    own = interactions_of(interactions, users)
    if users is None:
        users = viewers.select(F.col("id").alias("user_id"))
    for block in pool_blocks(scored, candidates_limit):
        arrays, vocab = pool_arrays(block)
        vocab_df = spark.createDataFrame([(g, i) for i, g in enumerate(vocab)], "genre string, g int")
        profiles = user_profiles(users, own, titles, pool_positions(spark, arrays.item_id),
                                 small_side(vocab_df, len(vocab)))
        yield spark.sparkContext.broadcast(arrays), profiles


def recommend_baseline(viewers: DataFrame, titles: DataFrame, interactions: DataFrame,
                       k: int = DEFAULT_K, candidates_limit: int = DEFAULT_CANDIDATES,
                       users: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Top-k unseen pool titles for every viewer (or for the given `users(user_id)`).

    stats takes the result of item_stats, where the caller keeps it up to date.

    Ties on score (within 1e-9) are broken by interaction_count desc, then
    item_id asc. A user who has seen most of the pool gets fewer than k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def best(arrays, profiles: DataFrame) -> DataFrame:
        return profiles.mapInArrow(lambda batches: kernels.baseline_top_k(batches, arrays.value, k), RECS_SCHEMA)

    lists = [best(*block) for block in _prepare(viewers, titles, interactions, candidates_limit, users, stats)]
    return best_of_blocks(lists, k, [F.floor(F.col("score") * kernels.SCORE_GRID + 0.5).desc()])


def unseen_candidates(viewers: DataFrame, titles: DataFrame, interactions: DataFrame,
                      candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """(user_id, item_id): pool titles each viewer has not interacted with."""
    spark = viewers.sparkSession
    users = viewers.select(F.col("id").alias("user_id"))

    def unseen(block: DataFrame) -> DataFrame:
        ids = np.array([r["item_id"] for r in block.select("item_id").collect()], dtype=np.int64)
        item_id = spark.sparkContext.broadcast(ids)
        seen = seen_positions(interactions, pool_positions(spark, ids))
        return spread(users.join(seen, "user_id", "left"), "user_id").mapInArrow(
            lambda batches: kernels.unseen_titles(batches, item_id.value), UNSEEN_SCHEMA)

    pool = candidate_pool(item_stats(titles, interactions), candidates_limit)
    return reduce(DataFrame.unionByName, [unseen(block) for block in pool_blocks(pool, candidates_limit)])


def genre_match(viewers: DataFrame, titles: DataFrame, interactions: DataFrame,
                candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """(user_id, item_id, genre_match_score) for every viewer and unseen pool title."""
    def matches(arrays, profiles: DataFrame) -> DataFrame:
        return profiles.mapInArrow(lambda batches: kernels.baseline_candidates(batches, arrays.value), CANDIDATES_SCHEMA)

    return reduce(DataFrame.unionByName, [
        matches(*block) for block in _prepare(viewers, titles, interactions, candidates_limit, None)])
