"""Neural recommender operators: pair scoring, evaluation, top-k over the pool, catalog ranking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions import split_genres
from curata.operators import nn
from curata.operators.features import item_stats
from curata.operators.recommend import (best_of_blocks, candidate_pool, interactions_of, pool_blocks, pool_positions,
                                        seen_positions)
from curata.schemas import DEFAULT_CANDIDATES, DEFAULT_K
from curata.session import spread

SCORED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("logit", T.DoubleType()), T.StructField("p_like", T.DoubleType())])

NN_RECS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()), T.StructField("logit", T.DoubleType()),
    T.StructField("p_like", T.DoubleType()), T.StructField("interaction_count", T.LongType()),
    T.StructField("avg_rating", T.DoubleType())])


def in_model(model: nn.Model, user: str = "user_id", item: str = "item_id"):
    """Rows whose user and item ids lie inside the model's id space."""
    return (F.col(user).between(1, model.num_users)) & (F.col(item).between(1, model.num_items))


def with_vectors(pairs: DataFrame, model: nn.Model) -> DataFrame:
    """Attach user vector `u` and item vector `i` by equi-joins on the embedding index."""
    u = model.user_emb.select(F.col("idx").alias("u_idx"), F.col("vec").alias("u"))
    i = model.item_emb.select(F.col("idx").alias("i_idx"), F.col("vec").alias("i"))
    return (pairs.withColumn("u_idx", F.col("user_id") - 1).withColumn("i_idx", F.col("item_id") - 1)
            .join(u, "u_idx").join(i, "i_idx"))


def score_pairs(pairs: DataFrame, model: nn.Model, keep: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """(keep columns, logit, p_like) for every pair inside the model's id space."""
    spark = pairs.sparkSession
    dense = spark.sparkContext.broadcast(model.dense())
    schema = T.StructType([pairs.schema[c] for c in keep] + [
        T.StructField("logit", T.DoubleType()), T.StructField("p_like", T.DoubleType())])
    vectors = with_vectors(pairs.where(in_model(model)), model).select(*keep, "u", "i")
    cols = list(keep)
    return vectors.mapInArrow(lambda it: nn.score_batches(it, dense.value, cols), schema)


def training_pairs(interactions: DataFrame) -> DataFrame:
    """(interaction_id, user_idx, item_idx, label) for every rated interaction; label = rating >= 4."""
    return interactions.where(F.col("rating").isNotNull()).select(
        F.col("id").alias("interaction_id"), (F.col("user_id") - 1).alias("user_idx"),
        (F.col("item_id") - 1).alias("item_idx"), F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label"))


def cross_entropy(z: F.Column, y: F.Column) -> F.Column:
    """Binary cross-entropy of a logit, in the overflow-free form."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def evaluate_model(pairs: DataFrame, model: nn.Model) -> DataFrame:
    """One row: n, mean cross-entropy and accuracy (p >= 0.5 is class 1); zeros when empty."""
    scored_input = pairs.select((F.col("user_idx") + 1).alias("user_id"), (F.col("item_idx") + 1).alias("item_id"),
                                "label", F.col("interaction_id"))
    scored = score_pairs(scored_input, model, keep=("interaction_id", "user_id", "item_id", "label"))
    return evaluate_logits(scored)


def evaluate_logits(scored: DataFrame) -> DataFrame:
    y = F.col("label").cast("double")
    z = F.col("logit")
    correct = (F.when(F.col("p_like") >= 0.5, 1).otherwise(0) == F.col("label")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.avg(cross_entropy(z, y)), F.lit(0.0)).alias("loss"),
                      F.coalesce(F.avg(correct), F.lit(0.0)).alias("accuracy"))


def _item_vectors(model: nn.Model, item_ids: list[int]) -> np.ndarray:
    """Embedding rows of a bounded list of titles (in the given order)."""
    spark = model.item_emb.sparkSession
    if not item_ids:
        return np.zeros((0, model.embed_dim))
    ids = spark.createDataFrame([(int(i) - 1, p) for p, i in enumerate(item_ids)], "idx bigint, p int")
    rows = model.item_emb.join(F.broadcast(ids), "idx").select("p", "vec").collect()
    out = np.zeros((len(item_ids), model.embed_dim))
    for r in rows:
        out[r["p"]] = r["vec"]
    return out


def nn_candidates(titles: DataFrame, interactions: DataFrame, model: nn.Model,
                  candidates_limit: int, stats: DataFrame | None = None) -> list[tuple[nn.NnPool, DataFrame]]:
    """The pool cut to titles the model can score: for each block, its arrays and (item_id, pos)."""
    spark = titles.sparkSession
    pool = candidate_pool(stats or item_stats(titles, interactions), candidates_limit)
    blocks = []
    for block in pool_blocks(pool, candidates_limit):
        rows = block.where(F.col("item_id").between(1, model.num_items)).orderBy("pool_rank").collect()
        ids = [r["item_id"] for r in rows]
        blocks.append((nn.nn_pool(model.dense(), ids, [r["interaction_count"] for r in rows],
                                  [r["avg_rating"] for r in rows], _item_vectors(model, ids)),
                       pool_positions(spark, ids)))
    return blocks


def recommend_nn(viewers: DataFrame, titles: DataFrame, interactions: DataFrame, model: nn.Model,
                 k: int = DEFAULT_K, candidates_limit: int = DEFAULT_CANDIDATES,
                 users: DataFrame | None = None, candidates: list | None = None) -> DataFrame:
    """Top-k unseen scorable pool titles per viewer by logit; viewers beyond the model get none.

    candidates takes the result of nn_candidates, where the caller has it already.
    """
    spark = viewers.sparkSession
    dense = model.dense()
    own = interactions_of(interactions, users)
    if users is None:
        users = viewers.select(F.col("id").alias("user_id"))
    users = users.where(F.col("user_id").between(1, model.num_users))
    u = model.user_emb.select((F.col("idx") + 1).alias("user_id"), F.col("vec").alias("u"))

    def best(pool: nn.NnPool, pool_ids: DataFrame) -> DataFrame:
        bc = spark.sparkContext.broadcast((dense, pool))
        prepared = spread(users.join(u, "user_id").join(seen_positions(own, pool_ids), "user_id", "left"), "user_id")
        return prepared.mapInArrow(lambda batches: nn.nn_top_k(batches, *bc.value, k, use_seen=True), NN_RECS_SCHEMA)

    blocks = candidates or nn_candidates(titles, interactions, model, candidates_limit)
    return best_of_blocks([best(*block) for block in blocks], k, [F.desc("logit")])


def scorable_candidates(unseen: DataFrame, model: nn.Model) -> DataFrame:
    """Unseen candidate pairs inside the model's id space."""
    return unseen.where(in_model(model))


def rank_catalog(viewers: DataFrame, titles: DataFrame, model: nn.Model, topk: int = 5,
                 limit_items: int = 200) -> DataFrame:
    """For every viewer in the model, the topk of item ids 1..min(limit_items, num_items) by logit.

    No pool and no seen filter; ties go to the smaller item id. Titles are
    joined afterwards, with 'item_<id>' and no genres for ids missing from the catalog.
    """
    spark = viewers.sparkSession
    ids = list(range(1, min(limit_items, model.num_items) + 1))
    dense = model.dense()
    pool = nn.nn_pool(dense, ids, [0] * len(ids), [0.0] * len(ids), _item_vectors(model, ids))
    bc = spark.sparkContext.broadcast((dense, pool))
    users = viewers.select(F.col("id").alias("user_id")).where(F.col("user_id").between(1, model.num_users))
    u = model.user_emb.select((F.col("idx") + 1).alias("user_id"), F.col("vec").alias("u"))

    def run(batches):
        d, p = bc.value
        return nn.nn_top_k(batches, d, p, topk, use_seen=False)

    ranked = spread(users.join(u, "user_id"), "user_id").mapInArrow(run, NN_RECS_SCHEMA)
    return enrich_items(ranked.select("user_id", "rank", "item_id", "logit", "p_like"), titles)


def enrich_items(scored: DataFrame, titles: DataFrame) -> DataFrame:
    """Left lookup of title text and genre list; a missing title gets 'item_<id>' and no genres."""
    t = titles.select(F.col("id").alias("item_id"), F.col("title").alias("t_title"),
                      split_genres("genres").alias("t_genres"), F.lit(True).alias("known"))
    joined = scored.join(t, "item_id", "left")
    return joined.select(
        *[c for c in scored.columns],
        F.when(F.col("known").isNull(), F.concat(F.lit("item_"), F.col("item_id").cast("string")))
        .otherwise(F.col("t_title")).alias("title"),
        F.when(F.col("known").isNull(), F.array().cast("array<string>")).otherwise(F.col("t_genres")).alias("genres"))


def init_embeddings(num_users: int, num_items: int, spark, embed_dim: int = nn.EMBED_DIM, seed: int = 42,
                    std: float = 0.01) -> DataFrame:
    """(kind, idx, vec): one normal(0, std) vector per user and item index, seeded by (seed, kind, idx).

    Values come from a hash of (seed, kind, idx, position) through Box-Muller,
    so they do not depend on partitioning or on the order of evaluation.
    """
    def normals(kind: str):
        two53 = F.lit(float(2 ** 53))

        def uniform(c, salt):
            h = F.xxhash64(F.lit(seed), F.lit(kind), F.col("idx"), c, F.lit(salt))
            return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / two53

        return F.transform(F.sequence(F.lit(0), F.lit(embed_dim - 1)), lambda c: F.lit(std) * F.sqrt(
            F.lit(-2.0) * F.log(uniform(c, 1))) * F.cos(F.lit(2 * np.pi) * uniform(c, 2)))

    users = spark.range(num_users).select(F.lit("user").alias("kind"), F.col("id").alias("idx"))
    items = spark.range(num_items).select(F.lit("item").alias("kind"), F.col("id").alias("idx"))
    return users.unionByName(items).withColumn(
        "vec", F.when(F.col("kind") == "user", normals("user")).otherwise(normals("item")))


def train_val_split(pairs: DataFrame, seed: int = 42, val_ratio: float = 0.2, buckets: int = 1 << 20) -> DataFrame:
    """pairs + split: exactly floor(n * val_ratio) rows get 'val', chosen by a seeded hash.

    Rows are ordered by (hash of seed and row content, interaction_id). The
    cut-off is found from a histogram of hash buckets (one small aggregate),
    so only the one bucket that straddles the cut is ranked row by row.
    """
    if not 0.0 <= val_ratio < 1.0:
        raise ValueError("val_ratio must be in [0, 1)")
    h = F.xxhash64(F.lit(seed), "interaction_id", "user_idx", "item_idx", "label")
    keyed = pairs.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    n = keyed.count()
    n_val = int(n * val_ratio)
    cols = pairs.columns
    if n_val == 0:
        return keyed.select(*cols, F.lit("train").alias("split"))
    hist = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("c"))
    from pyspark.sql import Window
    cum = hist.select("_b", "c", F.sum("c").over(Window.orderBy("_b")).alias("cum"))
    cut = cum.where(F.col("cum") >= n_val).orderBy("_b").first()
    bucket, before = int(cut["_b"]), int(cut["cum"] - cut["c"])
    inside = (keyed.where(F.col("_b") == bucket)
              .withColumn("_r", F.row_number().over(Window.orderBy("_h", "interaction_id")))
              .select(*cols, F.when(F.col("_r") <= n_val - before, "val").otherwise("train").alias("split")))
    outside = keyed.where(F.col("_b") != bucket).select(
        *cols, F.when(F.col("_b") < bucket, "val").otherwise("train").alias("split"))
    return outside.unionByName(inside)
