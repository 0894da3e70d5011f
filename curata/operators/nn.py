"""The embedding network as Spark tables, and its scoring kernels.

Network: concat(U[user_id - 1], I[item_id - 1]) -> Linear(2d, 64) -> ReLU ->
Linear(64, 32) -> ReLU -> Linear(32, 1) = logit; p_like = sigmoid(logit).

A model is four tables: user_emb(idx, vec), item_emb(idx, vec), layers(layer,
unit, weights, bias) for the three dense layers, and meta(num_users, num_items,
embed_dim, label_rule). Embeddings grow with the id space and stay
distributed (joined by idx); the dense layers hold 6,273 numbers and are
broadcast to the scoring tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators.kernels import own_ranks, user_blocks

EMBED_DIM = 32
HIDDEN = (64, 32)
LABEL_RULE = "rating>=4 => 1 else 0"

EMB_SCHEMA = T.StructType([T.StructField("idx", T.LongType()), T.StructField("vec", T.ArrayType(T.DoubleType()))])
LAYER_SCHEMA = T.StructType([
    T.StructField("layer", T.IntegerType()), T.StructField("unit", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())), T.StructField("bias", T.DoubleType())])
META_SCHEMA = T.StructType([
    T.StructField("num_users", T.LongType()), T.StructField("num_items", T.LongType()),
    T.StructField("embed_dim", T.IntegerType()), T.StructField("label_rule", T.StringType())])


@dataclass(frozen=True)
class Dense:
    """The three dense layers as NumPy arrays: weights [out, in] and biases [out]."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    w3: np.ndarray
    b3: np.ndarray

    @property
    def embed_dim(self) -> int:
        return self.w1.shape[1] // 2


@dataclass(frozen=True)
class Model:
    """A model: distributed embedding tables, broadcastable dense layers and id-space sizes."""

    user_emb: DataFrame
    item_emb: DataFrame
    layers: DataFrame
    num_users: int
    num_items: int
    embed_dim: int = EMBED_DIM

    def meta(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.num_users, self.num_items, self.embed_dim, LABEL_RULE)], META_SCHEMA)

    def dense(self) -> Dense:
        return dense_from_rows(self.layers.orderBy("layer", "unit").collect(), self.embed_dim)


def dense_from_rows(rows, embed_dim: int) -> Dense:
    """Assemble the dense layers from (layer, unit, weights, bias) rows; the shapes are checked."""
    sizes = {1: (HIDDEN[0], 2 * embed_dim), 2: (HIDDEN[1], HIDDEN[0]), 3: (1, HIDDEN[1])}
    out = {}
    for layer, (units, inputs) in sizes.items():
        part = sorted((r for r in rows if r["layer"] == layer), key=lambda r: r["unit"])
        if len(part) != units or any(r["unit"] != i or len(r["weights"]) != inputs for i, r in enumerate(part)):
            raise ValueError(f"dense layer {layer} does not have shape {units}x{inputs}")
        out[layer] = (np.array([r["weights"] for r in part], dtype=np.float64),
                      np.array([r["bias"] for r in part], dtype=np.float64))
    return Dense(out[1][0], out[1][1], out[2][0], out[2][1], out[3][0], out[3][1])


def layers_frame(spark: SparkSession, dense: Dense) -> DataFrame:
    rows = []
    for layer, (w, b) in enumerate([(dense.w1, dense.b1), (dense.w2, dense.b2), (dense.w3, dense.b3)], start=1):
        rows += [(layer, u, [float(x) for x in w[u]], float(b[u])) for u in range(w.shape[0])]
    return spark.createDataFrame(rows, LAYER_SCHEMA)


# Fixed-weight test model: w(t, r, c) = ((r*7919 + c*104729 + r*c*31 + t*613) mod 10007 mod 41 - 20) / 64
# for tensor t (1 user embeddings, 2 item embeddings, 3..5 dense layers, last column the bias),
# 0-based row r and column c; the output bias is lowered by 0.5 so both classes occur.
def fixed_weight(t, r, c):
    """The fixed weight formula on integers (NumPy arrays or Spark columns)."""
    return ((r * 7919 + c * 104729 + r * c * 31 + t * 613) % 10007 % 41 - 20) / 64


def _fixed_vec(tensor: int, row: Column, width: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda c: fixed_weight(F.lit(tensor).cast("long"), row, c.cast("long")).cast("double"))


def fixed_model(spark: SparkSession, num_users: int, num_items: int) -> Model:
    """The fixed-weight model over the given id space (all weights are multiples of 1/64)."""
    users = spark.range(max(num_users, 0)).select(F.col("id").alias("idx"), _fixed_vec(1, F.col("id"), EMBED_DIM)
                                                   .alias("vec"))
    items = spark.range(max(num_items, 0)).select(F.col("id").alias("idx"), _fixed_vec(2, F.col("id"), EMBED_DIM)
                                                   .alias("vec"))
    tensors = []
    for t, (units, inputs) in zip((3, 4, 5), [(HIDDEN[0], 2 * EMBED_DIM), (HIDDEN[1], HIDDEN[0]), (1, HIDDEN[1])]):
        r = np.arange(units, dtype=np.int64)[:, None]
        c = np.arange(inputs + 1, dtype=np.int64)[None, :]
        m = fixed_weight(t, r, c).astype(np.float64)
        tensors.append((m[:, :inputs], m[:, inputs].copy()))
    (w1, b1), (w2, b2), (w3, b3) = tensors
    dense = Dense(w1, b1, w2, b2, w3, b3 - 0.5)
    return Model(users, items, layers_frame(spark, dense), int(num_users), int(num_items))


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the four model tables under path (user_emb, item_emb, layers, meta)."""
    base = path.rstrip("/")
    for name, emb in (("user_emb", model.user_emb), ("item_emb", model.item_emb)):
        emb.select("idx", F.col("vec").cast("array<double>").alias("vec")).write.mode("overwrite").parquet(f"{base}/{name}")
    model.layers.write.mode("overwrite").parquet(f"{base}/layers")
    model.meta(spark).write.mode("overwrite").parquet(f"{base}/meta")


def model_status(spark: SparkSession, path: str) -> tuple[Model | None, str]:
    """Load and shape-check a published model; (None, reason) when it is missing or unusable."""
    base = path.rstrip("/")
    try:
        meta_rows = spark.read.schema(META_SCHEMA).parquet(f"{base}/meta").collect()
        user_emb = spark.read.schema(EMB_SCHEMA).parquet(f"{base}/user_emb")
        item_emb = spark.read.schema(EMB_SCHEMA).parquet(f"{base}/item_emb")
        layers = spark.read.schema(LAYER_SCHEMA).parquet(f"{base}/layers")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, "model tables missing"
    if len(meta_rows) != 1:
        return None, "meta must hold one row"
    meta = meta_rows[0]
    dim = meta["embed_dim"]
    if not dim or dim < 1 or meta["num_users"] is None or meta["num_items"] is None:
        return None, "unexpected embedding width or sizes"
    shape = lambda emb, n: emb.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("idx").alias("ids"),
        F.coalesce(F.min("idx"), F.lit(0)).alias("lo"), F.coalesce(F.max("idx"), F.lit(-1)).alias("hi"),
        F.count_if(F.size("vec") != dim).alias("bad")).first()
    for emb, n in ((user_emb, meta["num_users"]), (item_emb, meta["num_items"])):
        s = shape(emb, n)
        if s["rows"] != n or s["ids"] != n or s["bad"] or (n and (s["lo"] != 0 or s["hi"] != n - 1)):
            return None, "embedding table does not match the stored sizes"
    model = Model(user_emb, item_emb, layers, int(meta["num_users"]), int(meta["num_items"]), dim)
    try:
        model.dense()
    except ValueError as exc:
        return None, str(exc)
    return model, "ok"


def load_model(spark: SparkSession, path: str) -> Model | None:
    """The published model, or None when it is missing or its shapes disagree."""
    return model_status(spark, path)[0]


# ---- kernels (run inside tasks) ----

def _vectors(batch: pa.RecordBatch, name: str, dim: int) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    flat = pc.list_flatten(col).to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, dim)


def forward(dense: Dense, u: np.ndarray, i: np.ndarray) -> np.ndarray:
    """Logits of aligned user and item vectors."""
    x = np.concatenate([u, i], axis=1)
    h1 = np.maximum(x @ dense.w1.T + dense.b1, 0.0)
    h2 = np.maximum(h1 @ dense.w2.T + dense.b2, 0.0)
    return (h2 @ dense.w3.T + dense.b3)[:, 0]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def score_batches(batches, dense: Dense, keep: list[str]):
    """mapInArrow body: rows with user vector `u` and item vector `i` -> keep columns + logit, p_like."""
    d = dense.embed_dim
    for batch in batches:
        if batch.num_rows == 0:
            continue
        z = forward(dense, _vectors(batch, "u", d), _vectors(batch, "i", d))
        cols = {name: batch.column(batch.schema.get_field_index(name)) for name in keep}
        cols["logit"] = pa.array(z, pa.float64())
        cols["p_like"] = pa.array(sigmoid(z), pa.float64())
        yield pa.RecordBatch.from_pydict(cols)


@dataclass
class NnPool:
    """Candidate titles in pool order with their first-layer item part precomputed."""

    item_id: np.ndarray
    interaction_count: np.ndarray
    avg_rating: np.ndarray
    item_part: np.ndarray   # [P, 64] = I @ W1[:, d:].T

    @property
    def size(self) -> int:
        return int(self.item_id.shape[0])


def nn_pool(dense: Dense, item_id, interaction_count, avg_rating, item_vecs: np.ndarray) -> NnPool:
    d = dense.embed_dim
    part = item_vecs @ dense.w1[:, d:].T if len(item_id) else np.zeros((0, dense.w1.shape[0]))
    return NnPool(np.asarray(item_id, dtype=np.int64), np.asarray(interaction_count, dtype=np.int64),
                  np.asarray(avg_rating, dtype=np.float64), part)


# Scored user x title cells held at once per task (n users x P titles x 64 hidden units): few enough for the CPU's cache.
CELL_BUDGET = 150_000


def best_positions(key: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, rank from 0 and column of each row's k smallest keys; equal keys keep their order. Only these are sorted."""
    k = min(k, key.shape[1])
    rows, cols = np.nonzero(~(key > np.partition(key, k - 1, axis=1)[:, k - 1:k]))
    order = np.lexsort((key[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[ranks < k], ranks[ranks < k], cols[ranks < k]


def nn_top_k(batches, dense: Dense, pool: NnPool, k: int, use_seen: bool):
    """mapInArrow body: per user (with vector `u` and `seen_pos`), the k best pool titles by logit.

    Ties keep pool order (interaction_count desc, item_id asc for the candidate
    pool, item_id asc for a catalog prefix) because the sort is stable.

    max(i + u, 0) is max(i, -u) + u, so the user's part u passes the second layer once and not for every title.
    """
    d = dense.embed_dim
    p = pool.size
    step = max(1, CELL_BUDGET // max(1, p * dense.w1.shape[0]))
    w2 = np.ascontiguousarray(dense.w2.T)
    first, second = (np.empty((step, p, units)) for units in w2.shape)  # reused: new arrays cost as much as the sums
    for batch in batches:
        for block in user_blocks(batch, p):
            n = block.num_rows
            if n == 0 or p == 0:
                continue
            users = pc.fill_null(block.column(block.schema.get_field_index("user_id")), 0).to_numpy(
                zero_copy_only=False)
            u_part = _vectors(block, "u", d) @ dense.w1[:, :d].T + dense.b1
            # max(x + c, 0) is max(x, -c) + c here too: what c adds to the logit is the same for all titles.
            c = u_part @ w2 + dense.b2
            z = np.empty((n, p))
            for start in range(0, n, step):
                some = slice(start, min(start + step, n))
                h1, h2 = first[:some.stop - start], second[:some.stop - start]
                np.maximum(pool.item_part[None, :, :], -u_part[some, None, :], out=h1)
                np.matmul(h1.reshape(-1, w2.shape[0]), w2, out=h2.reshape(-1, w2.shape[1]))
                np.maximum(h2, -c[some, None, :], out=h2)
                np.matmul(h2, dense.w3[0], out=z[some])
            z += (c @ dense.w3[0] + dense.b3[0])[:, None]
            mask = np.zeros((n, p), dtype=bool)
            if use_seen:
                col = block.column(block.schema.get_field_index("seen_pos"))
                lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
                pos = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.int64)
                mask[np.repeat(np.arange(n), lengths), pos] = True
            key = np.where(mask, np.inf, -z)
            rows, ranks, cols = best_positions(key, k)
            own = own_ranks(block, min(k, p))
            wanted = ~mask[rows, cols] & (own if own is True else own[rows, ranks])
            rows, ranks, cols = rows[wanted], ranks[wanted], cols[wanted]
            logit = z[rows, cols]
            yield pa.RecordBatch.from_pydict({
                "user_id": users[rows].astype(np.int64),
                "rank": (ranks + 1).astype(np.int32),
                "item_id": pool.item_id[cols],
                "logit": logit,
                "p_like": sigmoid(logit),
                "interaction_count": pool.interaction_count[cols],
                "avg_rating": pool.avg_rating[cols],
            })
