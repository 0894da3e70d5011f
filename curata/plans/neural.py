"""Jobs of the neural recommender with the fixed-weight model, and training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import features, neural, nn, recommend
from curata.plans.common import Tables, output_dir
from curata.plans.recommendation import candidates_sql
from curata.schemas import DEFAULT_CANDIDATES, DEFAULT_K

# The fixed model covers ids up to this many below the largest viewer and title ids,
# so some users and titles lie outside it.
FIXED_MODEL_MARGIN = 5


def fixed_model_for(t: Tables) -> nn.Model:
    """The fixed-weight model sized from the tables' id space."""
    space = features.id_space(t.viewers, t.titles).first()
    return nn.fixed_model(t.spark, space["num_users"] - FIXED_MODEL_MARGIN, space["num_items"] - FIXED_MODEL_MARGIN)


def _w(t: int, r: str, c: str) -> str:
    return f"((({r}) * 7919 + ({c}) * 104729 + ({r}) * ({c}) * 31 + {t} * 613) % 10007 % 41 - 20) / 64"


SIZES_SQL = f"""(SELECT max(id) - {FIXED_MODEL_MARGIN} AS nu, (SELECT max(id) FROM titles) - {FIXED_MODEL_MARGIN} AS ni
                FROM viewers)"""


def fixed_logit_sql(pairs_sql: str) -> str:
    """Adds `logit` to rows of pairs_sql (with user_id, item_id) by the fixed-weight network (DuckDB).

    The dense weights are built once, in a one-row table, and every pair only
    takes dot products with them.
    """
    return f"""
WITH p AS ({pairs_sql}),
m AS (SELECT
  (SELECT list(list_transform(range(64), lambda c: {_w(3, 'j', 'c')}) ORDER BY j) FROM range(64) t(j)) AS w3,
  (SELECT list({_w(3, 'j', '64')} ORDER BY j) FROM range(64) t(j)) AS b3,
  (SELECT list(list_transform(range(64), lambda c: {_w(4, 'j', 'c')}) ORDER BY j) FROM range(32) t(j)) AS w4,
  (SELECT list({_w(4, 'j', '64')} ORDER BY j) FROM range(32) t(j)) AS b4,
  list_transform(range(32), lambda c: {_w(5, '0', 'c')}) AS w5,
  {_w(5, '0', '32')} AS b5),
x AS (SELECT p.*, list_concat(list_transform(range(32), lambda c: {_w(1, 'p.user_id - 1', 'c')}),
                              list_transform(range(32), lambda c: {_w(2, 'p.item_id - 1', 'c')})) AS x FROM p),
h1 AS (SELECT x.* EXCLUDE (x), list_transform(range(64), lambda j: greatest(
          list_dot_product(x.x, m.w3[j + 1]) + m.b3[j + 1], 0.0)) AS h FROM x, m),
h2 AS (SELECT h1.* EXCLUDE (h), list_transform(range(32), lambda j: greatest(
          list_dot_product(h1.h, m.w4[j + 1]) + m.b4[j + 1], 0.0)) AS h FROM h1, m)
SELECT h2.* EXCLUDE (h), list_dot_product(h2.h, m.w5) + m.b5 - 0.5 AS logit
FROM h2, m
"""


SCORE_PAIRS_SQL = f"""
SELECT user_id, item_id, logit, 1 / (1 + exp(-logit)) AS p_like FROM ({fixed_logit_sql(f'''
  SELECT DISTINCT user_id, item_id FROM interactions, {SIZES_SQL} s
  WHERE user_id BETWEEN 1 AND s.nu AND item_id BETWEEN 1 AND s.ni''')})
"""

EVALUATE_MODEL_SQL = f"""
SELECT count(*) AS n,
       coalesce(avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))), 0.0) AS loss,
       coalesce(avg(CASE WHEN (1 / (1 + exp(-logit)) >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END), 0.0) AS accuracy
FROM ({fixed_logit_sql(f'''
  SELECT user_id, item_id, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label FROM interactions, {SIZES_SQL} s
  WHERE rating IS NOT NULL AND user_id BETWEEN 1 AND s.nu AND item_id BETWEEN 1 AND s.ni''')})
"""

SCORABLE_CANDIDATES_SQL = f"""
SELECT c.user_id, c.item_id FROM ({candidates_sql()}) c, {SIZES_SQL} s
WHERE c.user_id BETWEEN 1 AND s.nu AND c.item_id BETWEEN 1 AND s.ni
"""

RECOMMEND_NN_SQL = f"""
SELECT user_id, CAST(rank AS INT) AS rank, item_id, logit, p_like, interaction_count, avg_rating
FROM (SELECT *, 1 / (1 + exp(-logit)) AS p_like,
             row_number() OVER (PARTITION BY user_id ORDER BY logit DESC, interaction_count DESC, item_id) AS rank
      FROM ({fixed_logit_sql(f'''
        SELECT c.user_id, c.item_id, c.interaction_count, c.avg_rating FROM ({candidates_sql()}) c, {SIZES_SQL} s
        WHERE c.user_id BETWEEN 1 AND s.nu AND c.item_id BETWEEN 1 AND s.ni''')}))
WHERE rank <= 10
"""

_GENRE_LIST = r"""coalesce(list_filter(list_transform(string_split(t.genres, ','),
          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), [])"""

RANK_CATALOG_SQL = f"""
WITH r AS (
  SELECT *, 1 / (1 + exp(-logit)) AS p_like,
         row_number() OVER (PARTITION BY user_id ORDER BY logit DESC, item_id) AS rank
  FROM ({fixed_logit_sql(f'''
    SELECT v.id AS user_id, it.i AS item_id FROM viewers v, {SIZES_SQL} s, range(1, 201) it(i)
    WHERE v.id BETWEEN 1 AND s.nu AND it.i <= s.ni''')}))
SELECT r.user_id, CAST(r.rank AS INT) AS rank, r.item_id, r.logit, r.p_like,
       CASE WHEN t.id IS NULL THEN 'item_' || CAST(r.item_id AS VARCHAR) ELSE t.title END AS title,
       CASE WHEN t.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE {_GENRE_LIST} END AS genres
FROM r LEFT JOIN titles t ON t.id = r.item_id WHERE r.rank <= 5
"""

ENRICH_ITEMS_SQL = f"""
SELECT s.user_id, s.item_id, s.logit,
       CASE WHEN t.id IS NULL THEN 'item_' || CAST(s.item_id AS VARCHAR) ELSE t.title END AS title,
       CASE WHEN t.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE {_GENRE_LIST} END AS genres
FROM ({SCORE_PAIRS_SQL}) s LEFT JOIN titles t ON t.id = s.item_id
"""

TRAINING_PAIRS_SQL = """
SELECT id AS interaction_id, user_id - 1 AS user_idx, item_id - 1 AS item_idx,
       CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label
FROM interactions WHERE rating IS NOT NULL
"""


def score_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct stored (user, title) pair with the fixed-weight model."""
    t = Tables(spark, tables_dir)
    model = fixed_model_for(t)
    return neural.score_pairs(features.seen_items(t.interactions), model)


def evaluate_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy and accuracy of the fixed-weight model over all training pairs."""
    t = Tables(spark, tables_dir)
    return neural.evaluate_model(neural.training_pairs(t.interactions), fixed_model_for(t))


def model_info_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Publish the fixed-weight model as tables, then report whether it loads and which ids it covers."""
    t = Tables(spark, tables_dir)
    path = output_dir(spark, "model_info", model_dir)
    nn.save_model(spark, fixed_model_for(t), path)
    return model_info(spark, path)


def model_info(spark: SparkSession, model_dir: str) -> DataFrame:
    """(nn_loaded, num_users, num_items) of the model published under model_dir."""
    model = nn.load_model(spark, model_dir)
    row = (True, model.num_users, model.num_items) if model else (False, None, None)
    return spark.createDataFrame([row], "nn_loaded boolean, num_users bigint, num_items bigint")


def scorable_candidates_job(spark: SparkSession, tables_dir: str,
                            candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Unseen candidate pairs the fixed-weight model can score."""
    t = Tables(spark, tables_dir)
    unseen = recommend.unseen_candidates(t.viewers, t.titles, t.interactions, candidates_limit)
    return neural.scorable_candidates(unseen, fixed_model_for(t))


def recommend_nn_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                     candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Top-k unseen pool titles per viewer by the fixed-weight model's logit."""
    t = Tables(spark, tables_dir)
    return neural.recommend_nn(t.viewers, t.titles, t.interactions, fixed_model_for(t), k, candidates_limit)


def rank_catalog_job(spark: SparkSession, tables_dir: str, topk: int = 5, limit_items: int = 200) -> DataFrame:
    """Best five of the first catalog ids for every viewer, by the fixed-weight model."""
    t = Tables(spark, tables_dir)
    return neural.rank_catalog(t.viewers, t.titles, fixed_model_for(t), topk, limit_items)


def enrich_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored stored pairs with title text and genres (fallback for unknown titles)."""
    t = Tables(spark, tables_dir)
    scored = neural.score_pairs(features.seen_items(t.interactions), fixed_model_for(t))
    return neural.enrich_items(scored.select("user_id", "item_id", "logit"), t.titles)


def init_model_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Initial embedding vectors for the whole id space."""
    t = Tables(spark, tables_dir)
    space = features.id_space(t.viewers, t.titles).first()
    return neural.init_embeddings(space["num_users"], space["num_items"], spark, seed=seed)


def training_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled pairs from every rated interaction."""
    return neural.training_pairs(Tables(spark, tables_dir).interactions)


def train_val_split_job(spark: SparkSession, tables_dir: str, seed: int = 42, val_ratio: float = 0.2) -> DataFrame:
    """Seeded split of the training pairs with an exact validation size."""
    return neural.train_val_split(neural.training_pairs(Tables(spark, tables_dir).interactions), seed, val_ratio)
