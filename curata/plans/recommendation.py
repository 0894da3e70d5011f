"""Jobs of the baseline recommender and the features it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import features, recommend
from curata.plans.common import Tables
from curata.schemas import DEFAULT_CANDIDATES, DEFAULT_K

# Genre entries of every title: split on ',', stripped, empty parts dropped (DuckDB).
TITLE_GENRES_SQL = r"""
SELECT id AS item_id, title, genres,
       coalesce(list_filter(list_transform(string_split(genres, ','),
                                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                            lambda x: x <> ''), []) AS g
FROM titles
"""

ITEM_STATS_SQL = """
SELECT t.id AS item_id, t.title, t.genres,
       CAST(coalesce(s.c, 0) AS BIGINT) AS interaction_count,
       CAST(coalesce(s.a, 0.0) AS DOUBLE) AS avg_rating
FROM titles t
LEFT JOIN (SELECT item_id, count(*) AS c, avg(rating) AS a FROM interactions GROUP BY item_id) s
  ON s.item_id = t.id
"""

ITEM_GENRES_SQL = f"""
SELECT item_id, CAST(pos AS INT) AS pos, genre
FROM (SELECT item_id, unnest(g) AS genre, unnest(range(1, len(g) + 1)) AS pos FROM ({TITLE_GENRES_SQL}))
"""

SEEN_ITEMS_SQL = "SELECT DISTINCT user_id, item_id FROM interactions"

USER_HISTORY_SQL = """
SELECT v.id AS user_id, CAST(count(x.user_id) AS BIGINT) AS n_interactions
FROM viewers v LEFT JOIN interactions x ON x.user_id = v.id
GROUP BY v.id
"""

LIKED_ITEMS_SQL = """
SELECT x.id AS interaction_id, x.user_id, x.item_id, x.rating, t.genres
FROM interactions x JOIN titles t ON t.id = x.item_id
WHERE x.rating >= 4
"""

GENRE_AFFINITY_SQL = f"""
WITH tg AS ({TITLE_GENRES_SQL}),
liked AS (SELECT x.user_id, x.rating - 3 AS w, unnest(tg.g) AS genre
          FROM interactions x JOIN tg ON tg.item_id = x.item_id WHERE x.rating >= 4),
gw AS (SELECT user_id, genre, CAST(sum(w) AS BIGINT) AS weight FROM liked GROUP BY user_id, genre)
SELECT user_id, genre, weight / sum(weight) OVER (PARTITION BY user_id) AS affinity
FROM gw WHERE weight > 0
"""

ID_SPACE_SQL = """
SELECT CAST(coalesce((SELECT max(id) FROM viewers), 0) AS BIGINT) AS num_users,
       CAST(coalesce((SELECT max(id) FROM titles), 0) AS BIGINT) AS num_items
"""


def pool_sql(limit: int = DEFAULT_CANDIDATES) -> str:
    """Pool titles with their score components (DuckDB)."""
    return f"""
WITH stats AS ({ITEM_STATS_SQL}),
pool AS (SELECT *, CAST(row_number() OVER (ORDER BY interaction_count DESC, item_id) AS INT) AS pool_rank
         FROM stats ORDER BY interaction_count DESC, item_id LIMIT {limit}),
mx AS (SELECT greatest(max(interaction_count), 1) AS m FROM pool)
SELECT pool.*, ln(1 + interaction_count) / ln(1 + m) AS popularity_score,
       least(greatest(avg_rating / 5.0, 0.0), 1.0) AS avg_rating_score
FROM pool, mx
"""


CANDIDATE_POOL_SQL = f"""
SELECT pool_rank, item_id, interaction_count, avg_rating FROM ({pool_sql()})
"""

ITEM_SCORES_SQL = f"""
SELECT item_id, interaction_count, avg_rating, popularity_score, avg_rating_score FROM ({pool_sql()})
"""


def candidates_sql(limit: int = DEFAULT_CANDIDATES) -> str:
    """Every (viewer, unseen pool title) with all score components (DuckDB)."""
    return f"""
WITH tg AS ({TITLE_GENRES_SQL}),
scored AS ({pool_sql(limit)}),
liked AS (SELECT x.user_id, x.rating - 3 AS w, unnest(tg.g) AS genre
          FROM interactions x JOIN tg ON tg.item_id = x.item_id WHERE x.rating >= 4),
gw AS (SELECT user_id, genre, CAST(sum(w) AS BIGINT) AS weight FROM liked GROUP BY user_id, genre),
aff AS (SELECT user_id, genre, weight / sum(weight) OVER (PARTITION BY user_id) AS affinity FROM gw),
seen AS (SELECT DISTINCT user_id, item_id FROM interactions),
cand AS (SELECT v.id AS user_id, s.item_id, s.interaction_count, s.avg_rating,
                s.popularity_score, s.avg_rating_score
         FROM viewers v CROSS JOIN scored s
         WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = v.id AND seen.item_id = s.item_id)),
pg AS (SELECT item_id, unnest(g) AS genre FROM tg),
gm AS (SELECT c.user_id, c.item_id, sum(a.affinity) AS s
       FROM cand c JOIN pg ON pg.item_id = c.item_id
       JOIN aff a ON a.user_id = c.user_id AND a.genre = pg.genre
       GROUP BY c.user_id, c.item_id)
SELECT c.*, least(greatest(coalesce(gm.s, 0.0), 0.0), 1.0) AS genre_match_score
FROM cand c LEFT JOIN gm ON gm.user_id = c.user_id AND gm.item_id = c.item_id
"""


UNSEEN_CANDIDATES_SQL = f"SELECT user_id, item_id FROM ({candidates_sql()})"

GENRE_MATCH_SQL = f"SELECT user_id, item_id, genre_match_score FROM ({candidates_sql()})"


def recommend_baseline_sql(k: int = DEFAULT_K, limit: int = DEFAULT_CANDIDATES) -> str:
    """Top-k unseen titles per viewer by the baseline score (DuckDB)."""
    return f"""
WITH c AS ({candidates_sql(limit)}),
s AS (SELECT *, 0.55 * popularity_score + 0.25 * avg_rating_score + 0.20 * genre_match_score AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY floor(score * 1e9 + 0.5) DESC, interaction_count DESC, item_id) AS rank
      FROM s)
SELECT user_id, CAST(rank AS INT) AS rank, item_id, score, popularity_score, avg_rating_score,
       genre_match_score, interaction_count, avg_rating
FROM r WHERE rank <= {k}
"""


RECOMMEND_BASELINE_SQL = recommend_baseline_sql()


def user_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions per viewer, 0 for viewers without any."""
    t = Tables(spark, tables_dir)
    return features.user_history(t.viewers, t.interactions)


def seen_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles each user has interacted with."""
    return features.seen_items(Tables(spark, tables_dir).interactions)


def item_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction count and mean rating of every title."""
    t = Tables(spark, tables_dir)
    return features.item_stats(t.titles, t.interactions)


def item_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned genre rows of every title."""
    return features.item_genres(Tables(spark, tables_dir).titles)


def liked_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liked interactions with their title's genres."""
    t = Tables(spark, tables_dir)
    return features.liked_items(t.interactions, t.titles)


def genre_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized genre profile of every user with liked titles."""
    t = Tables(spark, tables_dir)
    return features.genre_affinity(t.interactions, t.titles)


def id_space_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest viewer and title ids."""
    t = Tables(spark, tables_dir)
    return features.id_space(t.viewers, t.titles)


def candidate_pool_job(spark: SparkSession, tables_dir: str,
                       candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """The globally most interacted-with titles."""
    t = Tables(spark, tables_dir)
    pool = recommend.candidate_pool(features.item_stats(t.titles, t.interactions), candidates_limit)
    return pool.select("pool_rank", "item_id", "interaction_count", "avg_rating")


def item_scores_job(spark: SparkSession, tables_dir: str,
                    candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Popularity and rating components of each pool title."""
    t = Tables(spark, tables_dir)
    pool = recommend.candidate_pool(features.item_stats(t.titles, t.interactions), candidates_limit)
    return recommend.item_scores(pool).select("item_id", "interaction_count", "avg_rating",
                                              "popularity_score", "avg_rating_score")


def unseen_candidates_job(spark: SparkSession, tables_dir: str,
                          candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Pool titles each viewer has not interacted with."""
    t = Tables(spark, tables_dir)
    return recommend.unseen_candidates(t.viewers, t.titles, t.interactions, candidates_limit)


def genre_match_job(spark: SparkSession, tables_dir: str,
                    candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Genre-match component for every unseen candidate pair."""
    t = Tables(spark, tables_dir)
    return recommend.genre_match(t.viewers, t.titles, t.interactions, candidates_limit)


def recommend_baseline_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                           candidates_limit: int = DEFAULT_CANDIDATES) -> DataFrame:
    """Top-k unseen titles for every viewer by the baseline blend."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_baseline(t.viewers, t.titles, t.interactions, k, candidates_limit)
