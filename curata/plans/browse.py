"""Browsing and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import browse, quality
from curata.plans.common import Tables
from curata.schemas import STORED_TABLES

LIST_USERS_SQL = "SELECT id, age, gender, occupation, zip_code FROM viewers ORDER BY id LIMIT 10"

LIST_ITEMS_SQL = "SELECT id, title, release_date, genres FROM titles ORDER BY id LIMIT 10"

RECENT_INTERACTIONS_SQL = """
SELECT user_id, CAST(pos AS INT) AS pos, item_id, event_type, rating, weight, platform, ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, id DESC) AS pos
      FROM interactions) WHERE pos <= 20
"""

RECENT_IMPRESSIONS_SQL = """
SELECT user_id, CAST(pos AS INT) AS pos, recset_id, platform, ts, k, engine, item_ids_json
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, recset_id) AS pos
      FROM (SELECT DISTINCT recset_id, user_id, platform, ts, k, engine, item_ids_json FROM rec_impressions))
WHERE pos <= 10
"""

RECENT_ENGAGEMENTS_SQL = """
SELECT recset_id, CAST(pos AS INT) AS pos, id, user_id, item_id, action_type, platform, ts
FROM (SELECT *, row_number() OVER (PARTITION BY recset_id ORDER BY ts DESC, id DESC) AS pos FROM engagements)
WHERE pos <= 50
"""


def _integrity_sql() -> str:
    from curata.schemas import FOREIGN_KEYS, PRIMARY_KEYS
    parts = []
    for name, schema in STORED_TABLES.items():
        for f in schema.fields:
            if not f.nullable:
                parts.append(f"SELECT '{name}' AS table_name, 'not_null:{f.name}' AS rule, "
                             f"count(*) FILTER (WHERE {f.name} IS NULL) AS violations FROM {name}")
        key = PRIMARY_KEYS[name]
        parts.append(f"SELECT '{name}', 'primary_key', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', 'fk:{column}', count(*) FROM {child} WHERE {column} IS NOT NULL "
                     f"AND {column} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)")
    return "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (" + \
        " UNION ALL ".join(parts) + ")"


CHECK_INTEGRITY_SQL = _integrity_sql()


def list_users_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The first viewers by id."""
    return browse.list_users(Tables(spark, tables_dir).viewers, limit)


def list_items_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The first titles by id."""
    return browse.list_items(Tables(spark, tables_dir).titles, limit)


def recent_interactions_job(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The newest interactions of every user."""
    return browse.recent_interactions(Tables(spark, tables_dir).interactions, limit)


def recent_impressions_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The newest served lists of every user."""
    return browse.recent_impressions(Tables(spark, tables_dir).rec_impressions, limit)


def recent_engagements_job(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The newest engagements of every served list."""
    return browse.recent_engagements(Tables(spark, tables_dir).engagements, limit)


def check_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations of the five stored tables."""
    t = Tables(spark, tables_dir)
    return quality.check_integrity({name: getattr(t, name) for name in STORED_TABLES})
