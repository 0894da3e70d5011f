"""Jobs that measure served lists: PaC reports, trends, coverage and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import metrics
from curata.plans.common import Tables
from curata.schemas import DEFAULT_ACTIONS, DEFAULT_K, DEFAULT_WINDOW_HOURS

# Reporting time used when none is given: 2024-02-01 00:00:00 UTC, the end of the served log.
DEFAULT_NOW = 1706745600


def lists_sql(where: str = "TRUE", k: int = DEFAULT_K) -> str:
    """Distinct impressions with `top`, the first k ids of a valid JSON integer list (DuckDB)."""
    return f"""
SELECT recset_id, user_id, platform, ts, engine,
       CASE WHEN json_type(js) = 'ARRAY'
             AND len(list_filter(json_extract(js, '$[*]'),
                                 lambda e: json_type(e) NOT IN ('BIGINT', 'UBIGINT'))) = 0
            THEN list_transform(json_extract(js, '$[*]'), lambda e: CAST(e AS BIGINT))[1:{k}]
            ELSE CAST([] AS BIGINT[]) END AS top
FROM (SELECT *, CASE WHEN json_valid(item_ids_json) THEN item_ids_json ELSE '[]' END AS js
      FROM (SELECT *, row_number() OVER (PARTITION BY recset_id) AS dup FROM rec_impressions)
      WHERE dup = 1 AND ({where}))
"""


def per_impression_sql(where: str = "TRUE", k: int = DEFAULT_K, window_hours: int = DEFAULT_WINDOW_HOURS,
                       actions: str = "'click'") -> str:
    """Per distinct impression: recommended, hits and pac (DuckDB)."""
    return f"""
WITH lists AS ({lists_sql(where, k)}),
slots AS (SELECT recset_id, unnest(top) AS item_id FROM lists),
att AS (SELECT DISTINCT l.recset_id, e.item_id FROM lists l JOIN engagements e
          ON e.recset_id = l.recset_id AND e.action_type IN ({actions})
         AND e.ts BETWEEN l.ts AND l.ts + {window_hours * 3600}),
h AS (SELECT s.recset_id, count(*) AS hits FROM slots s
      JOIN att a ON a.recset_id = s.recset_id AND a.item_id = s.item_id GROUP BY s.recset_id)
SELECT l.recset_id, l.user_id, l.platform, l.ts, l.engine, CAST(len(l.top) AS INT) AS recommended,
       CAST(coalesce(h.hits, 0) AS INT) AS hits,
       CASE WHEN len(l.top) > 0 THEN coalesce(h.hits, 0) / len(l.top) ELSE 0.0 END AS pac
FROM lists l LEFT JOIN h ON h.recset_id = l.recset_id
"""


PAC_MEASURES_SQL = """
count(*) AS impressions, CAST(coalesce(sum(hits), 0) AS BIGINT) AS total_hits,
CAST(coalesce(sum(recommended), 0) AS BIGINT) AS total_recommended,
coalesce(avg(pac), 0.0) AS pac_mean,
CASE WHEN coalesce(sum(recommended), 0) > 0 THEN sum(hits) / sum(recommended) ELSE 0.0 END AS pac_micro
"""

_RANGE = f"ts BETWEEN {DEFAULT_NOW - 604800} AND {DEFAULT_NOW}"

IMPRESSION_ITEMS_SQL = f"""
SELECT recset_id, CAST(rank AS INT) AS rank, item_id
FROM (SELECT recset_id, unnest(top) AS item_id, unnest(range(1, len(top) + 1)) AS rank FROM ({lists_sql()}))
"""

ATTRIBUTE_ENGAGEMENTS_SQL = f"""
SELECT DISTINCT l.recset_id, e.item_id
FROM ({lists_sql()}) l JOIN engagements e ON e.recset_id = l.recset_id
WHERE e.action_type = 'click' AND e.ts BETWEEN l.ts AND l.ts + 86400
"""

PAC_PER_IMPRESSION_SQL = f"SELECT recset_id, recommended, hits, pac FROM ({per_impression_sql()})"

PAC_REPORT_SQL = f"""
SELECT pac_mean, pac_micro, impressions, total_hits, total_recommended,
       CAST({DEFAULT_NOW - 604800} AS BIGINT) AS start_ts, CAST({DEFAULT_NOW} AS BIGINT) AS end_ts,
       CAST(10 AS INT) AS k, CAST(24 AS INT) AS window_hours, ['click'] AS action_types
FROM (SELECT {PAC_MEASURES_SQL} FROM ({per_impression_sql(_RANGE)}))
"""

PAC_BY_SEGMENT_SQL = f"""
SELECT engine, platform, {PAC_MEASURES_SQL}
FROM ({per_impression_sql(_RANGE)}) GROUP BY CUBE (engine, platform)
"""

PAC_DAILY_TREND_SQL = f"""
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, engine, {PAC_MEASURES_SQL}
FROM ({per_impression_sql()}) GROUP BY ALL
"""

STREAM_PAC_SQL = f"""
SELECT CAST(CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AS period_start, {PAC_MEASURES_SQL}
FROM ({per_impression_sql()}) GROUP BY ALL
"""

PAC_WINDOW_CURVE_SQL = " UNION ALL ".join(
    f"""SELECT CAST({w} AS INT) AS window_hours, CAST(coalesce(sum(hits), 0) AS BIGINT) AS total_hits,
       CAST(coalesce(sum(recommended), 0) AS BIGINT) AS total_recommended, coalesce(avg(pac), 0.0) AS pac_mean,
       CASE WHEN sum(recommended) > 0 THEN sum(hits) / sum(recommended) ELSE 0.0 END AS pac_micro
FROM ({per_impression_sql(window_hours=w)})""" for w in (1, 6, 24, 72, 168))

PAC_BY_RANK_SQL = f"""
WITH lists AS ({lists_sql()}),
slots AS (SELECT recset_id, engine, unnest(top) AS item_id, unnest(range(1, len(top) + 1)) AS rank FROM lists),
att AS ({ATTRIBUTE_ENGAGEMENTS_SQL})
SELECT s.engine, CAST(s.rank AS INT) AS rank, count(*) AS shown, count(a.item_id) AS hits,
       count(a.item_id) / count(*) AS hit_rate
FROM slots s LEFT JOIN att a ON a.recset_id = s.recset_id AND a.item_id = s.item_id
GROUP BY ALL
"""

_VALID_LIST = r"regexp_full_match(item_ids_json, '\s*\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]\s*')"

CATALOG_COVERAGE_SQL = f"""
WITH lists AS ({lists_sql(_VALID_LIST)}),
slots AS (SELECT engine, unnest(top) AS item_id FROM lists),
per AS (SELECT engine, item_id, count(*) AS n FROM slots GROUP BY ALL),
cat AS (SELECT count(*) AS c FROM titles)
SELECT l.engine, l.impressions, CAST(coalesce(p.slots, 0) AS BIGINT) AS slots,
       CAST(coalesce(p.distinct_items, 0) AS BIGINT) AS distinct_items, CAST(cat.c AS BIGINT) AS catalog_items,
       CASE WHEN cat.c > 0 THEN coalesce(p.known, 0) / cat.c ELSE 0.0 END AS coverage,
       CASE WHEN coalesce(p.slots, 0) > 0 THEN p.top_n / p.slots ELSE 0.0 END AS top_item_share
FROM (SELECT engine, count(*) AS impressions FROM lists GROUP BY engine) l
LEFT JOIN (SELECT engine, sum(n) AS slots, count(*) AS distinct_items, max(n) AS top_n,
                  count(*) FILTER (WHERE item_id IN (SELECT id FROM titles)) AS known
           FROM per GROUP BY engine) p ON p.engine = l.engine
CROSS JOIN cat
"""

SEEN_FILTER_AUDIT_SQL = f"""
WITH lists AS ({lists_sql()}),
slots AS (SELECT recset_id, user_id, engine, ts, unnest(top) AS item_id FROM lists),
fs AS (SELECT user_id, item_id, min(ts) AS first_ts FROM interactions WHERE ts IS NOT NULL GROUP BY ALL),
per AS (SELECT s.recset_id, s.engine, count(*) AS positions,
               count(*) FILTER (WHERE fs.first_ts <= s.ts) AS seen_positions
        FROM slots s LEFT JOIN fs ON fs.user_id = s.user_id AND fs.item_id = s.item_id GROUP BY ALL)
SELECT engine, CAST(sum(positions) AS BIGINT) AS positions, CAST(sum(seen_positions) AS BIGINT) AS seen_positions,
       sum(seen_positions) / sum(positions) AS seen_share,
       count(*) FILTER (WHERE seen_positions > 0) AS lists_with_seen
FROM per GROUP BY engine
"""

PAC_BY_HISTORY_SQL = f"""
WITH per AS ({per_impression_sql()}),
h AS (SELECT user_id, count(*) AS n FROM interactions GROUP BY user_id),
j AS (SELECT p.*, coalesce(h.n, 0) AS hn FROM per p LEFT JOIN h ON h.user_id = p.user_id)
SELECT engine,
       CASE WHEN hn >= 100 THEN '100+' WHEN hn >= 20 THEN '20-99' WHEN hn >= 5 THEN '5-19'
            WHEN hn >= 1 THEN '1-4' ELSE '0' END AS segment,
       CAST(CASE WHEN hn >= 100 THEN 100 WHEN hn >= 20 THEN 20 WHEN hn >= 5 THEN 5
                 WHEN hn >= 1 THEN 1 ELSE 0 END AS INT) AS min_interactions,
       count(DISTINCT user_id) AS viewers, {PAC_MEASURES_SQL}
FROM j GROUP BY ALL
"""

PAC_BY_ACTION_SQL = f"""
WITH lists AS ({lists_sql()}),
slots AS (SELECT recset_id, engine, unnest(top) AS item_id FROM lists),
att AS (SELECT DISTINCT l.recset_id, e.action_type, e.item_id FROM lists l JOIN engagements e
          ON e.recset_id = l.recset_id AND e.ts BETWEEN l.ts AND l.ts + 86400),
per AS (SELECT s.recset_id, s.engine, a.action_type, count(*) AS hits
        FROM slots s JOIN att a ON a.recset_id = s.recset_id AND a.item_id = s.item_id GROUP BY ALL),
tot AS (SELECT engine, count(*) AS impressions, CAST(sum(len(top)) AS BIGINT) AS total_recommended
        FROM lists GROUP BY engine)
SELECT p.engine, p.action_type, t.impressions, count(*) AS lists_engaged, CAST(sum(p.hits) AS BIGINT) AS total_hits,
       t.total_recommended, sum(p.hits / len(l.top)) / t.impressions AS pac_mean,
       CASE WHEN t.total_recommended > 0 THEN sum(p.hits) / t.total_recommended ELSE 0.0 END AS pac_micro
FROM per p JOIN lists l ON l.recset_id = p.recset_id JOIN tot t ON t.engine = p.engine
GROUP BY p.engine, p.action_type, t.impressions, t.total_recommended
"""

FILTER_IMPRESSIONS_SQL = f"""
SELECT recset_id, user_id, platform, ts, k, engine, item_ids_json
FROM (SELECT *, row_number() OVER (PARTITION BY recset_id) AS dup FROM rec_impressions)
WHERE dup = 1 AND {_RANGE} AND platform = 'mobile' AND engine = 'nn'
"""


def impression_items_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Ranked (impression, rank, title) rows of every served list."""
    return metrics.impression_items(Tables(spark, tables_dir).rec_impressions, k)


def attribute_engagements_job(spark: SparkSession, tables_dir: str, window_hours: int = DEFAULT_WINDOW_HOURS,
                              action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Titles of each impression that got an allowed action inside its window."""
    t = Tables(spark, tables_dir)
    return metrics.attribute_engagements(t.rec_impressions, t.engagements, window_hours, action_types)


def filter_impressions_job(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW,
                           start_ts: int | None = None, end_ts: int | None = None,
                           platform: str | None = "mobile", engine: str | None = "nn") -> DataFrame:
    """Served lists of one range and segment, as the metrics endpoint selects them."""
    imp = metrics.distinct_impressions(Tables(spark, tables_dir).rec_impressions)
    return metrics.filter_impressions(imp, now, start_ts, end_ts, platform, engine).drop("created_at")


def pac_per_impression_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                           window_hours: int = DEFAULT_WINDOW_HOURS,
                           action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Hits, list length and PaC of every served list."""
    t = Tables(spark, tables_dir)
    per = metrics.pac_per_impression(t.rec_impressions, t.engagements, k, window_hours, action_types)
    return per.select("recset_id", "recommended", "hits", "pac")


def pac_report_job(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW, start_ts: int | None = None,
                   end_ts: int | None = None, k: int = DEFAULT_K, window_hours: int = DEFAULT_WINDOW_HOURS,
                   platform: str | None = None, engine: str | None = None,
                   action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """PaC over a reporting range (default: the seven days before now)."""
    t = Tables(spark, tables_dir)
    return metrics.pac_summary(t.rec_impressions, t.engagements, now, start_ts, end_ts, k, window_hours,
                               platform, engine, action_types)


def pac_by_segment_job(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """PaC per engine and platform with subtotals."""
    t = Tables(spark, tables_dir)
    return metrics.pac_by_segment(t.rec_impressions, t.engagements, now)


def pac_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PaC per engine."""
    t = Tables(spark, tables_dir)
    return metrics.pac_daily_trend(t.rec_impressions, t.engagements)


def pac_window_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and PaC for attribution windows of 1, 6, 24, 72 and 168 hours."""
    t = Tables(spark, tables_dir)
    return metrics.pac_window_curve(t.rec_impressions, t.engagements)


def pac_by_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rate per engine and list position."""
    t = Tables(spark, tables_dir)
    return metrics.pac_by_rank(t.rec_impressions, t.engagements)


def catalog_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog coverage and concentration of each engine's lists."""
    t = Tables(spark, tables_dir)
    return metrics.catalog_coverage(t.rec_impressions, t.titles)


def seen_filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served positions whose title the viewer had already seen."""
    t = Tables(spark, tables_dir)
    return metrics.seen_filter_audit(t.rec_impressions, t.interactions)


def approx_title_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per title."""
    return metrics.approx_title_reach(Tables(spark, tables_dir).interactions)


def approx_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per title."""
    return metrics.approx_rating_quantiles(Tables(spark, tables_dir).interactions)


def approx_engagement_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate serve-to-engagement delay percentiles per engine and action."""
    t = Tables(spark, tables_dir)
    return metrics.approx_engagement_delay(t.rec_impressions, t.engagements)


def approx_daily_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers served per day and engine."""
    return metrics.approx_daily_reach(Tables(spark, tables_dir).rec_impressions)


def pac_by_history_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                       window_hours: int = DEFAULT_WINDOW_HOURS, action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """PaC per engine for viewers grouped by how many interactions they have."""
    t = Tables(spark, tables_dir)
    return metrics.pac_by_history(t.rec_impressions, t.engagements, t.interactions, k, window_hours, action_types)


def pac_by_action_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                      window_hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """PaC per engine and stored action type, each action counted alone."""
    t = Tables(spark, tables_dir)
    return metrics.pac_by_action(t.rec_impressions, t.engagements, k, window_hours)
