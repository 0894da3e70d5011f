"""Precision at Curation (PaC) and the other measures over served lists and engagements.

A served list is the impression's JSON id list, kept only when it is an array of
integers (else empty), cut to its first k ids. A list position is a hit when an
engagement on that impression, with that title and an allowed action, falls in
[impression ts, impression ts + window]. A position counts once however many
engagements it got, but a title listed twice counts twice. Per impression
pac = hits / list length (0 for an empty list); pac_mean averages it over
impressions and pac_micro = total hits / total list length.

Plan: impressions are made distinct by recset_id and engagements are
partitioned by recset_id, so the join, the per-impression grouping and the
final join back all reuse one partitioning. Engagements are filtered to titles
of the list before they are grouped, so every per-impression set holds at most
k ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions import day_of_ts, is_id_list, parse_id_list
from curata.schemas import DEFAULT_ACTIONS, DEFAULT_K, DEFAULT_WINDOW_HOURS, MAX_K, MAX_WINDOW_HOURS

NO_DELAY = 2 ** 62


def parse_actions(action_types: str | list[str]) -> list[str]:
    """Allowed actions from comma text: split, stripped, blanks dropped, sorted; empty is an error."""
    items = action_types.split(",") if isinstance(action_types, str) else list(action_types)
    actions = sorted({a.strip() for a in items if a and a.strip()})
    if not actions:
        raise ValueError("action_types must contain at least one value")
    return actions


def check_k(k: int) -> None:
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must be in 1..{MAX_K}")


def check_window(window_hours: int) -> None:
    if not 1 <= window_hours <= MAX_WINDOW_HOURS:
        raise ValueError(f"window_hours must be in 1..{MAX_WINDOW_HOURS}")


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """One row per recset_id (repeated rows of an impression are identical copies)."""
    return impressions.dropDuplicates(["recset_id"])


def served_lists(impressions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Distinct impressions with `top`, the first k ids of their valid list."""
    return (distinct_impressions(impressions)
            .withColumn("top", F.slice(parse_id_list("item_ids_json"), 1, k)))


def impression_items(impressions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(recset_id, rank, item_id): one row per kept list position, rank 1..k."""
    return (served_lists(impressions, k)
            .select("recset_id", F.posexplode("top").alias("p", "item_id"))
            .select("recset_id", (F.col("p") + 1).cast("int").alias("rank"), "item_id"))


def _allowed(engagements: DataFrame, actions: list[str]) -> DataFrame:
    return (engagements.where(F.col("action_type").isin(actions))
            .select("recset_id", "item_id", F.col("ts").alias("ets")))


def attribute_engagements(impressions: DataFrame, engagements: DataFrame,
                          window_hours: int = DEFAULT_WINDOW_HOURS,
                          action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Distinct (recset_id, item_id) with an allowed action inside the impression's window.

    The title need not be in the list; engagements of unknown impressions drop out.
    """
    check_window(window_hours)
    imp = distinct_impressions(impressions).select("recset_id", F.col("ts").alias("its"))
    eng = _allowed(engagements, parse_actions(action_types))
    w = window_hours * 3600
    return (imp.join(eng, "recset_id")
            .where((F.col("ets") >= F.col("its")) & (F.col("ets") <= F.col("its") + F.lit(w)))
            .select("recset_id", "item_id").distinct())


def with_delays(lists: DataFrame, engagements: DataFrame, action_types: str = DEFAULT_ACTIONS,
                max_window_hours: int = MAX_WINDOW_HOURS) -> DataFrame:
    """Served lists plus `delays`: map of listed title -> earliest allowed engagement delay.

    Only engagements at or after the impression, within max_window_hours and on a
    title of the list are kept, so each map holds at most k entries.
    """
    eng = _allowed(engagements, parse_actions(action_types))
    horizon = max_window_hours * 3600
    lists_key = lists.select("recset_id", F.col("ts").alias("its"), "top")
    first = (lists_key.join(eng, "recset_id")
             .where((F.col("ets") >= F.col("its")) & (F.col("ets") <= F.col("its") + F.lit(horizon))
                    & F.array_contains("top", F.col("item_id")))
             .groupBy("recset_id", "item_id").agg(F.min(F.col("ets") - F.col("its")).alias("d"))
             .groupBy("recset_id").agg(F.map_from_entries(F.collect_list(F.struct("item_id", "d"))).alias("delays")))
    return lists.join(first, "recset_id", "left")


def hits_within(window_hours: int) -> Column:
    """Number of list positions whose title was engaged within window_hours."""
    w = F.lit(window_hours * 3600)
    return F.size(F.filter("top", lambda x: F.coalesce(F.try_element_at("delays", x), F.lit(NO_DELAY)) <= w))


def pac_per_impression(impressions: DataFrame, engagements: DataFrame, k: int = DEFAULT_K,
                       window_hours: int = DEFAULT_WINDOW_HOURS,
                       action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Every distinct impression with recommended (list length), hits and pac.

    The impression's own columns (user_id, platform, ts, engine, top) stay on
    the row so callers can group by them.
    """
    check_k(k)
    check_window(window_hours)
    lists = served_lists(impressions, k)
    scored = with_delays(lists, engagements, action_types, window_hours)
    recommended = F.size("top")
    hits = hits_within(window_hours)
    return scored.select(
        "recset_id", "user_id", "platform", "ts", "engine", "top",
        recommended.cast("int").alias("recommended"), hits.cast("int").alias("hits"),
        F.when(recommended > 0, hits / recommended).otherwise(F.lit(0.0)).alias("pac"))


def pac_measures() -> list[Column]:
    """Aggregates of per-impression rows into the five PaC measures."""
    total_hits = F.coalesce(F.sum("hits"), F.lit(0)).cast("long")
    total_rec = F.coalesce(F.sum("recommended"), F.lit(0)).cast("long")
    return [
        F.count(F.lit(1)).alias("impressions"),
        total_hits.alias("total_hits"),
        total_rec.alias("total_recommended"),
        F.coalesce(F.avg("pac"), F.lit(0.0)).alias("pac_mean"),
        F.coalesce(F.try_divide(total_hits, total_rec), F.lit(0.0)).cast("double").alias("pac_micro"),
    ]


def filter_impressions(impressions: DataFrame, now: int, start_ts: int | None = None, end_ts: int | None = None,
                       platform: str | None = None, engine: str | None = None) -> DataFrame:
    """Impressions with ts in [start_ts, end_ts] and the optional equality filters.

    end_ts defaults to now and start_ts to seven days before end_ts.
    """
    start_ts, end_ts = report_range(now, start_ts, end_ts)
    cond = F.col("ts").between(start_ts, end_ts)
    if platform is not None:
        cond = cond & (F.col("platform") == platform)
    if engine is not None:
        cond = cond & (F.col("engine") == engine)
    return impressions.where(cond)


def report_range(now: int, start_ts: int | None, end_ts: int | None) -> tuple[int, int]:
    end = now if end_ts is None else end_ts
    start = end - 7 * 24 * 3600 if start_ts is None else start_ts
    if start > end:
        raise ValueError("start_ts must be <= end_ts")
    return start, end


def pac_summary(impressions: DataFrame, engagements: DataFrame, now: int, start_ts: int | None = None,
                end_ts: int | None = None, k: int = DEFAULT_K, window_hours: int = DEFAULT_WINDOW_HOURS,
                platform: str | None = None, engine: str | None = None,
                action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """One row: PaC over the selected impressions, with the parameters echoed.

    No impressions gives a row of zeros.
    """
    start, end = report_range(now, start_ts, end_ts)
    actions = parse_actions(action_types)
    selected = filter_impressions(impressions, now, start, end, platform, engine)
    in_reach = engagements.where(F.col("ts").between(start, end + window_hours * 3600))
    per = pac_per_impression(selected, in_reach, k, window_hours, ",".join(actions))
    return per.agg(*pac_measures()).select(
        "pac_mean", "pac_micro", "impressions", "total_hits", "total_recommended",
        F.lit(start).cast("long").alias("start_ts"), F.lit(end).cast("long").alias("end_ts"),
        F.lit(k).cast("int").alias("k"), F.lit(window_hours).cast("int").alias("window_hours"),
        F.array(*[F.lit(a) for a in actions]).alias("action_types"))


def pac_by_segment(impressions: DataFrame, engagements: DataFrame, now: int, start_ts: int | None = None,
                   end_ts: int | None = None, k: int = DEFAULT_K, window_hours: int = DEFAULT_WINDOW_HOURS,
                   action_types: str = DEFAULT_ACTIONS, by: tuple[str, ...] = ("engine", "platform")) -> DataFrame:
    """PaC per combination of the `by` columns plus subtotals (NULL = all), in one pass."""
    start, end = report_range(now, start_ts, end_ts)
    selected = filter_impressions(impressions, now, start, end)
    in_reach = engagements.where(F.col("ts").between(start, end + window_hours * 3600))
    per = pac_per_impression(selected, in_reach, k, window_hours, action_types)
    return per.cube(*by).agg(*pac_measures()).select(
        *by, "impressions", "total_hits", "total_recommended", "pac_mean", "pac_micro")


def pac_daily_trend(impressions: DataFrame, engagements: DataFrame, k: int = DEFAULT_K,
                    window_hours: int = DEFAULT_WINDOW_HOURS, action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """PaC per (UTC day of the impression, engine) over the whole log."""
    per = pac_per_impression(impressions, engagements, k, window_hours, action_types)
    return (per.groupBy(day_of_ts("ts").alias("day"), "engine").agg(*pac_measures())
            .select("day", "engine", "impressions", "total_hits", "total_recommended", "pac_mean", "pac_micro"))


# Lower bounds of the viewer history segments, in stored interactions of any kind.
HISTORY_BOUNDS = (0, 1, 5, 20, 100)


def history_segment(n: Column, bounds: tuple[int, ...] = HISTORY_BOUNDS) -> tuple[Column, Column]:
    """(label, lower bound) of the segment holding n: '0', '1-4', ..., '100+' for the default bounds."""
    if not bounds or list(bounds) != sorted(set(bounds)) or bounds[0] != 0:
        raise ValueError("bounds must be increasing and start at 0")
    labels = [str(b) if i + 1 < len(bounds) and bounds[i + 1] == b + 1
              else (f"{b}-{bounds[i + 1] - 1}" if i + 1 < len(bounds) else f"{b}+")
              for i, b in enumerate(bounds)]
    label, low = F.lit(labels[0]), F.lit(bounds[0])
    for b, text in zip(bounds[1:], labels[1:]):
        label = F.when(n >= b, F.lit(text)).otherwise(label)
        low = F.when(n >= b, F.lit(b)).otherwise(low)
    return label, low.cast("int")


def pac_by_history(impressions: DataFrame, engagements: DataFrame, interactions: DataFrame, k: int = DEFAULT_K,
                   window_hours: int = DEFAULT_WINDOW_HOURS, action_types: str = DEFAULT_ACTIONS,
                   bounds: tuple[int, ...] = HISTORY_BOUNDS) -> DataFrame:
    """PaC per (engine, history segment of the viewer) over the whole impression log.

    A viewer's history is their number of stored interactions of any kind (0 when
    none), which shows for which viewers one engine's lists get more engagement.

    Plan: per-impression rows are first summed per (user_id, engine) with map-side
    partial aggregation, so a viewer with very many lists is one row per engine
    before the join with the per-viewer counts, which are also partially
    aggregated; neither side of that join holds more than one row per viewer and
    engine, so a heavy viewer cannot overload one task.
    """
    per = pac_per_impression(impressions, engagements, k, window_hours, action_types)
    per_viewer = (per.groupBy("user_id", "engine")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("hits").alias("hits"),
                       F.sum("recommended").alias("recommended"), F.sum("pac").alias("pac_sum")))
    history = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_interactions"))
    label, low = history_segment(F.coalesce(F.col("n_interactions"), F.lit(0)), bounds)
    joined = per_viewer.join(history, "user_id", "left").select(
        "engine", label.alias("segment"), low.alias("min_interactions"), "n", "hits", "recommended", "pac_sum")
    total_hits = F.sum("hits").cast("long")
    total_rec = F.sum("recommended").cast("long")
    return (joined.groupBy("engine", "segment", "min_interactions")
            .agg(F.count(F.lit(1)).alias("viewers"), F.sum("n").alias("impressions"),
                 total_hits.alias("total_hits"), total_rec.alias("total_recommended"),
                 (F.sum("pac_sum") / F.sum("n")).alias("pac_mean"),
                 F.coalesce(F.try_divide(total_hits, total_rec), F.lit(0.0)).cast("double").alias("pac_micro")))


def pac_by_action(impressions: DataFrame, engagements: DataFrame, k: int = DEFAULT_K,
                  window_hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """PaC per (engine, action_type as stored), each as if that action alone were allowed.

    A list position is a hit for an action when its title got that action
    inside the window; pac_mean averages over all of the engine's lists (0 for
    a list without that action) and pac_micro divides by all of its positions.

    Plan: engagements are cut to listed titles inside the window and grouped
    per (list, action), so every set holds at most k titles; the per-engine
    totals come from one aggregate over the lists, joined on engine (a handful
    of rows).
    """
    check_k(k)
    check_window(window_hours)
    lists = served_lists(impressions, k).select("recset_id", "engine", F.col("ts").alias("its"), "top")
    eng = engagements.select("recset_id", "item_id", "action_type", F.col("ts").alias("ets"))
    w = window_hours * 3600
    engaged = (lists.join(eng, "recset_id")
               .where((F.col("ets") >= F.col("its")) & (F.col("ets") <= F.col("its") + F.lit(w))
                      & F.array_contains("top", F.col("item_id")))
               .groupBy("recset_id", "engine", "action_type")
               .agg(F.first("top").alias("top"), F.collect_set("item_id").alias("engaged")))
    hits = F.size(F.filter("top", lambda x: F.array_contains("engaged", x)))
    per_list = engaged.select("engine", "action_type", hits.alias("hits"),
                              (hits / F.size("top")).alias("pac"))
    per_action = (per_list.groupBy("engine", "action_type")
                  .agg(F.count(F.lit(1)).alias("lists_engaged"), F.sum("hits").cast("long").alias("total_hits"),
                       F.sum("pac").alias("pac_sum")))
    per_engine = lists.groupBy("engine").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(F.size("top")).cast("long").alias("total_recommended"))
    return per_action.join(per_engine, "engine").select(
        "engine", "action_type", "impressions", "lists_engaged", "total_hits", "total_recommended",
        (F.col("pac_sum") / F.col("impressions")).alias("pac_mean"),
        F.coalesce(F.try_divide(F.col("total_hits"), F.col("total_recommended")), F.lit(0.0))
        .cast("double").alias("pac_micro"))


def pac_window_curve(impressions: DataFrame, engagements: DataFrame, windows=(1, 6, 24, 72, 168),
                     k: int = DEFAULT_K, action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Total hits and PaC for several attribution windows, from one join."""
    check_k(k)
    for w in windows:
        check_window(w)
    lists = served_lists(impressions, k)
    scored = with_delays(lists, engagements, action_types, max(windows))
    rec = F.size("top")
    per = scored.select(
        rec.alias("recommended"),
        *[hits_within(w).alias(f"h{w}") for w in windows])
    aggs = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("recommended"), F.lit(0)).cast("long").alias("rec")]
    for w in windows:
        aggs.append(F.coalesce(F.sum(f"h{w}"), F.lit(0)).cast("long").alias(f"h{w}"))
        aggs.append(F.coalesce(F.avg(F.when(F.col("recommended") > 0, F.col(f"h{w}") / F.col("recommended"))
                                     .otherwise(F.lit(0.0))), F.lit(0.0)).alias(f"m{w}"))
    totals = per.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(w).cast("int").alias("window_hours"), F.col(f"h{w}").alias("total_hits"),
                 F.col(f"m{w}").alias("pac_mean")) for w in windows])).alias("r")
    return totals.select("rec", rows).select(
        "r.window_hours", "r.total_hits", F.col("rec").alias("total_recommended"), "r.pac_mean",
        F.coalesce(F.try_divide(F.col("r.total_hits"), F.col("rec")), F.lit(0.0)).cast("double").alias("pac_micro"))


def pac_by_rank(impressions: DataFrame, engagements: DataFrame, k: int = DEFAULT_K,
                window_hours: int = DEFAULT_WINDOW_HOURS, action_types: str = DEFAULT_ACTIONS) -> DataFrame:
    """Hit rate per (engine, list position)."""
    check_k(k)
    lists = served_lists(impressions, k)
    scored = with_delays(lists, engagements, action_types, window_hours)
    w = window_hours * 3600
    slots = scored.select("engine", "delays", F.posexplode("top").alias("p", "item_id"))
    hit = F.coalesce(F.try_element_at("delays", F.col("item_id")), F.lit(NO_DELAY)) <= F.lit(w)
    return (slots.groupBy("engine", (F.col("p") + 1).cast("int").alias("rank"))
            .agg(F.count(F.lit(1)).alias("shown"), F.count_if(hit).alias("hits"))
            .select("engine", "rank", "shown", "hits", (F.col("hits") / F.col("shown")).alias("hit_rate")))


def catalog_coverage(impressions: DataFrame, titles: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per engine: impressions, served slots, distinct titles served, catalog coverage and top-title share.

    Only impressions with a valid list count, empty lists included.
    """
    lists = served_lists(impressions.where(is_id_list("item_ids_json")), k)
    per_engine = lists.groupBy("engine").agg(F.count(F.lit(1)).alias("impressions"))
    served = (lists.select("engine", F.explode("top").alias("item_id"))
              .groupBy("engine", "item_id").agg(F.count(F.lit(1)).alias("n")))
    catalog = titles.select(F.col("id").alias("item_id")).distinct().withColumn("known", F.lit(1))
    items = (served.join(catalog, "item_id", "left")
             .groupBy("engine").agg(F.sum("n").alias("slots"), F.count(F.lit(1)).alias("distinct_items"),
                                    F.count("known").alias("catalog_served"), F.max("n").alias("top_n")))
    n_catalog = titles.agg(F.count(F.lit(1))).first()[0]
    out = per_engine.join(items, "engine", "left")
    slots = F.coalesce("slots", F.lit(0)).cast("long")
    catalog_items = F.lit(n_catalog).cast("long")
    return out.select(
        "engine", "impressions", slots.alias("slots"),
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
        catalog_items.alias("catalog_items"),
        F.coalesce(F.try_divide(F.coalesce("catalog_served", F.lit(0)), catalog_items), F.lit(0.0))
        .cast("double").alias("coverage"),
        F.coalesce(F.try_divide(F.col("top_n"), slots), F.lit(0.0)).cast("double").alias("top_item_share"))


def seen_filter_audit(impressions: DataFrame, interactions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per engine: served positions whose title the viewer had interacted with by serving time."""
    lists = served_lists(impressions, k)
    slots = lists.select("recset_id", "user_id", "engine", F.col("ts").alias("its"),
                         F.posexplode("top").alias("p", "item_id"))
    first_seen = (interactions.where(F.col("ts").isNotNull())
                  .groupBy("user_id", "item_id").agg(F.min("ts").alias("first_ts")))
    flagged = (slots.join(first_seen, ["user_id", "item_id"], "left")
               .select("recset_id", "engine", (F.col("first_ts") <= F.col("its")).alias("seen")))
    per_list = (flagged.groupBy("recset_id", "engine")
                .agg(F.count(F.lit(1)).alias("positions"), F.count_if("seen").alias("seen_positions")))
    return (per_list.groupBy("engine")
            .agg(F.sum("positions").cast("long").alias("positions"),
                 F.sum("seen_positions").cast("long").alias("seen_positions"),
                 F.count_if(F.col("seen_positions") > 0).alias("lists_with_seen"))
            .select("engine", "positions", "seen_positions",
                    (F.col("seen_positions") / F.col("positions")).alias("seen_share"), "lists_with_seen"))


# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
SKETCH_RSD = 0.01
# Accuracy of the quantile sketches: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_title_reach(interactions: DataFrame) -> DataFrame:
    """Per title: estimated distinct users (HyperLogLog++) and the exact row count."""
    return (interactions.groupBy("item_id")
            .agg(F.approx_count_distinct("user_id", SKETCH_RSD).cast("long").alias("approx_users"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_rating_quantiles(interactions: DataFrame) -> DataFrame:
    """Per title with ratings: count and approximate median and 90th percentile of stored ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (interactions.where(F.col("rating").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("item_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def approx_engagement_delay(impressions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per (engine, action_type): engagement count and approximate delay percentiles in seconds."""
    imp = distinct_impressions(impressions).select("recset_id", "engine", F.col("ts").alias("its"))
    d = (engagements.select("recset_id", "action_type", "ts").join(imp, "recset_id")
         .select("engine", "action_type", (F.col("ts") - F.col("its")).alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("engine", "action_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("engine", "action_type", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def approx_daily_reach(impressions: DataFrame) -> DataFrame:
    """Per (UTC day, engine): exact impressions and estimated distinct viewers served."""
    imp = distinct_impressions(impressions)
    return (imp.groupBy(day_of_ts("ts").alias("day"), "engine")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.approx_count_distinct("user_id", SKETCH_RSD).cast("long").alias("approx_viewers")))
