"""Finding benchmark passages in training documents by winnowed fingerprints.

A window is a run of consecutive benchmark words. Of every window, the smallest of its
short word runs' hashes is kept as its fingerprint; equal windows have equal fingerprints,
so every shared window is found, while neighbouring windows mostly share one fingerprint
and only a part of them is compared. Places that share a fingerprint are then extended to
whole windows and compared word by word.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.llm.common import Workspace

#: What lies between words, which are runs of a-z, digits and all characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A struct of doc_id and a hash of the text, by which tables are joined; it is never null, though doc_id may be.
_KEY = "document"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _over_runs(df: DataFrame, column: str, count: int, combine) -> DataFrame:
    """Replace each value of an array column by combine over it and its next count - 1 neighbours.

    Runs are doubled, so the work grows with the logarithm of count. The last runs are cut short.
    """
    span = 1
    while span < count:
        step = min(span, count - span)
        rest = F.slice(column, F.lit(step + 1), F.size(column))
        df = df.withColumn(column, F.zip_with(column, rest, combine))
        span += step
    return df


def _fingerprints(df: DataFrame, length: int) -> DataFrame:
    """Add the fingerprint of the window of length words at each word, as fingerprints_<length>.

    The hashes cover runs of half a window, so each window holds every run of one half at least.
    """
    column, run = f"fingerprints_{length}", (length + 1) // 2
    df = _over_runs(df.withColumn(column, F.col("hashes")), column, run, lambda a, b: F.xxhash64(a, b))
    return _over_runs(df, column, length + 1 - run, lambda a, b: F.least(a, b))


def _with_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _window_text(start: Column, length) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _benchmark_windows(items: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """One row per place of a window: item_id, length, fingerprint, window (its words)."""
    parts = []
    for length in lengths:
        places = F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
            F.get(f"fingerprints_{length}", i).alias("fingerprint"), _words_at(i, length).alias("window")))
        own = _fingerprints(items.where(F.least(F.size("words"), F.lit(window)) == length), length)
        parts.append(own.select("item_id", F.lit(length).alias("length"), F.inline_outer(places)))
    return reduce(DataFrame.unionByName, parts)


def _words_at(start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _shared_fingerprints(hashed: DataFrame, marks: DataFrame, lengths: list[int]) -> DataFrame:
    """Places where documents' fingerprints start to equal one of marks, and one row at least per document.

    A fingerprint that the next windows share is kept once for as many windows as one run of words gives it to.
    """
    for length in lengths:
        column, shared = f"fingerprints_{length}", length + 1 - (length + 1) // 2
        hashed = _fingerprints(hashed, length)
        # Every shared-th place forgets the one before it, so a text that repeats itself keeps enough places.
        last = F.transform(column, lambda value, i: F.when((i + 1) % shared != 0, value))
        before = F.concat(F.array(F.lit(None).cast("long")), last)
        hashed = hashed.withColumn(column, F.zip_with(column, before, lambda own, last: F.nullif(own, last)))
        hashed = hashed.withColumn(column, F.struct(F.lit(length).alias("length"), F.lit(shared).alias("shared"),
                                                    F.col(column).alias("values")))
    rows = (hashed.select(_KEY, F.size("words").cast("long").alias("n_words"),
                          F.inline_outer(F.array(*[f"fingerprints_{length}" for length in lengths])))
            .select(_KEY, "n_words", "length", "shared", F.posexplode_outer("values").alias("start", "fingerprint")))
    first = F.coalesce("start", F.lit(0)) == 0
    rows = rows.where(F.col("fingerprint").isNotNull() | first)
    return (rows.join(marks.withColumn("found", F.lit(True)), ["length", "fingerprint"], "left")
            .where(F.col("found") | first).drop("fingerprint"))


def _hit_windows(texts: DataFrame, marked: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend the places where fingerprints meet to whole windows, and keep those that an item holds.

    One row per place: the document's key, from and to (the word after it), items_key.
    """
    places = marked.where("found").groupBy(_KEY).agg(F.collect_set(F.struct("length", "shared", "start")).alias("places"))
    words = places.join(texts, _KEY).select(_KEY, "places", words_of(F.col("text")).alias("words"))
    whole = F.filter("places", lambda p: p["start"] + p["length"] <= F.size("words"))
    around = F.transform(whole, lambda p: F.transform(
        F.sequence(p["start"], F.least(p["start"] + p["shared"] - 1, F.size("words") - p["length"])),
        lambda i: F.struct(i.alias("from"), (i + p["length"]).alias("to"), _words_at(i, p["length"]).alias("window"))))
    return words.select(_KEY, F.inline_outer(F.flatten(around))).join(windows, "window").drop("window")


def _spans(hits: DataFrame) -> DataFrame:
    """Join overlapping and touching windows of each document: key, spans, items_keys."""
    ordered = Window.partitionBy(_KEY).orderBy("from", "to")
    reached = F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    islands = (hits.withColumn("opens", (F.col("from") > F.coalesce(reached, F.lit(-1))).cast("int"))
               .withColumn("island", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    spans = islands.groupBy(_KEY, "island").agg(F.min("from").alias("start"), F.max("to").alias("end"),
                                                 F.collect_set("items_key").alias("keys"))
    span = F.struct(F.col("start").cast("long").alias("start"), (F.col("end") - F.col("start")).cast("long").alias("length"))
    return spans.groupBy(_KEY).agg(F.array_sort(F.collect_list(span)).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("keys")))).alias("items_keys"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find every run of window words that documents share with benchmark items.

    Takes docs (doc_id, text) and benchmark (item_id, text); other columns play no part. An
    item with fewer words is one window by itself; null and wordless texts have none. Rows of
    benchmark with the same item_id are one item. Rows of docs keep a result each.

    Returns two tables. The first has one row per document: doc_id, n_words, spans (the hit
    words as array of start and length, touching ones joined; null if none) and item_set (null
    if none). The second lists the items of every item_set: item_set, item_ids. Documents that
    hit the same items share an item_set, so a passage that many items and many documents hold
    is not multiplied out.

    Only fingerprints and windows meet in joins, each against distinct benchmark rows, which
    Spark broadcasts while they are below spark.sql.autoBroadcastJoinThreshold.
    """
    space = Workspace(docs.sparkSession, "contamination")
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
             .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))
    lengths = sorted(r.n for r in items.select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct().collect())
    lengths = lengths or [window]
    places = space.store(_benchmark_windows(items, lengths, window))
    marks = space.store(places.select("length", "fingerprint").distinct())
    windows = space.store(places.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
                          .withColumn("items_key", F.xxhash64("item_ids")))

    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias(_KEY), "text")
    hashed = (texts.select(_KEY, words_of(F.col("text")).alias("words"))
              .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))
    marked = space.store(_shared_fingerprints(hashed, marks, lengths))
    hits = _hit_windows(texts, marked, windows.select("window", "items_key"))
    spans = space.store(_spans(hits).withColumn("item_set", F.md5(F.array_join(F.col("items_keys").cast("array<string>"), ","))))

    key_items = windows.select("items_key", "item_ids").dropDuplicates(["items_key"])
    item_sets = space.store(spans.select("item_set", "items_keys").dropDuplicates(["item_set"])
                 .select("item_set", F.explode("items_keys").alias("items_key")).join(key_items, "items_key")
                 .groupBy("item_set").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")))
    first = (F.col("length").isNull() | (F.col("length") == lengths[0])) & (F.coalesce("start", F.lit(0)) == 0)
    found = (marked.where(first).select(_KEY, "n_words").join(spans.drop("items_keys"), _KEY, "left")
             .select("document.doc_id", "n_words", "spans", "item_set"))
    return found, item_sets
