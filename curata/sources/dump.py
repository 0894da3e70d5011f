"""Parsing of the catalog dump: genre dictionary, viewer, title and rating lines.

The dump arrives as rows of raw text lines (`line_no`, `file`, `raw` Latin-1
bytes) and the genre dictionary as (`line_no`, `line`). Lines are stripped and
split, never parsed as CSV, so quotes are ordinary characters. Short lines are
skipped; a line whose id or number field is not a whole number is rejected and
reported with its line_no and a reason. When an id occurs on several lines the
line with the largest line_no wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions import strip

WHOLE = r"^[+-]?[0-9]+$"


def _whole(c: Column, kind: str = "bigint") -> Column:
    """The integer value of a whole-number text, else NULL."""
    return F.when(c.rlike(WHOLE), c.try_cast(kind))


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


@dataclass(frozen=True)
class Parsed:
    """Accepted rows and rejected lines (line_no, file, reason) of one dump file."""

    rows: DataFrame
    rejected: DataFrame


def dump_text(dump_lines: DataFrame, file: str) -> DataFrame:
    """The non-blank lines of one dump file, decoded from Latin-1 and stripped."""
    return (dump_lines.where(F.col("file") == file)
            .select("line_no", "file", strip(F.decode(F.col("raw"), "ISO-8859-1")).alias("text"))
            .where(F.col("text") != ""))


def _rejects(df: DataFrame, reason: Column) -> DataFrame:
    return df.where(reason.isNotNull()).select("line_no", "file", reason.alias("reason"))


def load_genres(genre_lines: DataFrame) -> DataFrame:
    """Genre dictionary -> (genre_id, genre); the last line of an id wins.

    Fails when a non-blank line has no single '|', an id is not a whole number,
    or the ids do not cover 0..max without a gap.
    """
    text = genre_lines.select("line_no", strip(F.col("line")).alias("text")).where(F.col("text") != "")
    parts = text.select("line_no", F.split("text", r"\|", -1).alias("p"))
    fields = parts.select(
        "line_no", F.size("p").alias("n"),
        strip(F.get("p", 0)).alias("genre"), strip(F.get("p", 1)).alias("id_text"))
    fields = fields.withColumn("genre_id", _whole(F.col("id_text"), "int"))
    checks = fields.agg(
        F.count_if(F.col("n") != 2).alias("bad_shape"),
        F.count_if((F.col("n") == 2) & F.col("genre_id").isNull()).alias("bad_id"),
        F.count_distinct("genre_id").alias("ids"),
        F.min("genre_id").alias("lo"), F.max("genre_id").alias("hi"),
    ).first()
    if checks["bad_shape"]:
        raise ValueError(f"genre dictionary: {checks['bad_shape']} line(s) are not 'name|id'")
    if checks["bad_id"]:
        raise ValueError(f"genre dictionary: {checks['bad_id']} id(s) are not whole numbers")
    if checks["ids"] and (checks["lo"] != 0 or checks["hi"] != checks["ids"] - 1):
        raise ValueError("genre dictionary: ids do not cover 0..max without a gap")
    return (fields.groupBy("genre_id")
            .agg(F.max_by("genre", "line_no").alias("genre"))
            .select(F.col("genre_id").cast("int"), "genre"))


def _split_pipes(text: DataFrame) -> DataFrame:
    return text.select("line_no", "file", F.split("text", r"\|", -1).alias("p"))


def load_users(dump_lines: DataFrame) -> Parsed:
    """Viewer lines -> (id, age, gender, occupation, zip_code, consent), one row per id."""
    parts = _split_pipes(dump_text(dump_lines, "u.user")).where(F.size("p") >= 5)
    f = parts.select("line_no", "file", *[strip(F.get("p", i)).alias(n) for i, n in
                                            enumerate(["id_t", "age_t", "gender", "occupation", "zip_code"])])
    f = f.select(
        "line_no", "file",
        _whole(F.col("id_t")).alias("id"),
        _whole(F.col("age_t"), "int").alias("age"),
        F.col("age_t"),
        *[_blank_to_null(F.col(c)).alias(c) for c in ("gender", "occupation", "zip_code")])
    reason = (F.when(F.col("id").isNull(), F.lit("id is not a whole number"))
              .when((F.col("age_t") != "") & F.col("age").isNull(), F.lit("age is not a whole number")))
    good = f.where(reason.isNull())
    rows = (good.groupBy("id")
            .agg(F.max_by(F.struct("age", "gender", "occupation", "zip_code"), "line_no").alias("r"))
            .select("id", "r.age", "r.gender", "r.occupation", "r.zip_code", F.lit(1).alias("consent")))
    return Parsed(rows, _rejects(f, reason))


def flagged_genres(fields: DataFrame, genres: DataFrame) -> DataFrame:
    """(line_no, genre_list): names whose flag text is exactly '1', in id order, without the 'unknown' genre.

    The flags that are set are joined to the dictionary by their place, so it may have any size.
    """
    flags = F.slice("p", 6, F.greatest(F.size("p") - 5, F.lit(1)))
    places = fields.select("line_no", F.posexplode(flags).alias("genre_id", "flag")).where(F.col("flag") == "1")
    known = genres.where(F.lower("genre") != "unknown")
    names = places.join(known, "genre_id").groupBy("line_no").agg(
        F.array_sort(F.collect_list(F.struct("genre_id", "genre"))).alias("flagged"))
    return names.select("line_no", F.transform("flagged", lambda x: x["genre"]).alias("genre_list"))


def item_fields(dump_lines: DataFrame, genres: DataFrame) -> DataFrame:
    """Every title line with at least 5 fields: line_no, file, id text, fields and genre names."""
    parts = _split_pipes(dump_text(dump_lines, "u.item")).where(F.size("p") >= 5)
    return parts.join(flagged_genres(parts, genres), "line_no", "left").select(
        "line_no", "file",
        strip(F.get("p", 0)).alias("id_t"),
        F.get("p", 1).alias("title"),
        F.get("p", 2).alias("release_date"),
        F.get("p", 4).alias("imdb_url"),
        F.coalesce("genre_list", F.array().cast("array<string>")).alias("genre_list"))


def decode_genre_flags(dump_lines: DataFrame, genres: DataFrame) -> DataFrame:
    """For every title line: (line_no, item_id text, genres selected by its flags)."""
    f = item_fields(dump_lines, genres)
    return f.select("line_no", F.col("id_t").alias("item_id"), F.col("genre_list").alias("genres"))


def load_items(dump_lines: DataFrame, genres: DataFrame) -> Parsed:
    """Title lines -> (id, title, release_date, imdb_url, genres), one row per id."""
    f = item_fields(dump_lines, genres)
    f = f.withColumn("id", _whole(F.col("id_t")))
    reason = F.when(F.col("id").isNull(), F.lit("id is not a whole number"))
    good = f.where(reason.isNull()).select(
        "line_no", "id", "title",
        _blank_to_null(F.col("release_date")).alias("release_date"),
        _blank_to_null(F.col("imdb_url")).alias("imdb_url"),
        F.array_join("genre_list", ",").alias("genres"))
    rows = (good.groupBy("id")
            .agg(F.max_by(F.struct("title", "release_date", "imdb_url", "genres"), "line_no").alias("r"))
            .select("id", "r.title", "r.release_date", "r.imdb_url", "r.genres"))
    return Parsed(rows, _rejects(f, reason))


def load_ratings(dump_lines: DataFrame, platform: str = "web") -> Parsed:
    """Rating lines -> interaction rows keyed by line_no, repeats kept."""
    if platform not in ("web", "mobile"):
        raise ValueError("platform must be 'web' or 'mobile'")
    parts = (dump_text(dump_lines, "u.data")
             .select("line_no", "file", F.split("text", r"\s+", -1).alias("p"))
             .where(F.size("p") >= 4))
    names = ["user_id", "item_id", "rating", "ts"]
    kinds = ["bigint", "bigint", "int", "bigint"]
    f = parts.select("line_no", "file", *[
        _whole(F.get("p", i), kind).alias(n)
        for i, (n, kind) in enumerate(zip(names, kinds))])
    reason = F.when(F.col("user_id").isNull() | F.col("item_id").isNull()
                    | F.col("rating").isNull() | F.col("ts").isNull(),
                    F.lit("user, item, rating and ts must be whole numbers"))
    rows = f.where(reason.isNull()).select(
        "line_no", "user_id", "item_id", F.lit("rating").alias("event_type"), "rating",
        F.col("rating").cast("double").alias("weight"), F.lit(platform).alias("platform"), "ts")
    return Parsed(rows, _rejects(f, reason))
