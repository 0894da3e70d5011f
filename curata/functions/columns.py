"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_BLANKS = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, CR and LF), like Python's str.strip."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def split_genres(c: Column | str) -> Column:
    """Comma genre text -> array of stripped, non-empty names; order and repeats kept.

    NULL or '' gives an empty array.
    """
    parts = F.transform(F.split(_col(c), ","), lambda x: F.regexp_replace(x, _EDGE_BLANKS, ""))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))


#: A JSON array of whole numbers and nothing after it.
_ID_LIST = r"^\s*\[\s*(?:-?\d+\s*(?:,\s*-?\d+\s*)*+)?\]\s*$"


def is_id_list(c: Column | str) -> Column:
    """Whether the text is a JSON array of whole numbers, the empty array included."""
    arr = F.from_json(_col(c), "array<bigint>")
    return F.coalesce(_col(c).rlike(_ID_LIST) & arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull()), F.lit(False))


def parse_id_list(c: Column | str) -> Column:
    """JSON text of a ranked id list -> array<bigint>.

    Only a JSON array whose elements are all integers counts; broken JSON, null,
    objects and lists holding any other element (quoted numbers, fractions,
    nulls) give an empty array.
    """
    return F.when(is_id_list(c), F.from_json(_col(c), "array<bigint>")).otherwise(F.array().cast("array<bigint>"))


def id_list_to_json(c: Column | str) -> Column:
    """array<bigint> -> JSON text such as [1, 2] (Python's json.dumps spacing)."""
    arr = _col(c)
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit("]"))


def epoch_seconds(c: Column | str) -> Column:
    """Whole Unix seconds (floor) of a zone-less UTC timestamp, independent of the session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              _col(c).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def day_of_ts(c: Column | str) -> Column:
    """UTC calendar day of whole Unix seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))
