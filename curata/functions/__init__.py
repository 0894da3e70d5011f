"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from curata.functions.columns import (
    day_of_ts,
    epoch_seconds,
    id_list_to_json,
    is_id_list,
    parse_id_list,
    split_genres,
    strip,
)

__all__ = [
    "day_of_ts",
    "epoch_seconds",
    "id_list_to_json",
    "is_id_list",
    "parse_id_list",
    "split_genres",
    "strip",
]
