"""Data-quality job: NOT NULL, primary-key and foreign-key violations of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STORED_TABLES


def _rows(table: str, pairs: DataFrame) -> DataFrame:
    return pairs.select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long"))


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule), rules with no violations included.

    not_null:<column> counts NULLs of each NOT NULL column (one scan per table);
    primary_key counts rows whose key occurs more than once (all copies);
    fk:<column> counts child rows with a non-NULL value absent from the parent.

    Child rows are counted per key value before the anti join with the parent's
    distinct keys (map-side partial aggregation), so a value that holds a large
    share of a table, such as a very popular title, is one row in the join.
    """
    parts = []
    for name, schema in STORED_TABLES.items():
        df = tables[name]
        required = [f.name for f in schema.fields if not f.nullable]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("violations")) for c in required
        ])).alias("r")).select("r.*")
        parts.append(_rows(name, stacked))
        key = PRIMARY_KEYS[name]
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
               .select(F.lit("primary_key").alias("rule"), "violations"))
        parts.append(_rows(name, dup))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
        per_value = (tables[child].where(F.col(column).isNotNull())
                     .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
        orphans = (per_value.join(keys, column, "left_anti")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
                   .select(F.lit(f"fk:{column}").alias("rule"), "violations"))
        parts.append(_rows(child, orphans))
    return reduce(DataFrame.unionByName, parts)
