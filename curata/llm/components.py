"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """The smallest node that each node of edges (columns a and b) can reach, as (node, component).

    Alternates two star steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the least node around it. Only minima are
    aggregated, so a node with very many neighbours is no hot group.
    """
    def digest(links: DataFrame):
        return links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = space.store(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = digest(current)
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "least AS b").where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.selectExpr("b AS a", "least AS b").union(least.select("a", "least")).where("a != b").distinct()
        following = space.store(small)
        new_state = digest(following)
        space.drop(current)
        current = following
        if new_state == state:
            break
        state = new_state
    return current.selectExpr("a AS node", "b AS component").union(
        current.selectExpr("b AS node", "b AS component").distinct())
