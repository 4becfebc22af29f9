"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], spread_by="high")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the minimum among them."""
    joined = lookup(edges, _get_min_neighbours(edges), ["high"], spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``.

    The minimum node of each component is omitted from the result.
    """
    columns = edge_list.columns
    ordered = edge_list.select(
        F.greatest(*columns).alias("high"), F.least(*columns).alias("low")
    )
    edges = workspace.save(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = workspace.save(step(edges).distinct(), replacing=edges)
    return edges.toDF("node", "component")
