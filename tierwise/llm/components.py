"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.frames import materialize
from tierwise.runtime.workspace import ScratchSpace


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(
        materialize(_min_neighbours(edges, "low"), scratch), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("hangs") == 1) & (F.col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots themselves have no row. The number of iterations is logarithmic in the component size.
    Each uses only aggregations and joins, so no task has to collect a node's neighbours.
    """
    oriented = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    stars = materialize(
        oriented.filter(F.col("high") > F.col("low")).distinct(), scratch
    )
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars, scratch)), scratch)
    return stars.toDF("node", "root")
