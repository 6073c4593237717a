"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even long chains converge in few iterations. Each step is a per-node minimum and
a salted join, so no task has to hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from sessionbook.operators.joins import salted_join
from sessionbook.sources.scratch import Scratch


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of the same type; edge order and direction do not matter. Each
    iteration is materialized in ``scratch``, and the result is read from there too.
    """
    oriented_df = scratch.store(_orient_edges(edges_df))
    while not _is_star_forest(oriented_df):
        oriented_df = scratch.store(
            _small_star(scratch.store(_large_star(oriented_df)))
        )
    return oriented_df.toDF("node", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    return oriented_df.filter("high != low").distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), ["high"])
    return _orient_edges(
        joined_df.selectExpr("if(low = least, high, low) as node", "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points_down) and count(*) > 1 as unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
