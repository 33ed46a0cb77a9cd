"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.operators.joins import join_on
from neolake.scratch import Workspace, materialize, materialize_counting


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Each step reconnects nodes to the minimum of a neighbourhood and never increases the edge count. A chain converges
    in a logarithmic number of iterations, and no step collects a component or a node's neighbours in a single task.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("high"), F.least(*cols).alias("low")
    ).filter("high != low")
    with Workspace(edge_list.sparkSession) as workspace:
        edges = workspace.save(edges.distinct())
        while True:
            next_edges = _small_star(_large_star(edges.select("high", "low")))
            next_edges, n_changed = materialize_counting(
                next_edges, "moved", workspace.save
            )
            if not n_changed:
                return materialize(next_edges.selectExpr("high AS node", "low AS root"))
            workspace.discard(edges)
            edges = next_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    minima = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_on(edges, minima, ["low"]).selectExpr(
        "high", "nvl(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    next_edges = join_on(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return next_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
