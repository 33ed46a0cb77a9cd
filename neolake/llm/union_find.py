"""Distributed union-find for computing connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.tasks import Arrays, map_groups
from neolake.scratch import Workspace, materialize_counting

# Salting spreads the children of one node over up to this many tasks to limit join skew.
_NUM_SALTS = 1024


def find_roots(links: DataFrame, scratch: Workspace) -> DataFrame:
    """Return every non-root ``node`` with its root, the smallest node in its component, as ``parent``.

    Each edge in ``links`` must point from a ``node`` to a smaller ``parent``. Each iteration points every node at its
    grandparent (path halving), then runs union-find within each task to merge the parents of each node. The edge count
    never grows, and a large component is never collected into a single task.
    """
    forest = scratch.save(links)
    while True:
        merged = map_groups(
            _halve_paths(forest),
            "node",
            _union_find_batch,
            "node long, parent long, moved boolean",
        )
        merged, n_moved = materialize_counting(merged, "moved", scratch.save)
        scratch.discard(forest)
        forest = merged
        if not n_moved:
            return forest.drop("moved")


def _halve_paths(forest: DataFrame) -> DataFrame:
    """Point each node at its grandparent, if any, using a salted join with one lookup row per parent and used salt."""
    children = forest.select(
        "node", "parent", F.pmod(F.xxhash64("node"), F.lit(_NUM_SALTS)).alias("salt")
    )
    parent_links = forest.selectExpr("node AS parent", "parent AS grandparent")
    grandparents = (
        parent_links.unionByName(children.drop("node"), allowMissingColumns=True)
        .groupBy("parent")
        .agg(
            F.min("grandparent").alias("grandparent"),
            F.collect_set("salt").alias("salts"),
        )
        .filter("grandparent IS NOT NULL")
        .select("parent", "grandparent", F.explode("salts").alias("salt"))
    )
    return children.join(grandparents, ["parent", "salt"], "left").selectExpr(
        "node", "nvl(grandparent, parent) AS parent", "grandparent IS NOT NULL AS moved"
    )


def _union_find_batch(links: pa.RecordBatch) -> Arrays:
    """Run union-find on a batch that contains every outgoing edge of each ``node`` in it.

    Attaches larger roots to smaller ones and compresses paths until convergence.
    """
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    moved = links["moved"].true_count > 0 or (roots[endpoints[0]] != endpoints[1]).any()
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return {
        "node": nodes[children],
        "parent": nodes[roots[children]],
        "moved": np.full(len(children), moved),
    }
