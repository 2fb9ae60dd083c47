"""Connected components of a graph with integer node IDs, computed by iterative contraction.

In each iteration, every task merges the nodes connected by the edges in its partition. A node assigned different
roots by different tasks links those roots, and these links form the next, smaller graph. Roots are chosen by
a new hash in every iteration, so even a long chain shrinks by a constant factor each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from quadrangle.operators.joins import lookup
from quadrangle.session import materialize


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root (lowest connected node) after adding edges from ``src`` to ``dst``. Mutates ``roots``."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_partition_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to the node with the lowest priority value in its local component."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    edges = pd.concat(non_empty_batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    priorities = np.concatenate([edges["priority_a"], edges["priority_b"]])
    nodes = pd.Index(pd.unique(endpoints[np.lexsort((endpoints, priorities))]))
    roots = merge_roots(
        np.arange(len(nodes)), *np.split(nodes.get_indexer(endpoints), 2)
    )
    yield pd.DataFrame({"node": nodes, "root": nodes[roots]})


def _contract_graph(edges: DataFrame, iteration: int) -> DataFrame:
    """Return one row per node and partition, with the local ``root`` and the node's minimum root as ``component``."""
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    partitioned_edges = (
        edges.select(inline(both_directions))
        # Rebalancing co-locates a node's edges, but splits any partition that exceeds the advisory size.
        .hint("rebalance", "a").withColumns(
            {
                f"priority_{endpoint}": xxhash64(endpoint, lit(iteration))
                for endpoint in ("a", "b")
            }
        )
    )
    roots = partitioned_edges.mapInPandas(
        _merge_partition_edges, "node long, root long"
    )
    return materialize(
        roots.withColumn("component", F.min("root").over(Window.partitionBy("node")))
    )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its smallest reachable node as ``component``.

    The graph is contracted until at most ``edges_per_task`` edges remain, which are then merged in a single task.
    """
    edges = materialize(edges.toDF("a", "b").dropna())
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(_contract_graph(edges, len(contractions)))
        unmerged = contractions[-1].where(col("root") != col("component"))
        edges = materialize(
            unmerged.select(
                col("root").alias("a"), col("component").alias("b")
            ).distinct()
        )
    remaining = edges.coalesce(1).withColumns(
        {f"priority_{endpoint}": col(endpoint) for endpoint in ("a", "b")}
    )
    labels = materialize(
        remaining.mapInPandas(_merge_partition_edges, "node long, root long").toDF(
            "node", "component"
        )
    )
    if not contractions:
        return labels

    for mapping in reversed(contractions):
        merged = lookup(
            mapping.select("node", "component").distinct(),
            labels.toDF("component", "into"),
            ["component"],
        )
        labels = merged.select("node", coalesce("into", "component").alias("component"))
    labels = materialize(labels.toDF("node", "root"))
    return lookup(
        labels,
        labels.groupBy("root").agg(F.min("node").alias("component")),
        ["root"],
        "inner",
    ).drop("root")
