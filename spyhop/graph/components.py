"""Connected and strongly connected components over ``src`` -> ``dst`` edge lists.

Nodes are prioritised by hash rather than by ID, so a long chain shrinks by a constant factor per
iteration regardless of how its IDs are ordered.
"""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spyhop.scale.joins import GroupAggregates, join_lookup, can_broadcast
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics


def _random_priority(node_col: str, iteration: int) -> Column:
    return struct(
        xxhash64(lit(iteration), node_col).alias("luck"), col(node_col).alias("node")
    )


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of ``node``, ``label`` and ``degree``."""
    lookup = GroupAggregates(labels, ["node"], "degree")
    for endpoint in ("src", "dst"):
        labelled = lookup.join(edges.withColumn("node", col(endpoint)))
        edges = labelled.withColumnRenamed("label", f"{endpoint}_label").drop(
            "node", "degree"
        )
    return edges


def _to_bidirectional(edges: DataFrame) -> DataFrame:
    return edges.select(expr("stack(2, src, dst, dst, src)").alias("node", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest random priority among itself and its neighbours. Once the remaining edges are
    few enough to broadcast, a single task processes them. Each label is a node of its component.
    """
    label_mappings = []
    for iteration in count():
        undirected = [
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        ]
        edges, metrics = materialize_with_metrics(
            materialize_as_table,
            edges.select(*undirected).distinct(),
            edges=F.count("*"),
        )
        if can_broadcast(edges, metrics["edges"]):
            break
        min_priority = F.min(
            least(
                _random_priority("node", iteration),
                _random_priority("neighbour", iteration),
            )
        )
        agg_exprs = [min_priority["node"].alias("label"), F.count("*").alias("degree")]
        mapping = materialize_as_table(
            _to_bidirectional(edges).groupBy("node").agg(*agg_exprs)
        )
        label_mappings.append(mapping.drop("degree"))
        contracted = (
            _join_endpoint_labels(edges, mapping)
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )
        edges = contracted.where(col("src") != col("dst"))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = join_lookup(earlier, later.toDF("label", "final"), ["label"], "left")
        return joined.select("node", coalesce("final", "label").alias("label"))

    return reduce(
        compose_mappings, reversed(label_mappings), _connected_components_local(edges)
    )


def _connected_components_local(edges: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def label_components(batches):
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        endpoints, nodes = pd.factorize(np.concatenate(edge_arrays).ravel())
        endpoints = endpoints.reshape(-1, 2)
        roots = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pd.DataFrame({"node": nodes, "label": nodes[roots]})

    return edges.coalesce(1).mapInPandas(
        label_components, edges.toDF("node", "label").schema
    )


def find_scc_edges(edges: DataFrame) -> DataFrame:
    """Return the edges inside strongly connected components (SCCs), with a member node as ``loop``.

    If a node's minimum-priority ancestor is also its minimum-priority descendant, it belongs to
    that node's SCC. An edge whose endpoints differ on either cannot be in any SCC and is dropped.
    Unresolved edges carry over to the next iteration.
    """
    columns, scc_edge_dfs = edges.columns, []
    edges = materialize_as_table(edges)
    for iteration in count():
        reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
        min_ancestors = _propagate_ancestor_priority(edges, iteration).toDF(
            "node", "above"
        )
        min_descendants = _propagate_ancestor_priority(reversed_edges, iteration).toDF(
            "node", "below"
        )
        degrees = (
            _to_bidirectional(edges).groupBy("node").agg(F.count("*").alias("degree"))
        )
        labels = min_ancestors.join(min_descendants, "node").join(degrees, "node")
        labels = labels.select(
            "node", struct("above", "below").alias("label"), "degree"
        )
        is_resolved = col("src_label.above") == col("src_label.below")
        same_label_edges, metrics = materialize_with_metrics(
            materialize_as_table,
            _join_endpoint_labels(edges, labels).where(
                col("src_label") == col("dst_label")
            ),
            unsettled=count_if(~is_resolved),
        )
        scc_id = col("src_label.above.node").alias("loop")
        scc_edge_dfs.append(
            same_label_edges.where(is_resolved).select(*columns, scc_id)
        )
        if not metrics["unsettled"]:
            break
        edges = same_label_edges.where(~is_resolved).select(*columns)
    return reduce(DataFrame.unionByName, scc_edge_dfs)


def _propagate_ancestor_priority(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum priority of all nodes that can reach it, including itself."""
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = materialize_as_table(
        nodes.withColumn("label", _random_priority("node", iteration))
    )
    while True:
        # Reachability is transitive, so each label also serves as a shortcut edge.
        shortcuts = labels.select(
            col("label.node").alias("src"), col("node").alias("dst")
        )
        augmented_edges = edges.select("src", "dst").unionByName(shortcuts)
        messages = join_lookup(
            augmented_edges, labels.toDF("src", "offer"), ["src"]
        ).select("dst", "offer")
        candidates, metrics = materialize_with_metrics(
            materialize_as_table,
            labels.unionByName(messages.toDF("node", "offer"), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("offer").alias("offer")),
            changes=count_if(col("offer") < col("label")),
        )
        if not metrics["changes"]:
            return labels
        labels = candidates.select("node", least("label", "offer").alias("label"))
