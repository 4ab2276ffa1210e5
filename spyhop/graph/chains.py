"""Path compression for chains of degree-2 wallets, in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics


def resolve_chain_endpoints(edges: DataFrame) -> DataFrame:
    """Find the chain endpoint reached from each edge, using pointer jumping.

    ``edges`` contains both edges (``address`` to ``counterparty``) of every wallet inside a chain.
    Each edge is returned with the first wallet outside the chain as ``end``, the path ``length`` to
    it, and the source wallet's other neighbour as ``entry``. Edges of a closed cycle are dropped.
    """
    paths = edges.select(
        "address",
        "counterparty",
        col("address").alias("last"),
        col("counterparty").alias("end"),
        lit(1).alias("length"),
    )
    # Key each path by its wallet's other edge, which is the one that incoming paths arrive on.
    entry_edges = edges.select("address", col("counterparty").alias("entry"))
    paths = paths.join(entry_edges, "address").filter(
        col("entry") != col("counterparty")
    )
    paths = materialize_as_table(paths)
    completed_dfs = []
    while True:
        successors = reduce(DataFrame.unionByName, completed_dfs, paths).select(
            col("entry").alias("last"),
            col("address").alias("end"),
            struct("last", "end", "length").alias("next"),
        )
        extended_paths = paths.join(successors, ["last", "end"], "left").select(
            "address",
            "counterparty",
            "entry",
            coalesce("next.last", "last").alias("last"),
            coalesce("next.end", "end").alias("end"),
            (col("length") + zeroifnull("next.length")).alias("length"),
            isnull("next").alias("has_ended"),
        )
        extended_paths, metrics = materialize_with_metrics(
            materialize_as_table,
            extended_paths,
            walks=count("*"),
            ended=count_if("has_ended"),
        )
        completed_dfs.append(extended_paths.filter("has_ended").drop("has_ended"))
        if metrics["ended"] in (0, metrics["walks"]):
            return reduce(DataFrame.unionByName, completed_dfs).drop("last")
        paths = extended_paths.filter(~col("has_ended")).drop("has_ended")
