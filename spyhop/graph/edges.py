"""Edge list construction and partitioning for iterative message-passing algorithms."""

from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit, stack

from spyhop.operators.trades import explode_trade_legs
from spyhop.scale.joins import GroupAggregates
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.skew import get_shuffle_partitions

ENDPOINT_COLUMNS = ("address", "counterparty")

_EDGES_PER_TASK = 2_000_000


def get_counterparty_legs(trades: DataFrame) -> DataFrame:
    """Return both legs of each trade between two distinct, non-null wallets."""
    return explode_trade_legs(trades.filter(col("buyer") != col("seller")))


def get_wallet_pairs(trades: DataFrame) -> DataFrame:
    """Return the distinct pairs of trading wallets, with the smaller one as ``address``."""
    endpoints = least("buyer", "seller"), greatest("buyer", "seller")
    return (
        trades.filter(col("buyer") != col("seller"))
        .select(*endpoints)
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, preserving its other columns."""
    endpoints = stack(lit(2), *ENDPOINT_COLUMNS, *reversed(ENDPOINT_COLUMNS)).alias(
        *ENDPOINT_COLUMNS
    )
    return pairs.select(endpoints, *pairs.drop(*ENDPOINT_COLUMNS).columns)


def build_trade_edges(trades: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of wallets that traded with each other."""
    return symmetrize_edges(get_wallet_pairs(trades))


def choose_edge_partitions(spark: SparkSession, edges: int) -> int:
    """Return the smallest partition count that uses all cores and fits the edges in memory.

    A wallet's value is shuffled once per partition that holds one of its edges, so more
    partitions increase shuffle volume.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(parallelism, ceil(edges / _EDGES_PER_TASK))


class PartitionedEdges:
    """``address`` -> ``counterparty`` edges that can be joined repeatedly without reshuffling.

    For small graphs, the node values are broadcast. For large graphs, the edges are partitioned
    and sorted once, with high-degree nodes salted, so each iteration shuffles only the values.
    Use as a context manager to unpersist the cached edges on exit.
    """

    def __init__(self, edges: DataFrame):
        self.rows, metrics = materialize_with_metrics(
            materialize_as_table, edges, edges=count("*")
        )
        degrees = self.rows.groupBy("address").agg(count("*").alias("degree"))
        self._lanes = GroupAggregates(degrees, ["address"], "degree")
        self.degrees = self._lanes.figures
        self._placed = self.rows
        if not self._lanes.is_small:
            join_keys = self._lanes.join_keys
            salted = self._lanes.scatter(self.rows)
            partitioned = salted.repartition(
                choose_edge_partitions(edges.sparkSession, metrics["edges"]), *join_keys
            )
            self._placed = partitioned.sortWithinPartitions(*join_keys).persist()
            # Spark uses a cache's partitioning and sort order only after it is materialized.
            self._placed.count()

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges with ``values``, which must have at most one row per wallet with edges."""
        return self._lanes.join_scattered(self._placed, values, how)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._placed.unpersist()
