"""Block-partitioned adjacency for iterative algorithms that scan each node's neighbours."""

from collections.abc import Callable, Sequence
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    when,
)

from spyhop.graph.edges import symmetrize_edges, choose_edge_partitions
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.skew import get_skew_threshold

_BLOCK_COLUMN = "_block"


class PartitionedAdjacency:
    """Undirected ``pairs`` as bidirectional edges, partitioned once into blocks by ``address``.

    Iterations never shuffle edges. Instead, each node is replicated to the blocks that hold its
    neighbours, listed in ``reach``. ``hubs`` have too many edges for one block, so their edges are
    partitioned by ``counterparty`` and flagged ``of_hub``.
    Use as a context manager to unpersist the cached edges on exit.
    """

    def __init__(self, pairs: DataFrame):
        spark = pairs.sparkSession
        pairs, metrics = materialize_with_metrics(
            materialize_as_table, pairs, pairs=count("*")
        )
        edges = symmetrize_edges(pairs)
        self.size = 2 * metrics["pairs"]
        self._blocks = min(
            choose_edge_partitions(spark, self.size),
            self.size // get_skew_threshold(spark, 0) + 2,
        )
        neighbour_blocks = collect_set(self._block_of(col("counterparty"))).alias(
            "reach"
        )
        nodes = edges.groupBy("address").agg(
            count("*").alias("partners"), neighbour_blocks
        )
        is_hub = col("partners") > get_skew_threshold(spark, self.size)
        self.nodes, metrics = materialize_with_metrics(
            materialize_as_table, nodes, hubs=count_if(is_hub)
        )
        hubs = self.nodes.filter(is_hub).select("address", lit(True).alias("of_hub"))
        self.hubs = hubs.select("address") if metrics["hubs"] else None
        partition_key = when(col("of_hub"), col("counterparty")).otherwise(
            col("address")
        )
        self.links = (
            edges.join(broadcast(hubs), "address", "left")
            .fillna(False, ["of_hub"])
            .withColumn(_BLOCK_COLUMN, self._block_of(partition_key))
            .repartitionById(self._blocks, _BLOCK_COLUMN)
            .sortWithinPartitions(_BLOCK_COLUMN)
            .persist()
        )
        # Spark uses a cache's partitioning and sort order only after it is materialized.
        self.links.count()

    def visit(
        self,
        edge_filter: Column,
        nodes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        sort_col: str,
        private: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func(edges, nodes)`` per block to edges matching ``edge_filter`` and their nodes.

        ``nodes`` must contain every ``address`` with its ``reach``. ``reach`` and the ``private``
        columns are null outside a node's own block. Nodes are shuffled as compressed Arrow batches,
        which compress best when ``sort_col`` is the column that determines most other values.
        """

        # Nested functions are pickled by value, so executors do not need this package installed.
        def serialize_nodes(batches):
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in batches:
                for block in batch[_BLOCK_COLUMN].unique():
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(
                        sink, batch.schema, options=options
                    ) as writer:
                        writer.write(
                            batch.filter(pc.equal(batch[_BLOCK_COLUMN], block))
                        )
                    yield pa.record_batch(
                        {_BLOCK_COLUMN: [block], "nodes": [bytes(sink.getvalue())]}
                    )

        def deserialize_and_apply(edges: pa.Table, payloads: pa.Table) -> pa.Table:
            node_tables = [
                pa.ipc.open_stream(payload.as_py()).read_all()
                for payload in payloads["nodes"]
            ]
            return func(edges, pa.concat_tables(node_tables))

        own_block = self._block_of(col("address"))
        replicated = nodes.withColumn(
            _BLOCK_COLUMN, explode(array_union("reach", array(own_block)))
        )
        masked_cols = {
            name: when(col(_BLOCK_COLUMN) == own_block, col(name))
            for name in ("reach", *private)
        }
        payloads = (
            replicated.withColumns(masked_cols)
            .sortWithinPartitions(_BLOCK_COLUMN, sort_col)
            .mapInArrow(serialize_nodes, f"{_BLOCK_COLUMN} int, nodes binary")
            .repartitionById(self._blocks, _BLOCK_COLUMN)
        )
        cogrouped = (
            self.links.filter(edge_filter)
            .groupBy(_BLOCK_COLUMN)
            .cogroup(payloads.groupBy(_BLOCK_COLUMN))
        )
        return cogrouped.applyInArrow(deserialize_and_apply, schema)

    def _block_of(self, node: Column) -> Column:
        return pmod(F.hash(node), lit(self._blocks))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.links.unpersist()
