"""Sharding through fixed virtual slots, with built-in functions only.

Each document's text hashes to one of a few thousand slots, and a small persisted map assigns each
slot to a shard. Rebalancing updates the map and publishes a new version, so only reassigned slots
have to move. Identical texts share a slot and hence a shard, unless together they would fill over
half a shard. The map lists those few hot keys, and their rows are salted by ``doc_id``.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spyhop.llm.corpus import read_table, row_key, text_or_empty, row_struct
from spyhop.llm.prefix_sums import random_key, with_prefix_sum
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.session import new_scratch_path
from spyhop.sources.tables import VersionedTable

NUM_SHARDS = 8
NUM_SLOTS = 4096

_ORDER_SEED = 1
_ADDED_COLUMNS = ("size", "virtual_slot", "shard", "position", "map_version")
_SLOT_MAP_SCHEMA = "virtual_slot int, shard int, bytes long, spread_texts array<long>"


@dataclass(frozen=True)
class SlotMap:
    """The slot-to-shard mapping, and the hot text hashes whose rows are salted across slots."""

    version: int
    shards: tuple[int, ...]
    spread_texts: tuple[int, ...]


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column from a single literal."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def _document_size() -> Column:
    return (octet_length(text_or_empty()).cast("long") + 1).alias("size")


def _virtual_slot(slot_count: int, hot_hashes: Sequence[int]) -> Column:
    text_hash = col("key.text_hash")
    slot_hash = when(text_hash.isin(list(hot_hashes)), xxhash64("key")).otherwise(
        text_hash
    )
    return pmod(slot_hash, lit(slot_count)).cast("int")


def rebalance_slots(
    slot_bytes: Sequence[int], shard_count: int, previous_shards: Sequence[int] = ()
) -> list[int]:
    """Assign slots to shards to balance bytes, keeping most slots on their ``previous_shards``.

    A shard releases only slots that fit within its excess over the mean load. Released and
    unassigned slots go to the least-loaded shard, largest first.
    """
    shards = [shard if shard < shard_count else None for shard in previous_shards]
    shards = shards or [None] * len(slot_bytes)
    loads = [0] * shard_count
    target_load = sum(slot_bytes) / shard_count
    for shard, size in zip(shards, slot_bytes):
        if shard is not None:
            loads[shard] += size
    slots_by_size_desc = sorted(enumerate(slot_bytes), key=lambda entry: -entry[1])
    for slot, size in slots_by_size_desc:
        if shards[slot] is not None and 0 < size <= loads[shards[slot]] - target_load:
            loads[shards[slot]] -= size
            shards[slot] = None
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot, size in slots_by_size_desc:
        if shards[slot] is None and size:
            load, shards[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, shards[slot]))
    # Assign empty slots round-robin, so that future documents are evenly distributed too.
    return [
        slot % shard_count if shard is None else shard
        for slot, shard in enumerate(shards)
    ]


class SlotMapStore:
    """A versioned slot map stored in a directory. Only slot-level rows reach the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, StructType.fromDDL(_SLOT_MAP_SCHEMA))

    def read(self, version: int | None = None) -> SlotMap:
        """Read the slot map at ``version``, defaulting to the latest."""
        versions = self.table.versions()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            raise FileNotFoundError(
                f"{self.table.path} holds the slot map versions {versions}"
            )
        rows = sorted(self.table.read_versions([version]).collect())
        hot_hashes = sorted(
            text_hash for row in rows for text_hash in row["spread_texts"]
        )
        return SlotMap(version, tuple(row["shard"] for row in rows), tuple(hot_hashes))

    def rebalance(
        self,
        docs: DataFrame,
        shard_count: int = NUM_SHARDS,
        slot_count: int = NUM_SLOTS,
    ) -> SlotMap:
        """Compute slot sizes over all ``docs`` and publish the rebalanced map as the next version.

        ``slot_count`` applies only to the first version; later versions inherit it.
        """
        previous_shards = self.read().shards if self.table.versions() else ()
        slot_count = len(previous_shards) or slot_count
        if not 1 <= shard_count <= slot_count:
            raise ValueError(f"{slot_count} slots cannot fill {shard_count} shards")
        doc_sizes, metrics = materialize_with_metrics(
            materialize_as_table,
            docs.select(row_key(), _document_size()),
            bytes=F.sum("size"),
        )
        skew_threshold = (metrics["bytes"] or 0) / shard_count / 2
        text_sizes = doc_sizes.groupBy("key.text_hash").agg(
            F.sum("size").alias("bytes")
        )
        hot_hashes = sorted(
            row[0] for row in text_sizes.filter(col("bytes") > skew_threshold).collect()
        )
        bytes_by_slot = dict(
            doc_sizes.groupBy(_virtual_slot(slot_count, hot_hashes))
            .sum("size")
            .collect()
        )
        slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(slot_count)]
        shards = rebalance_slots(slot_bytes, shard_count, previous_shards)

        slot = col("id").cast("int")
        slot_hot_hashes = F.filter(
            _long_array_literal(hot_hashes),
            lambda text_hash: pmod(text_hash, lit(slot_count)) == slot,
        )
        slot_map_df = docs.sparkSession.range(0, slot_count, numPartitions=1).select(
            slot,
            _long_array_literal(shards)[slot],
            _long_array_literal(slot_bytes)[slot],
            slot_hot_hashes,
        )
        version = self.table.next_version()
        self.table.write_version(version, slot_map_df.toDF(*self.table.schema.names))
        return SlotMap(version, tuple(shards), tuple(hot_hashes))


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version`` to every row.

    The size is the text's UTF-8 byte length plus one, so 1 for a null or empty text. Positions are
    contiguous from 0 within each shard, in a deterministic pseudo-random order. Null ids are
    treated like any other, and duplicate rows get consecutive positions. Empty input produces empty
    output. Other columns pass through; existing columns with the five new names are overwritten.
    """
    slot = _virtual_slot(len(slot_map.shards), slot_map.spread_texts)
    assigned_df = (
        docs.drop(*_ADDED_COLUMNS)
        .select(row_struct(), row_key(), _document_size())
        .withColumns({"virtual_slot": slot, "order": random_key(_ORDER_SEED, "key")})
        .withColumn(
            "shard",
            _long_array_literal(slot_map.shards)[col("virtual_slot")].cast("int"),
        )
    )
    return (
        with_prefix_sum(assigned_df, "shard", "order", lit(1))
        .withColumns({"position": col("before"), "map_version": lit(slot_map.version)})
        .select("row.*", *_ADDED_COLUMNS)
    )


def shard_documents(
    docs: DataFrame, map_path: str, shard_count: int = NUM_SHARDS
) -> DataFrame:
    """Create or rebalance the slot map at ``map_path`` and use it to assign ``docs`` to shards."""
    slot_map = SlotMapStore(docs.sparkSession, map_path).rebalance(docs, shard_count)
    return assign_shards(docs, slot_map)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with contiguous positions per file."""
    partitioned_df = assigned_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def query_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position across eight shards of nearly equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    checksummed_df = docs.select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return shard_documents(checksummed_df, new_scratch_path(spark, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
