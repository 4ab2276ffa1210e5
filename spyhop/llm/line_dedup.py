"""Line-level deduplication across documents, using a sharded minimal perfect hash index.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
Keys are counted by their 128-bit hash. Each index shard is one row: a perfect hash that maps a key
to its slot in three packed arrays, holding its fingerprint, document count and maximum document
id. This takes 20 bytes per key. Keys that occur in only one document are omitted, since a lookup
miss gives the same information. Individual lines are never shuffled or joined, only their hashes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    transform,
    xxhash64,
)

from spyhop.llm.batches import ASCII_WHITESPACE, text_udf
from spyhop.llm.corpus import (
    prevent_inlining,
    read_table,
    row_key,
    text_or_empty,
    row_struct,
)
from spyhop.llm.perfect_hash import PerfectHash
from spyhop.scale.joins import GroupAggregates, join_lookup
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.skew import split_hot_groups

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
KEYS_PER_SHARD = 500_000
PROBES_PER_TASK = 1_000_000
MAX_BROADCAST_KEYS = 2_000_000

_NULL_ID_SENTINEL = -(2**63)
_LINES_TYPE = "array<struct<position: int, high: long, low: long, is_first: boolean>>"
_SHARD_SCHEMA = (
    "shard int, hits long, level_sizes array<long>, bits binary, "
    "fingerprints binary, counts binary, keepers binary"
)


@dataclass(frozen=True)
class LineIndex:
    """Index of the line keys found in two or more documents. ``shards`` has one row per shard."""

    shards: DataFrame
    shard_count: int
    key_count: int
    line_count: int
    min_key_chars: int


class _Shard:
    """A single index shard, deserialized for lookups."""

    def __init__(self, row: Mapping):
        self.hash = PerfectHash(row["level_sizes"], row["bits"])
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.keepers = np.frombuffer(row["keepers"], "<i8")

    def must_go(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the frequent keys to drop from their corresponding documents."""
        slots = self.hash.numbers(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def _keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _hash_lines(texts: pa.Array, min_key_chars: int) -> pa.ListArray:
    """Return the position, hash and first-occurrence flag of each long enough line, per text."""
    offsets = [0]
    positions = []
    digests = []
    is_first = []
    for text in texts.cast(pa.binary()).to_pylist():
        first_seen = {}
        for position, line in enumerate(text.lower().split(b"\n")):
            key = line.strip(ASCII_WHITESPACE)
            if (
                len(key) >= 4 * min_key_chars
                or len(key.decode(errors="replace")) >= min_key_chars
            ):
                digest = xxhash.xxh3_128_digest(key)
                positions.append(position)
                digests.append(digest)
                is_first.append(first_seen.setdefault(digest, position) == position)
        offsets.append(len(positions))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    fields = [
        pa.array(positions, pa.int32()),
        high,
        low,
        pa.array(is_first, pa.bool_()),
    ]
    lines = pa.StructArray.from_arrays(fields, ["position", "high", "low", "is_first"])
    return pa.ListArray.from_arrays(offsets, lines)


def _explode_line_hashes(docs: DataFrame, min_key_chars: int) -> DataFrame:
    def hash_lines(texts: pa.Array) -> pa.Array:
        return _hash_lines(texts, min_key_chars)

    lines = text_udf(docs.sparkSession, hash_lines, _LINES_TYPE)("text")
    keyed = docs.select(
        row_key(), coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("id"), "text"
    )
    return keyed.select("key", "id", inline(lines))


def _pack_shard(counted: pa.Table) -> pa.Table:
    keys = _keys(counted)
    perfect_hash = PerfectHash.of(keys)
    order = np.argsort(perfect_hash.numbers(keys))
    counts = np.minimum(counted["documents"].to_numpy(), np.iinfo(np.uint32).max)
    return pa.table(
        {
            "shard": counted["shard"][:1],
            "hits": [counted["lines"].to_numpy().sum()],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "fingerprints": [keys[order, 1].astype("<u8").tobytes()],
            "counts": [counts[order].astype("<u4").tobytes()],
            "keepers": [counted["keeper"].to_numpy()[order].astype("<i8").tobytes()],
        }
    )


def build_line_index(
    docs: DataFrame,
    min_key_chars: int = MIN_KEY_CHARS,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Count and index the line keys in ``docs`` with at least ``min_key_chars`` code points."""
    key_counts = (
        _explode_line_hashes(docs, min_key_chars)
        .groupBy("high", "low")
        .agg(
            count("*").alias("lines"),
            count_if("is_first").alias("documents"),
            F.max("id").alias("keeper"),
        )
    )
    is_shared = col("documents") > 1
    shared_keys, metrics = materialize_with_metrics(
        lambda df: materialize_as_table(df.filter(is_shared)),
        key_counts,
        keys=count_if(is_shared),
        lines=F.sum("lines"),
    )
    shard_count = max(1, ceil(metrics["keys"] / keys_per_shard))
    sharded = shared_keys.withColumn(
        "shard", pmod("high", lit(shard_count)).cast("int")
    )
    shards = materialize_as_table(
        sharded.groupBy("shard").applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )
    return LineIndex(
        shards, shard_count, metrics["keys"], metrics["lines"] or 0, min_key_chars
    )


def _probe_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe a broadcast copy of the index to avoid shuffling the documents."""
    spark = docs.sparkSession
    shard_count = index.shard_count
    min_key_chars = index.min_key_chars
    broadcast_shards = spark.sparkContext.broadcast(index.shards.toArrow().to_pylist())

    def find_lines_to_drop(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines_by_doc = _hash_lines(texts, min_key_chars)
        lines = pa.Table.from_struct_array(lines_by_doc.values)
        doc_indices = lines_by_doc.value_parent_indices().to_numpy()
        keys = _keys(lines)
        line_doc_ids = doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[doc_indices]
        shard_ids = lines["high"].to_numpy() % shard_count
        drop_mask = np.zeros(len(lines), bool)
        for row in broadcast_shards.value:
            in_shard = shard_ids == row["shard"]
            drop_mask[in_shard] = _Shard(row).must_go(
                keys[in_shard], line_doc_ids[in_shard], min_documents
            )
        offsets = np.searchsorted(doc_indices[drop_mask], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, lines["position"].to_numpy()[drop_mask]
        )

    dropped = text_udf(spark, find_lines_to_drop, "array<int>")(
        "text", col("doc_id").cast("long")
    )
    return docs.select(row_struct(), dropped.alias("dropped"))


def _probe_shuffled(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Shuffle line hashes to their shards, salting and replicating shards that have hot keys."""

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = _Shard(*shard.to_pylist()).must_go(
            _keys(lines), lines["id"].to_numpy(), min_documents
        )
        return lines.select(["key", "position"]).filter(pa.array(drop_mask, pa.bool_()))

    shards = index.shards.withColumn(
        "load", col("hits") + index.line_count // index.shard_count
    )
    salt_count = F.ceil(col("load") / probes_per_task)
    lines = _explode_line_hashes(docs, index.min_key_chars).drop("is_first")
    lines = lines.withColumn("shard", pmod("high", lit(index.shard_count)).cast("int"))
    probes = GroupAggregates(shards.select("shard", "load"), ["shard"], "load").join(
        lines
    )
    salt = xxhash64("key", "position", spark_partition_id())
    replicas = shards.withColumn("lane", explode(sequence(lit(0), salt_count - 1)))
    dropped = (
        probes.withColumn("lane", pmod(salt, salt_count))
        .groupBy("shard", "lane")
        .cogroup(replicas.toDF(*replicas.columns).groupBy("shard", "lane"))
        .applyInArrow(probe_shard, lines.select("key", "position").schema)
        .groupBy("key")
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    joined = _join_dropped_positions(docs, dropped)
    return joined.select("row", coalesce("dropped", array()).alias("dropped"))


def _join_dropped_positions(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Join each row with its dropped line positions, salting heavily duplicated rows.

    Such rows also have a hot ``doc_id``, so scanning the ids alone rules out skew in most corpora.
    """
    keyed = docs.select(row_key(), row_struct())
    _, hot_rows = split_hot_groups(keyed, ["key.doc_id"])
    if hot_rows is None:
        return keyed.join(materialize_as_table(dropped), "key", "left")
    return join_lookup(
        keyed,
        dropped,
        ["key"],
        "left",
        salt_by=["key"],
        count_in=hot_rows,
        is_narrow=False,
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the largest ``doc_id``.

    Returns every row with the cleaned ``text``, ``n_lines`` (the original line count) and
    ``dropped_lines`` (zero-based positions). Existing columns with those two names are replaced;
    other columns pass through. An index with up to ``max_broadcast_keys`` keys is broadcast, and a
    larger one is probed through a shuffle. Both strategies give the same result.

    Null or empty text counts as one empty line and is returned as an empty string. Long texts are
    not truncated. Every row counts as a document, including duplicate rows, and all rows with the
    largest id keep the line. A null id sorts first. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    docs = docs.drop("n_lines", "dropped_lines")
    if index.key_count <= max_broadcast_keys:
        probed = _probe_broadcast(docs, index, min_documents)
    else:
        probed = _probe_shuffled(docs, index, min_documents, probes_per_task)
    with_lines = probed.withColumn(
        "lines", prevent_inlining(split(coalesce("row.text", lit("")), "\n"))
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    return with_lines.withColumn(
        "row", col("row").withField("text", cleaned_text)
    ).select(
        "row.*",
        size("lines").cast("long").alias("n_lines"),
        col("dropped").alias("dropped_lines"),
    )


def query_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its cleaned text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, build_line_index(docs)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
