"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute all signatures in one pass, and keep one representative per distinct shingle set.
2. Representatives that share an LSH band are candidates. Odd sketches filter out dissimilar pairs,
   and the remaining pairs are connected into clusters. No text has been shuffled so far.
3. Collect each cluster's texts and link them by the similarity of their full shingle sets. In a
   large, sparse cluster, such as a long revision chain, only texts that share a band are compared.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    some,
    struct,
)

from spyhop.graph.components import connected_components
from spyhop.llm.batches import lengths_to_offsets, concat_ranges, text_udf
from spyhop.llm.corpus import read_table, row_key, row_struct
from spyhop.llm.linking import BLOCK_BYTES, Test, link_within_groups
from spyhop.llm.odd_sketch import SIGNATURE_SCHEMA, Similarity
from spyhop.scale.joins import GroupAggregates, join_lookup
from spyhop.scale.lineage import materialize_as_table


def _make_sketch_predicate(similarity: Similarity, payloads: pa.Array) -> Test:
    sketches = np.frombuffer(b"".join(payloads.to_pylist()), np.uint64).reshape(
        len(payloads), -1
    )
    min_estimate = similarity.least_estimate()
    return (
        lambda i, candidates: similarity.estimate(sketches[i], sketches[candidates])
        >= min_estimate
    )


def _make_exact_predicate(similarity: Similarity, texts: pa.Array) -> Test:
    shingle_sets = list(similarity.shingle_sets(texts))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = lengths_to_offsets(sizes)[:-1]
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    max_overlap = np.add.reduceat(doc_freqs[shingle_ids] > 1, starts)
    query_mask = np.zeros(len(doc_freqs), bool)

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= similarity.percent * (
            sizes[i] + sizes[candidates] - overlap
        )

    def is_similar(i: int, candidates: np.ndarray) -> np.ndarray:
        # Shingles unique to one text in the tile cannot overlap. This bound prunes most pairs.
        is_match = meets_threshold(
            np.minimum(max_overlap[i], max_overlap[candidates]), i, candidates
        )
        if is_match.any():
            candidates = candidates[is_match]
            query_ids = shingle_ids[starts[i] : starts[i] + sizes[i]]
            query_mask[query_ids] = True
            in_query = query_mask[
                shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            query_mask[query_ids] = False
            overlap = np.add.reduceat(
                in_query, lengths_to_offsets(sizes[candidates])[:-1]
            )
            is_match[is_match] = meets_threshold(overlap, i, candidates)
        return is_match

    return is_similar


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, signature and a unique ``node`` id."""
    signature_udf = text_udf(docs.sparkSession, similarity.sign, SIGNATURE_SCHEMA)
    signed = docs.select(row_key(), signature_udf("text").alias("signature")).select(
        "key", "signature.*"
    )
    # Materialize immediately so that task retries cannot assign different node ids.
    return materialize_as_table(
        signed.withColumn("node", monotonically_increasing_id())
    )


def _join_by_key(
    keyed: DataFrame, signed: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents with ``lookup``, detecting hot keys in ``signed`` to avoid scanning text."""
    return join_lookup(keyed, lookup, ["key"], how, salt_by=["key"], count_in=signed)


def _with_texts(docs: DataFrame, signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``text`` column to ``nodes``, which must have one row per ``node``."""
    keys = nodes.join(signed.select("node", "key"), "node")
    joined = _join_by_key(docs.select(row_key(), "text"), signed, keys)
    return joined.drop("key").dropDuplicates(["node"])


def _find_isolated_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes that have too many unique shingles to be similar to any other node."""

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles.view(np.int64) for shingles in similarity.shingle_sets(batch)
        )
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingles = text_udf(texts.sparkSession, compute_shingle_sets, "array<long>")("text")
    return (
        texts.select("node", shingles.alias("shingles"))
        .select("node", size("shingles").cast("long").alias("size"), "shingles")
        .withColumn("shingle", explode_outer("shingles"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *[F.max(name).alias(name) for name in ("node", "size")]
        )
        .filter(col("holders") == 1)
        .groupBy("node", "size")
        .count()
        .filter(100 * (col("size") - col("count")) < similarity.percent * col("size"))
        .select("node")
    )


def _build_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per node and shared LSH bucket (``group``), with the node's ``centrality``."""
    banded = representatives.select("node", explode("bands").alias("group"))
    bucket_sizes = banded.groupBy("group").count().filter(col("count") > 1)
    bucket_members = GroupAggregates(
        bucket_sizes, ["group"], "count", allow_broadcast=False
    ).join(banded)
    # The text from which the others derive is in the largest bucket of nearly every band.
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize_as_table(bucket_members.select("group", "node", centrality))


def _build_similarity_edges(
    representatives: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_bytes: int,
) -> DataFrame:
    """Link similar representatives: find LSH candidates, filter by sketch, then verify by text."""
    buckets = _build_lsh_buckets(representatives)
    candidate_edges = link_within_groups(
        buckets.withColumn("bytes", lit(similarity.sketch_bits // 8)),
        representatives.select("node", col("sketch").alias("payload")),
        partial(_make_sketch_predicate, similarity),
        lambda nodes: _find_isolated_nodes(with_texts(nodes), similarity),
        block_bytes,
    )
    clusters = connected_components(candidate_edges).toDF("node", "group")
    members = with_texts(
        clusters.join(buckets.select("node", "centrality").distinct(), "node")
    )
    members = materialize_as_table(members.withColumn("bytes", octet_length("text")))
    return link_within_groups(
        members.drop("text"),
        members.select("node", col("text").alias("payload")),
        partial(_make_exact_predicate, similarity),
        lambda nodes: _find_isolated_nodes(members.join(nodes, "node"), similarity),
        block_bytes,
        buckets.select("group", "node"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, signed: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    by_digest = signed.dropna(subset="digest").groupBy("digest")
    by_digest = by_digest.agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    exact_duplicates = GroupAggregates(
        by_digest.filter(col("copies") > 1), ["digest"], "copies"
    )
    rows = (
        exact_duplicates.join(signed.dropna(subset="digest"), "left", salt_by=["node"])
        .unionByName(signed.filter(isnull("digest")), allowMissingColumns=True)
        .withColumn("original", coalesce("original", "node"))
    )
    representatives = rows.filter(
        (col("node") == col("original")) & isnotnull("digest")
    )

    with_texts = partial(_with_texts, docs, signed)
    components = connected_components(
        _build_similarity_edges(representatives, with_texts, similarity, block_bytes)
    )

    projected = rows.select("key", "n_shingles", "node", "original")
    labelled = join_lookup(
        projected, components.toDF("original", "label"), ["original"], "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "original"))
    sort_key = struct(isnull("key.doc_id").alias("is_last"), "key", "node")
    component_stats = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    return (
        GroupAggregates(component_stats.filter(col("copies") > 1), ["label"], "copies")
        .join(labelled, "left")
        .select(
            "key",
            "key.doc_id",
            "n_shingles",
            coalesce("first.key.doc_id", "key.doc_id").alias("component_id"),
            (coalesce("first.node", "node") == col("node")).alias("kept"),
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Groups are the connected components of the similarity graph. Each is identified by its minimum
    ``doc_id``, and exactly one row with that id is kept. Long texts are not truncated. Texts that
    are null or have no words are never linked. Other rows with identical text are linked regardless
    of id, so only one copy of a duplicate row is kept. A null id sorts last. Empty input produces
    empty output. Other columns are ignored, regardless of their names.
    """
    return _assign_duplicate_groups(
        docs, _compute_signatures(docs, similarity), similarity, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns."""
    signed = _compute_signatures(docs, similarity)
    keyed = docs.select(row_key(), row_struct())
    keep_flags = _assign_duplicate_groups(
        docs, signed, similarity, BLOCK_BYTES
    ).groupBy("key")
    keep_flags = keep_flags.agg(
        every("kept").alias("all_kept"), some("kept").alias("one_kept")
    )
    keys_to_drop = materialize_as_table(keep_flags.filter(~col("all_kept")))
    # Duplicate rows share a key, so the anti join removes them all and one copy is added back.
    keys_to_restore = keys_to_drop.filter("one_kept").select("key")
    retained_rows = _join_by_key(
        keyed, signed, keys_to_drop.select("key"), "left_anti"
    ).select("row.*")
    if keys_to_restore.isEmpty():
        return retained_rows
    duplicate_rows = _join_by_key(keyed, signed, keys_to_restore)
    return retained_rows.union(duplicate_rows.dropDuplicates(["key"]).select("row.*"))


def query_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("key")
