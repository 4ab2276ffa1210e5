"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in documents.

Texts are compared as lowercase words with punctuation removed; in scripts written without spaces,
each character is a word. An item matches a passage if their word-level edit distance is within the
item's edit budget. By the pigeonhole principle, if an item is split into ``budget + 1`` segments,
any match contains at least one of them unchanged. Segments are looked up by hash, and the passage
around each hit is verified with Myers' bit-parallel edit distance (1999). There are no false
negatives within the budget.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from spyhop.llm.batches import hash_windows, hash_words, concat_ranges, text_udf
from spyhop.llm.corpus import read_table, row_key
from spyhop.scale.joins import join_lookup
from spyhop.scale.lineage import materialize_as_table

ERROR_PERCENT = 20
BLOCK_BYTES = 16 * 1024 * 1024

# Longer segments are truncated to this many words for lookup, which can only add candidates.
_SEED_WORDS = 8
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "item_words": pa.int32(),
    "distance": pa.int32(),
}
_MATCHES_TYPE = "array<struct<item_id: long, item_words: int, distance: int>>"


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return hash_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _SEPARATORS,
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Each column of the dynamic programming table is encoded as two bit vectors, which mark the rows
    with a vertical delta of +1 and -1.
    """
    symbol_masks = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


class _SeedIndex:
    """A sorted hash index of equal-length seeds, with a bitmap to prefilter lookups."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]
        self.shift = 60 - len(hashes).bit_length()
        self.may_occur = np.zeros(1 << 64 - self.shift, bool)
        self.may_occur[hashes >> self.shift] = True

    def hits(self, window_hashes: np.ndarray) -> np.ndarray:
        """Return a row of (window position, item index, seed offset in the item) for each hit."""
        candidates = np.flatnonzero(
            self.may_occur[(window_hashes >> self.shift).astype(np.int64)]
        )
        starts = np.searchsorted(self.hashes, window_hashes[candidates])
        counts = (
            np.searchsorted(self.hashes, window_hashes[candidates], "right") - starts
        )
        indices = concat_ranges(starts, counts)
        return np.column_stack(
            [np.repeat(candidates, counts), self.items[indices], self.offsets[indices]]
        )


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items, indexed by their segments' seeds."""

    def __init__(self, items: pa.Table, error_percent: int):
        self.ids = items["item_id"].to_pylist()
        self.words, self.offsets = _tokenize_and_hash(items["text"].combine_chunks())
        self.lengths = np.diff(self.offsets)
        self.budgets = self.lengths * error_percent // 100
        counts = np.where(self.lengths > 0, self.budgets + 1, 0)
        item = np.repeat(np.arange(len(counts)), counts)
        segment = concat_ranges(np.zeros_like(counts), counts)
        start, stop = (
            self.lengths[item] * (segment + step) // counts[item] for step in (0, 1)
        )
        widths = np.minimum(stop - start, _SEED_WORDS)
        self.pieces: Mapping[int, _SeedIndex] = {}
        for width in np.unique(widths).tolist():
            seed_items = item[widths == width]
            seed_offsets = start[widths == width]
            hashes = hash_windows(self.words, width)[
                self.offsets[seed_items] + seed_offsets
            ]
            self.pieces[width] = _SeedIndex(hashes, seed_items, seed_offsets)

    def _passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return candidate word spans as ``(row, item, start, stop)``, with overlaps merged."""
        hits = [
            index.hits(hash_windows(words, width))
            for width, index in self.pieces.items()
        ]
        position, item, seed_offset = np.concatenate([np.zeros((0, 3), int), *hits]).T
        row = np.searchsorted(offsets, position, "right") - 1
        aligned_start = position - seed_offset
        budget = self.budgets[item]
        start = np.maximum(aligned_start - budget, offsets[row])
        stop = np.minimum(aligned_start + self.lengths[item] + budget, offsets[row + 1])
        spans = np.array([stop, start, item, row])
        stop, start, item, row = spans[:, np.lexsort(spans)]
        is_new_span = np.ones(len(row), bool)
        is_new_span[1:] = (
            (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
        )
        merged = [
            row[is_new_span],
            item[is_new_span],
            start[is_new_span],
            stop[np.roll(is_new_span, -1)],
        ]
        return zip(*[column.tolist() for column in merged])

    def match_items(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize_and_hash(texts)
        min_distances = [{} for _ in range(len(texts))]
        for row, item, start, stop in self._passages(words, offsets):
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]].tolist()
            passage = words[start:stop].tolist()
            budget = self.budgets[item]
            # Cheap lower bound: each word missing from the passage costs at least one edit.
            if len(set(pattern).difference(passage)) <= budget:
                distance = min_substring_edit_distance(pattern, passage)
                if distance <= min_distances[row].get(item, budget):
                    min_distances[row][item] = distance
        matches = [
            [(self.ids[i], self.lengths[i], d) for i, d in by_item.items()]
            for by_item in min_distances
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))


def _matches_by_block(
    benchmark: DataFrame, error_percent: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing the block's items found in ``text``."""
    if not 0 <= error_percent < 100:
        raise ValueError("the error budget must be from 0 to under 100 percent")
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    block_count = ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block in range(block_count):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == block
        )
        matcher = _BenchmarkMatcher(block_items.distinct().toArrow(), error_percent)
        yield text_udf(benchmark.sparkSession, matcher.match_items, _MATCHES_TYPE)(
            "text"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``item_words`` and ``distance`` for each document-item match.

    An item's edit budget is ``error_percent`` of its word count, rounded down. The benchmark is
    sized and sent to the executors in blocks of about ``block_bytes``, with one scan of the
    documents per block; document text is never shuffled.

    Documents and items are never truncated. Those that are null, empty or contain no words match
    nothing; all other items are searched, with no minimum length. Null ids are preserved. Duplicate
    documents are each reported, while duplicate items are deduplicated. The result is empty if
    either input is empty. Other columns are ignored, regardless of their names.
    """
    block_results = [
        materialize_as_table(docs.select(row_key(), inline(matches)))
        for matches in _matches_by_block(benchmark, error_percent, block_bytes)
    ]
    return reduce(DataFrame.unionByName, block_results)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, match count and closest item for each row of ``docs``."""
    doc_stats = (
        matches.distinct()
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            F.min(struct("distance", "item_id")).alias("closest"),
        )
    )
    return join_lookup(docs.select(row_key()), doc_stats, ["key"], "left").select(
        "key.doc_id",
        isnotnull("closest").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would match, preserving all columns.

    Each block is applied as a filter, so no join is needed. Rows are materialized between blocks.
    """
    for block, matches in enumerate(
        _matches_by_block(benchmark, error_percent, block_bytes)
    ):
        docs = (materialize_as_table(docs) if block else docs).filter(
            size(matches) == 0
        )
    return docs


def query_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, find_contamination(docs, benchmark))
