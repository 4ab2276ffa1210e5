"""Running array code over texts in slices of bounded size, and hashing their words in bulk."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

ASCII_WHITESPACE = b" \t\n\v\f\r"
SLICE_BYTES = 256 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Unless the session says otherwise, hand Python a few megabytes of text at a time.

    Arrow batches lie outside the heap, several copies at once, and Spark's default suits numbers.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of rows with about ``SLICE_BYTES`` of text each. No text is split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES)))
        yield slice(start, stop)
        start = stop


def text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """``function(texts, *others)`` as a column function. It gets slices, with null texts empty."""
    limit_batch_bytes(spark)

    def in_slices(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].cast(pa.string()).fill_null(""), *columns[1:])
        parts = [
            function(*[column[rows] for column in columns])
            for rows in iter_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    in_slices.__name__ = function.__name__
    return arrow_udf(in_slices, returns)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """The positions at which a sorted array takes a new value."""
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_new)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, in which every bit affects every other."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts as UTF-8, each followed by a line break, and the offsets between them."""
    encoded = texts.cast(pa.binary()).to_pylist()
    return b"\n".join([*encoded, b""]), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``, which is read eight bytes at a time."""
    eight_from = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def absorb(state: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        beyond = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        return mix64(
            state.astype(np.uint64) * _GOLDEN_GAMMA ^ (eight_from[at] << beyond)
        )

    lengths = ends - starts
    hashes = absorb(lengths, starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    at = np.repeat(starts[long], further) + 8 * concat_ranges(
        np.ones_like(further), further
    )
    left = np.repeat(ends[long], further) - at
    hashes[long] += np.add.reduceat(
        mix64(absorb(left, at, left)), lengths_to_offsets(further)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, and the offsets between the texts among them."""
    data, offsets = concat_utf8(texts)
    in_word = bytes(byte not in separators for byte in range(256))
    starts, ends = find_true_runs(np.frombuffer(data.translate(in_word), bool))
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive ones."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _GOLDEN_GAMMA + hashes[shift : shift + count]
    return mix64(combined)
