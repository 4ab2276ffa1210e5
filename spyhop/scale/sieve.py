"""Bloom filter for identifying rows that cannot have a match, without shuffling them."""

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from spyhop.scale.lineage import materialize, materialize_with_metrics

# The false positive rate is about 1 in 400, until _MAX_WORDS is reached at three million keys.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4
_MIN_WORDS = 2**10
_MAX_WORDS = 2**20


class BloomFilter:
    """A Bloom filter whose broadcast size is bounded regardless of the number of keys.

    There are no false negatives, but false positives increase as the filter fills, so an exact
    check must follow. ``hashes`` is a single column of ``xxhash64`` values, and keys must be
    probed with the same data types that they were hashed with.
    """

    def __init__(self, hashes: DataFrame):
        hashes, stats = materialize_with_metrics(
            materialize, hashes.toDF("_hash"), keys=count("*")
        )
        num_words = min(max(stats["keys"] // _KEYS_PER_WORD, _MIN_WORDS), _MAX_WORDS)
        bit_offsets = [
            shiftright("_hash", 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        ]
        one = lit(1).cast("long")
        bits = [
            call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        ]
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % num_words
        by_word = hashes.groupBy(self._word.alias("_word"))
        self._words = materialize(by_word.agg(bit_or(self._mask).alias("_bits")))

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the ``keys`` of ``rows``."""
        return cls(rows.select(xxhash64(*keys)))

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the duplicate ``keys`` in ``rows``. Only key hashes are shuffled."""
        counts = rows.groupBy(xxhash64(*keys)).count()
        return cls(counts.filter(col("count") > 1).drop("count"))

    def mark(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the row's ``keys`` may be in the filter."""
        hashed = rows.withColumn("_hash", xxhash64(*keys))
        probed = hashed.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed.select(*rows.columns, might_contain.alias(name))

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``keys``."""
        flagged = self.mark(rows, keys, "_passes")
        might_contain = col("_passes")
        return flagged.filter(might_contain).drop("_passes"), flagged.filter(
            ~might_contain
        ).drop("_passes")

    def keep(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` may be in the filter."""
        return self.mark(rows, keys, "_passes").filter("_passes").drop("_passes")
