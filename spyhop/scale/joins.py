"""Joins that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.scale.sieve import BloomFilter
from spyhop.scale.skew import get_skew_threshold, get_shuffle_partitions

MAX_BROADCAST_ROWS_SETTING = "spark.spyhop.maxBroadcastRows"

_MAX_BROADCAST_ROWS = 250_000
# Salt buckets are hash-partitioned, so keep them well below the skew threshold to balance tasks.
_SALT_BUCKETS_PER_SHARE = 8
_BLOCK_ROWS = 256
_SALT = "_lane"
_NUM_SALT_BUCKETS = "_lanes"


def can_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast row limit."""
    limit = rows.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
    return row_count <= int(limit or _MAX_BROADCAST_ROWS)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row limit."""
    rows, stats = materialize_with_metrics(materialize, rows, rows=count("*"))
    return broadcast(rows) if can_broadcast(rows, stats["rows"]) else rows


def _replicate_rows(rows: DataFrame, index_col: str, num_copies: Column) -> DataFrame:
    """Replicate each row ``num_copies`` times, indexed from 0, for a shuffle join.

    Spark's size estimate ignores the copies, so without the merge hint it might broadcast them all.
    """
    return rows.withColumn(index_col, explode(sequence(lit(0), num_copies - 1))).hint(
        "merge"
    )


class GroupAggregates:
    """Materialized per-group aggregates that can be joined back to rows with skewed keys.

    ``aggregates`` has one row per group, with the group's row count in ``size_col``. A small table
    is broadcast. Otherwise each hot group is salted into buckets in proportion to its size, and
    only the list of hot groups is broadcast. :func:`get_skew_threshold` bounds that list's length.
    """

    def __init__(
        self,
        aggregates: DataFrame,
        keys: Sequence[str],
        size_col: str,
        allow_broadcast: bool = True,
    ):
        self.figures, stats = materialize_with_metrics(
            materialize,
            aggregates,
            groups=count("*"),
            rows=F.sum(size_col),
            largest=F.max(size_col),
        )
        self.is_small = allow_broadcast and can_broadcast(aggregates, stats["groups"])
        self.largest = stats["largest"] or 0
        self._keys = list(keys)
        self._hot = None
        threshold = get_skew_threshold(aggregates.sparkSession, stats["rows"] or 0)
        if self.largest > threshold and not self.is_small:
            num_buckets = ceil(col(size_col) / threshold * _SALT_BUCKETS_PER_SHARE)
            self._hot = self.figures.filter(col(size_col) > threshold).select(
                *keys, num_buckets.alias(_NUM_SALT_BUCKETS)
            )

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column when hot groups are salted."""
        return self._keys if self._hot is None else [*self._keys, _SALT]

    def join(
        self, rows: DataFrame, how: str = "inner", salt_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``rows`` with the aggregates. Supports inner and left joins."""
        return self.join_scattered(self.scatter(rows, salt_by), self.figures, how)

    def scatter(self, rows: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Assign each row to a salt bucket of its group by hashing ``salt_by`` or all columns."""
        if self._hot is None:
            return rows
        # The partition ID spreads exact duplicates and, unlike a random salt, is stable on retry.
        salt = xxhash64(spark_partition_id(), *(salt_by or rows.columns))
        salted = (
            self._with_lane_count(rows)
            .withColumn(_SALT, pmod(salt, _NUM_SALT_BUCKETS))
            .drop(_NUM_SALT_BUCKETS)
        )
        # An explicit partition count stops adaptive execution from coalescing the salt buckets.
        return salted.repartition(
            get_shuffle_partitions(rows.sparkSession), *self.join_keys
        )

    def join_scattered(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the output of :meth:`scatter` with any lookup that has at most one row per group."""
        if self.is_small:
            lookup = broadcast(lookup)
        elif self._hot is not None:
            lookup = _replicate_rows(
                self._with_lane_count(lookup), _SALT, col(_NUM_SALT_BUCKETS)
            ).drop(_NUM_SALT_BUCKETS)
        return rows.join(lookup, self.join_keys, how).drop(_SALT)

    def _with_lane_count(self, rows: DataFrame) -> DataFrame:
        joined = join_null_safe(rows, broadcast(self._hot), self._keys, "left")
        return joined.withColumn(_NUM_SALT_BUCKETS, coalesce(_NUM_SALT_BUCKETS, lit(1)))


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add group aggregates to each row, like a window but without putting a hot group in one task."""
    return GroupAggregates(aggregates, keys, size_col).join(rows, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    count_in: DataFrame | None = None,
    is_narrow: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a lookup table that has one row per key.

    A small lookup is broadcast. Otherwise the keys of ``rows`` are counted and hot keys are salted,
    including those that are null or missing from the lookup. Counting scans ``rows`` a second
    time, unless ``count_in`` provides a cheaper table with the same key frequencies.

    If ``is_narrow`` is false, a low row count does not imply a small size, so the lookup is
    treated as large.
    """
    lookup, stats = materialize_with_metrics(materialize, lookup, rows=count("*"))
    if is_narrow and can_broadcast(lookup, stats["rows"]):
        return rows.join(broadcast(lookup), list(keys), how)
    key_counts = (
        (rows if count_in is None else count_in)
        .groupBy(*keys)
        .agg(count("*").alias("_uses"))
    )
    hot_keys = key_counts.filter(
        col("_uses") > get_skew_threshold(rows.sparkSession, 0)
    )
    salted_join = GroupAggregates(hot_keys, keys, "_uses", allow_broadcast=False)
    return salted_join.join_scattered(salted_join.scatter(rows, salt_by), lookup, how)


def prune_singleton_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows with unique ``keys``, as a prefilter for work that needs two rows per group.

    Groups are counted by key hash, so the rows themselves are not shuffled. A few singletons remain
    as Bloom filter false positives; rows with duplicate keys are never dropped.
    """
    return BloomFilter.of_repeats(rows, keys).keep(rows, keys)


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, distributing each key's ``left`` rows across tasks in small blocks.

    A key's output grows quadratically with its row count, which splitting by input size would
    not detect. ``left`` is scanned twice, so it should be materialized.
    """
    key_counts = GroupAggregates(
        left.groupBy(key).agg(count("*").alias("_rows")), [key], "_rows"
    )
    num_blocks = ceil(col("_rows") / _BLOCK_ROWS)
    blocked_left = key_counts.join(left).withColumn(
        "_block", pmod(xxhash64(*left.columns), num_blocks)
    )
    return (
        blocked_left.repartition(
            get_shuffle_partitions(left.sparkSession), key, "_block"
        )
        .join(
            _replicate_rows(key_counts.join(right), "_block", num_blocks),
            [key, "_block"],
        )
        .drop("_rows", "_block")
    )


def generate_group_pairs(
    rows: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return each unordered pair of members in a group once, with the group's ``keys``.

    The smaller member is ``<member_col>_a``. Each group is collected into blocks of a few hundred
    members, and each pair of blocks is expanded in one task, so no pair is generated only to be
    filtered out. ``rows`` is scanned twice.
    """
    group_sizes = (
        rows.groupBy(*keys).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    num_blocks = ceil(col("_rows") / _BLOCK_ROWS)
    blocks = (
        join_group_aggregates(rows, group_sizes, keys, "_rows")
        .groupBy(*keys, "_rows", pmod(xxhash64(member_col), num_blocks).alias("_block"))
        .agg(collect_list(member_col).alias("_members"))
    )
    block_pairs = (
        blocks.withColumn("_partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("_meeting", sort_array(array("_block", "_partner")))
        .repartition(get_shuffle_partitions(rows.sparkSession), *keys, "_meeting")
        .groupBy(*keys, "_meeting")
        .agg(collect_list("_members").alias("_sides"))
    )
    first_block = get("_sides", 0)
    second_block = get("_sides", 1)
    other_members = coalesce(second_block, F.slice(first_block, 1, col("_position")))
    return (
        block_pairs.select("*", posexplode(first_block).alias("_position", "_one"))
        .withColumn("_other", explode(other_members))
        .select(
            *keys,
            least("_one", "_other").alias(f"{member_col}_a"),
            greatest("_one", "_other").alias(f"{member_col}_b"),
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
