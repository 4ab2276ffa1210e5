"""Exact prefix sums in pseudorandom hash order, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

from spyhop.scale.joins import GroupAggregates
from spyhop.scale.skew import get_shuffle_partitions

_RANGES_PER_TASK = 4


def random_key(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic hash key that is uniformly distributed over the 64-bit integers."""
    return xxhash64(lit(seed), *columns)


def with_prefix_sum(
    df: DataFrame, group_col: str, key_col: str, value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, ordered by ``key_col``.

    ``key_col`` must be a :func:`random_key`, so its leading bits range-partition every group evenly
    without sampling. Each range is sorted independently and offset by the total of the preceding
    ranges. Ties on the key are ordered arbitrarily. ``df`` is scanned twice.
    """
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    with_range = df.withColumn("_range", shiftright(key_col, 64 - range_bits))
    range_totals = with_range.groupBy(group_col, "_range").agg(
        F.sum(value).alias("_total"), count("*").alias("_rows")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    range_offsets = range_totals.withColumn(
        "_start", cumulative_total - col("_total")
    ).drop("_total")
    range_window = Window.partitionBy(group_col, "_range").orderBy(key_col)
    running_sum = F.sum(value).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        GroupAggregates(range_offsets, [group_col, "_range"], "_rows")
        .join(with_range, salt_by=[key_col])
        .select(*df.columns, (col("_start") + running_sum - value).alias("before"))
    )
