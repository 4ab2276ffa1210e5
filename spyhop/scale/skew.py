"""Data skew detection: find groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

MAX_GROUP_ROWS_SETTING = "spark.spyhop.maxGroupRows"

# Below this size, splitting a group costs more than it saves.
_MIN_HOT_GROUP_ROWS = 20_000


def get_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is considered hot.

    The threshold is at least the average shuffle partition size, so there are fewer hot groups
    than shuffle partitions regardless of table size. ``spark.spyhop.maxGroupRows`` overrides it.
    """
    override = spark.conf.get(MAX_GROUP_ROWS_SETTING, None)
    if override:
        return int(override)
    return max(_MIN_HOT_GROUP_ROWS, total_rows // get_shuffle_partitions(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def split_hot_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of regular groups and rows of hot groups (``None`` if there are none).

    Keys are counted in a separate pass and nothing is cached, so materialize expensive inputs,
    such as aggregates, first.
    """
    spark = df.sparkSession
    # Hash collisions are harmless: colliding groups just land on the same side of the split.
    key_hash = xxhash64(*group_cols)
    counts = df.groupBy(key_hash.alias("key")).count()
    observation = Observation()
    counts = counts.observe(observation, F.sum("count").alias("rows"))
    candidates = counts.filter(col("count") > get_skew_threshold(spark, 0))
    if not spark.conf.get(MAX_GROUP_ROWS_SETTING, None):
        candidates = candidates.orderBy(desc("count")).limit(
            get_shuffle_partitions(spark)
        )
    group_sizes = candidates.collect()
    threshold = get_skew_threshold(spark, observation.get["rows"]) if group_sizes else 0
    hot_keys = [hash_value for hash_value, size in group_sizes if size > threshold]
    if not hot_keys:
        return df, None
    return df.filter(~key_hash.isin(hot_keys)), df.filter(key_hash.isin(hot_keys))
