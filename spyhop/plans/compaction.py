"""Compact the small files that daily and late-arriving loads create in the trade table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from spyhop.functions.money import to_money, total
from spyhop.scale.lineage import materialize
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.trade_table import MAX_ROWS_PER_FILE, TradeTable


def compact_trade_warehouse(
    table: TradeTable,
    days: Collection[date] | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact the partitions for ``days`` (default: all) and return their stats and file counts."""
    file_counts_before = materialize(
        table.layout(days).select("day", col("files").alias("files_before"))
    )
    table.compact(days, max_rows_per_file)
    trades = (
        table.read()
        if days is None
        else table.read().filter(col("day").isin(list(days)))
    )
    partition_stats = trades.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("loaded_at").alias("loads"),
        F.max("loaded_at").alias("last_loaded_at"),
        total(to_money()).cast("double").alias("volume_usd"),
    )
    file_counts_after = table.layout(days).select(
        "day", col("files").alias("files_after")
    )
    return partition_stats.join(file_counts_before, "day").join(
        file_counts_after, "day"
    )


def query_compact_trade_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trades in batches by load time, compact, and return daily stats and file counts."""
    table = TradeTable(spark, f"{new_scratch_path(spark, 'warehouse')}/trades")
    table.append_by_load_time(read_input(spark, data_dir, "trades"))
    return compact_trade_warehouse(table)
