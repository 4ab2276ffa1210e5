"""Operators to clean trades, filter them by period and explode them into buyer and seller legs."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnan, isnotnull, lit
from pyspark.sql.types import StructType

from spyhop.functions.periods import previous_utc_day, is_on_days, utc_day, utc_month
from spyhop.scale.numbering import HashIdEncoder
from spyhop.schemas import CONTRACT, DOUBLE, FEED_ROW, TRADE
from spyhop.sources.feed import query_scan_trade_responses
from spyhop.sources.inputs import read_input, require_columns


def is_complete(schema: StructType) -> Column:
    """Return whether no field in ``schema`` is null or NaN. Empty strings count as present."""

    def is_present(name: str, data_type) -> Column:
        return (
            isnotnull(name) & ~isnan(name) if data_type == DOUBLE else isnotnull(name)
        )

    return reduce(and_, [is_present(field.name, field.dataType) for field in schema])


def drop_incomplete_rows(feed: DataFrame) -> DataFrame:
    """Drop feed rows with a null or NaN in any field, including fields not in the warehouse."""
    return feed.filter(is_complete(FEED_ROW))


def select_trade_columns(feed: DataFrame) -> DataFrame:
    """Select the 13 trade columns in schema order. Raise an error if any is missing."""
    require_columns(feed.schema, TRADE, "trade feed")
    return feed.select(*TRADE.names)


def audit_row_counts(feed: DataFrame) -> DataFrame:
    """Count the feed rows before and after cleaning."""
    return feed.agg(
        count("*").alias("rows_before"),
        count_if(is_complete(FEED_ROW)).alias("rows_after"),
    )


def sort_trades_by_time(trades: DataFrame) -> DataFrame:
    """Sort trades by ascending block time."""
    # One marketplace timestamps all its trades at midnight. Adding buyer and seller to the sort
    # key lets Spark split those ties across partitions.
    return trades.orderBy("block_time", "buyer", "seller")


def filter_trade_days(trades: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter trades to the given UTC days, using ``day`` for partition pruning if present."""
    if days and "day" in trades.columns:
        trades = trades.filter(col("day").between(min(days), max(days)))
    return trades.filter(is_on_days("block_time", days))


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect the distinct non-null values of a date expression in ascending order.

    The result has at most one value per calendar day, so it is safe to collect to the driver.
    """
    rows = df.select(date_col.alias("day")).dropna().distinct().collect()
    return sorted(row["day"] for row in rows)


def collect_trade_days(trades: DataFrame) -> list[date]:
    """Collect the UTC days that have trades in ascending order."""
    return collect_distinct_dates(trades, utc_day())


def get_trade_date_range(trades: DataFrame) -> tuple[Column, Column]:
    """Return the min and max UTC trade dates as literals, both null if there are no trades."""
    min_date, max_date = trades.agg(F.min(utc_day()), F.max(utc_day())).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def filter_priced_single_sales(trades: DataFrame) -> DataFrame:
    """Keep single-item sales with a known collection and a positive price, so prices are comparable."""
    is_single_item = col("number_of_items") == 1
    return trades.filter(isnotnull(CONTRACT) & is_single_item & (col("amount_usd") > 0))


def explode_trade_legs(trades: DataFrame) -> DataFrame:
    """Explode each trade into one row per non-null party.

    Adds ``side``, ``address`` and ``counterparty`` columns. A self-trade produces both legs.
    """
    stack_expr = "stack(2, 'buyer', buyer, seller, 'seller', seller, buyer)"
    legs = trades.select("*", expr(stack_expr).alias("side", "address", "counterparty"))
    return legs.filter(col("address").isNotNull())


def build_wallet_encoder(
    trades: DataFrame, blacklist: DataFrame | None = None
) -> HashIdEncoder:
    """Build a numeric ID encoder for the wallets in ``trades`` and, if given, ``blacklist``."""
    wallets = explode_trade_legs(trades).select("address")
    if blacklist is not None:
        wallets = wallets.union(blacklist.select("participant"))
    return HashIdEncoder(wallets)


def is_buy() -> Column:
    """Return whether a trade leg is on the buyer side."""
    return col("side") == "buyer"


def query_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feed rows with all their columns."""
    return drop_incomplete_rows(query_scan_trade_responses(spark, data_dir))


def query_select_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows projected to the columns stored in the warehouse."""
    return select_trade_columns(query_scan_trade_responses(spark, data_dir))


def query_audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed row counts before and after cleaning."""
    return audit_row_counts(query_scan_trade_responses(spark, data_dir))


def query_sort_trades_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades sorted by block time."""
    return sort_trades_by_time(read_input(spark, data_dir, "trades"))


def query_filter_trade_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's trades, which are the input to the next daily run."""
    trades = read_input(spark, data_dir, "trades")
    return filter_trade_days(trades, collect_trade_days(trades)[-1:])


def query_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month and day for a mart run at each distinct load time."""
    runs = read_input(spark, data_dir, "trades").select(
        col("loaded_at").alias("run_ts")
    )
    period_cols = {"month": utc_month("run_ts"), "day": previous_utc_day("run_ts")}
    return runs.distinct().withColumns(period_cols)
