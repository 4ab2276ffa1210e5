"""Wash-trade detection: flag wallet pairs that trade the same token at least twice in a period.

The rule ignores direction, price, marketplace and chain, so two sales in the same direction are
flagged, as are two self-trades. Trades have no ID, so duplicate rows count as separate trades.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode

from spyhop.functions.periods import (
    days_in_months,
    utc_midnight,
    month_end,
    utc_day,
    utc_month,
)
from spyhop.functions.wallets import (
    PAIR_COLUMNS,
    all_not_null,
    canonical_pair,
    pair_members,
)
from spyhop.operators.trades import collect_distinct_dates, filter_trade_days
from spyhop.scale.joins import prune_singleton_groups
from spyhop.schemas import TOKEN_KEYS, WASH_PAIRS
from spyhop.sources.inputs import read_input

MIN_TRADES = 2
WASH_GROUP_KEYS = ("month", *TOKEN_KEYS, *PAIR_COLUMNS)


def trade_time(day_grain: bool = True) -> Column:
    """Return the trade timestamp used by the marts, truncated to the UTC day if ``day_grain``."""
    return utc_midnight(utc_day()) if day_grain else col("block_time")


def month_bounds(trades: DataFrame) -> DataFrame:
    """Return the first and last day of each month that has trades."""
    months = trades.select(utc_month().alias("start_date")).distinct()
    return months.withColumn("end_date", month_end("start_date"))


def month_anchor(trades: DataFrame, day_grain: bool = True) -> DataFrame:
    """Return the bounds of anchored months, where a :func:`trade_time` equals the month start.

    Such a trade indicates that the data covers the month from its first day.
    """
    return month_bounds(
        trades.filter(trade_time(day_grain) == utc_midnight(utc_month()))
    )


def join_month_range(
    trades: DataFrame, months: DataFrame, day_grain: bool = True
) -> DataFrame:
    """Keep the trades that fall within ``months``, adding ``start_date`` and ``end_date``.

    If ``day_grain`` is false, each range ends at 00:00 UTC on the last day of the month.
    """
    trades_with_month = trades.withColumn("start_date", utc_month())
    # Safe to broadcast: there is at most one row per calendar month.
    trades_with_bounds = trades_with_month.join(broadcast(months), "start_date")
    return trades_with_bounds.filter(trade_time(day_grain) <= utc_midnight("end_date"))


def count_pair_trades(trades_with_bounds: DataFrame) -> DataFrame:
    """Count trades per period, token and wallet pair. Null keys form their own groups."""
    return (
        trades_with_bounds.withColumns(canonical_pair())
        .groupBy("start_date", "end_date", *TOKEN_KEYS, *PAIR_COLUMNS)
        .agg(count("*").alias("trade_count"))
    )


def filter_repeat_pairs(
    pair_counts: DataFrame, min_trades: int = MIN_TRADES
) -> DataFrame:
    """Keep the pairs with at least ``min_trades`` trades."""
    return pair_counts.filter(col("trade_count") >= min_trades)


def wash_trade_pairs(
    trades: DataFrame,
    min_trades: int = MIN_TRADES,
    require_anchor: bool = True,
    day_grain: bool = True,
) -> DataFrame:
    """Build the monthly mart of wash-trade pairs.

    If ``require_anchor`` is true, months with no trade on their first day are excluded.
    """
    months = month_anchor(trades, day_grain) if require_anchor else month_bounds(trades)
    trades_with_bounds = join_month_range(trades, months, day_grain)
    if min_trades > 1:
        trades_with_pair = trades_with_bounds.withColumns(canonical_pair())
        trades_with_bounds = prune_singleton_groups(
            trades_with_pair, ["start_date", *TOKEN_KEYS, *PAIR_COLUMNS]
        )
    return filter_repeat_pairs(
        count_pair_trades(trades_with_bounds), min_trades
    ).select(*WASH_PAIRS.names)


def filter_pair_months(pairs: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter pairs to the given months, each specified by its first day."""
    return pairs.filter(col("start_date").isin(list(months)))


def explode_participants(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one per wallet."""
    return pairs.select(
        "start_date", explode(array(*PAIR_COLUMNS)).alias("participant")
    )


def first_flagged_date(pairs: DataFrame) -> DataFrame:
    """Return one blacklist entry per wallet in ``pairs``, dated to its first flagged month."""
    wallets = explode_participants(pairs).filter(col("participant").isNotNull())
    return wallets.groupBy("participant").agg(F.min("start_date").alias("written_date"))


def is_identified() -> Column:
    """Return whether a trade's token keys, buyer and seller are all non-null."""
    return all_not_null(*TOKEN_KEYS, "buyer", "seller")


def get_identified_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null token, buyer and seller, adding ``month`` and the canonical pair."""
    return trades.filter(is_identified()).withColumns(
        {"month": utc_month(), **canonical_pair()}
    )


def distinct_sales(trades: DataFrame) -> DataFrame:
    """Deduplicate identified trades by token, seller, buyer and time, keeping the highest price."""
    grouped_sales = trades.filter(is_identified()).groupBy(
        *TOKEN_KEYS, "seller", "buyer", "block_time"
    )
    return grouped_sales.agg(F.max("amount_usd").alias("amount_usd"))


def wash_groups(trades: DataFrame, **aggregations: Column) -> DataFrame:
    """Return repeat pairs for all months, with ``trade_count`` and any extra ``aggregations``.

    The reports use this variant of the rule. Unlike the mart, it only considers identified
    trades, so no wallet is flagged based on a trade with a null token or counterparty.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    groups = prune_singleton_groups(
        get_identified_trades(trades), WASH_GROUP_KEYS
    ).groupBy(*WASH_GROUP_KEYS)
    return filter_repeat_pairs(groups.agg(count("*").alias("trade_count"), *agg_exprs))


def explode_group_wallets(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per distinct wallet, adding an ``address`` column."""
    return groups.withColumn("address", explode(pair_members()))


def query_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each month that has trades."""
    return month_bounds(read_input(spark, data_dir, "trades"))


def query_month_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months covered by the wash mart: those with a trade on their first day."""
    return month_anchor(read_input(spark, data_dir, "trades"))


def query_join_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades in anchored months, joined with their month's start and end dates."""
    trades = read_input(spark, data_dir, "trades")
    return join_month_range(trades, month_anchor(trades))


def query_canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's buyer and seller along with their order-independent canonical pair."""
    parties = read_input(spark, data_dir, "trades").select("buyer", "seller")
    return parties.withColumns(canonical_pair())


def query_count_pair_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count per anchored month, token and wallet pair."""
    return count_pair_trades(query_join_month_range(spark, data_dir))


def query_filter_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair counts that meet the wash-trade threshold."""
    return filter_repeat_pairs(query_count_pair_trades(spark, data_dir))


def query_filter_pair_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's wash pairs, which are the input to the next blacklist update."""
    trades = read_input(spark, data_dir, "trades")
    latest_months = collect_distinct_dates(trades, utc_month())[-1:]
    pairs = wash_trade_pairs(filter_trade_days(trades, days_in_months(latest_months)))
    return filter_pair_months(pairs, latest_months)


def query_explode_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each of the two wallets in every wash pair."""
    return explode_participants(wash_trade_pairs(read_input(spark, data_dir, "trades")))


def query_first_flagged_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet in a wash pair with the first month it was flagged."""
    return first_flagged_date(wash_trade_pairs(read_input(spark, data_dir, "trades")))
