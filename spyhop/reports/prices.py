"""Reports on prices: daily candles, outliers, missing USD amounts and floor price comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spyhop.functions.money import cast_to_doubles, to_money
from spyhop.functions.periods import ONE_DAY, shift_timestamp, utc_day, utc_month
from spyhop.operators.blacklist import drop_blacklisted
from spyhop.operators.holdings import get_identified_holdings
from spyhop.operators.trades import filter_priced_single_sales
from spyhop.scale.asof import join_latest
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.ordered import flag_median_rows, median_of_flagged_rows
from spyhop.schemas import CONTRACT, TOKEN_KEYS
from spyhop.sources.inputs import read_input, read_inputs


def collection_daily_candles(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute daily unit-price candles per collection from priced trades with no blacklisted party."""
    is_priced = (
        isnotnull(CONTRACT) & (col("amount_usd") > 0) & (col("number_of_items") > 0)
    )
    priced_trades = trades.filter(is_priced)
    sales = drop_blacklisted(
        priced_trades, blacklist, "buyer", "seller", count_in=priced_trades
    ).select(
        CONTRACT,
        utc_day().alias("day"),
        "block_time",
        "amount_usd",
        "number_of_items",
        (col("amount_usd") / col("number_of_items")).alias("price"),
    )
    sort_key = struct("block_time", "price")
    return (
        flag_median_rows(sales, [CONTRACT, "day"], "price")
        .groupBy(CONTRACT, "day")
        .agg(
            F.min(sort_key)["price"].alias("open_usd"),
            F.max("price").alias("high_usd"),
            F.min("price").alias("low_usd"),
            F.max(sort_key)["price"].alias("close_usd"),
            median_of_flagged_rows("price").alias("median_usd"),
            (F.sum("amount_usd") / F.sum("number_of_items")).alias("average_usd"),
            count("*").alias("trade_count"),
        )
    )


def price_outliers(
    trades: DataFrame, factor: int = 10, min_sales: int = 10
) -> DataFrame:
    """Find single-item sales over ``factor`` times above or below the collection's exact monthly median."""
    group_keys = [CONTRACT, "month"]
    output_columns = "block_time", *TOKEN_KEYS, "buyer", "seller"
    amount = col("amount_usd")
    median = col("median_usd")
    sales = filter_priced_single_sales(trades).select(
        *output_columns, utc_month().alias("month"), to_money().alias("amount_usd")
    )
    sales = sales.filter(amount > 0)
    medians = (
        flag_median_rows(
            sales.select(*group_keys, "amount_usd"), group_keys, "amount_usd"
        )
        .groupBy(*group_keys)
        .agg(
            median_of_flagged_rows("amount_usd").alias("median_usd"),
            count("*").alias("sales"),
        )
        .filter(col("sales") >= min_sales)
    )
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        join_group_aggregates(sales, medians, group_keys, "sales")
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
        .select(
            *output_columns, *cast_to_doubles("amount_usd", "median_usd"), "direction"
        )
    )


def fill_missing_usd(trades: DataFrame, max_age: timedelta = ONE_DAY) -> DataFrame:
    """Estimate each unpriced trade's USD amount from the latest exchange rate in priced trades."""
    currency_col = "currency_symbol"
    original_amount = col("amount_original")
    exchange_rates = (
        trades.filter(
            isnotnull(currency_col) & (original_amount > 0) & (col("amount_usd") > 0)
        )
        .groupBy(currency_col, "block_time")
        .agg((F.sum("amount_usd") / F.sum(original_amount)).alias("rate"))
    )
    unpriced = trades.filter(isnull("amount_usd")).select(
        "block_time", *TOKEN_KEYS, currency_col, original_amount
    )
    return join_latest(
        unpriced, exchange_rates, [currency_col], "block_time", max_age
    ).select(
        *unpriced.columns,
        col("match.block_time").alias("quoted_at"),
        "match.rate",
        (original_amount * col("match.rate")).alias("estimated_usd"),
    )


def trades_against_floor(
    trades: DataFrame, history: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compare single-item prices with the floor price as of each sale, per collection and day."""
    fetched_at = shift_timestamp("data_created_at", ONE_DAY)
    floor_prices = (
        get_identified_holdings(history)
        .groupBy(
            col("contract_address").alias(CONTRACT), fetched_at.alias("block_time")
        )
        .agg(F.max("floor_price").alias("floor"))
        .filter(col("floor") > 0)
    )
    first_day, last_day = history.agg(
        F.min(utc_day(fetched_at)), F.max(utc_day(fetched_at))
    ).first()
    # Drop sales outside the date range covered by floor prices so the as-of join doesn't sort them.
    in_date_range = (
        utc_day().between(first_day, last_day + max_age + ONE_DAY)
        if first_day
        else lit(False)
    )
    sales = (
        filter_priced_single_sales(trades)
        .filter(in_date_range)
        .select(CONTRACT, "block_time", "amount_usd")
    )
    amount = col("amount_usd")
    floor = col("match.floor")
    return (
        join_latest(sales, floor_prices, [CONTRACT], "block_time", max_age)
        .filter(isnotnull("match"))
        .groupBy(CONTRACT, utc_day().alias("day"))
        .agg(
            count("*").alias("trade_count"),
            count_if(amount < floor).alias("below_floor"),
            avg(amount / floor).alias("mean_ratio"),
            F.max(amount / floor).alias("max_ratio"),
        )
    )


def query_collection_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection's daily open, high, low, close, median and average price."""
    return collection_daily_candles(
        *read_inputs(spark, data_dir, "trades", "blacklist")
    )


def query_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales priced over ten times above or below their collection's monthly median."""
    return price_outliers(read_input(spark, data_dir, "trades"))


def query_fill_missing_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report USD estimates for trades with a null USD amount."""
    return fill_missing_usd(read_input(spark, data_dir, "trades"))


def query_trades_against_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sale prices with each collection's last known floor price."""
    return trades_against_floor(
        *read_inputs(spark, data_dir, "trades", "holding_history")
    )
