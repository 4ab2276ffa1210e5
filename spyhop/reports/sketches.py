"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from spyhop.functions.periods import utc_day, utc_month
from spyhop.functions.wallets import all_not_null
from spyhop.operators.trades import collect_trade_days, explode_trade_legs
from spyhop.schemas import CONTRACT, DATE, TEXT, schema
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import PartitionedTable

# 2^13 registers take about 4 kB and give a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_wallet_sketches_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the table of per-market HyperLogLog wallet sketches, partitioned by day."""
    table_schema = schema(market=TEXT, wallets=BinaryType(), day=DATE)
    path = f"{warehouse}/wallet_sketches"
    return PartitionedTable(spark, path, table_schema, ["day"], small_partitions=True)


def store_wallet_sketches(trades: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite the wallet sketches for the days in ``trades`` and return the full table.

    ``trades`` must contain complete days.
    """
    participants = trades.filter(isnotnull("market")).select(
        "market",
        utc_day().alias("day"),
        explode(array("buyer", "seller")).alias("address"),
    )
    # Hash first: the sketch ignores empty strings, but an empty address counts as a wallet.
    address_hash = when(isnotnull("address"), xxhash64("address"))
    sketch = hll_sketch_agg(address_hash, HLL_LG_CONFIG_K).alias("wallets")
    table = get_wallet_sketches_table(trades.sparkSession, warehouse)
    table.replace(
        participants.groupBy("market", "day").agg(sketch),
        day=collect_trade_days(trades),
    )
    return table.read()


def approx_active_wallets(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct wallets per market over trailing windows ending on each trading day."""
    market_window = Window.partitionBy("market").orderBy(unix_date("day"))
    merged_sketches = {
        f"wallets_{days}d": hll_union_agg("wallets").over(
            market_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return sketches.select("market", "day", *estimates)


def approx_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate price quantiles per collection and month, plus all-time rows with a null month."""
    priced_trades = trades.filter(all_not_null(CONTRACT, "amount_usd")).withColumn(
        "month", utc_month()
    )
    quantiles = percentile_approx(
        "amount_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    price_stats = priced_trades.groupingSets(
        [(CONTRACT, "month"), (CONTRACT,)], CONTRACT, "month"
    ).agg(count("*").alias("trade_count"), quantiles.alias("quantiles"))
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return price_stats.select(CONTRACT, "month", "trade_count", *quantile_columns)


def approx_busiest_wallets(trades: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the wallets with approximately ``min_share`` or more of a month's trade legs.

    Every wallet at or above ``min_share`` is included, and none below half of it. The
    frequent-items sketch is sized to keep the error under a fifth of ``min_share``, and the
    cutoff is the midpoint of the two bounds.
    """
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    top_wallets = call_function(
        "approx_top_k", col("address"), lit(top_k), lit(max_tracked)
    )
    legs_by_month = explode_trade_legs(trades).groupBy(utc_month().alias("month"))
    return (
        legs_by_month.agg(top_wallets.alias("busiest"), count("*").alias("month_legs"))
        .select("month", inline("busiest").alias("address", "legs"), "month_legs")
        .filter(col("legs") >= 0.75 * min_share * col("month_legs"))
    )


def query_approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's 1-, 7- and 30-day active wallets from stored daily sketches."""
    trades = read_input(spark, data_dir, "trades")
    return approx_active_wallets(
        store_wallet_sketches(trades, new_scratch_path(spark, "warehouse"))
    )


def query_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each collection's price distribution, by month and overall."""
    return approx_price_quantiles(read_input(spark, data_dir, "trades"))


def query_approx_busiest_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets involved in a large share of each month's trades."""
    return approx_busiest_wallets(read_input(spark, data_dir, "trades"))
