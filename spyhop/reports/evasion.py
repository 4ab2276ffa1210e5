"""Reports on suspicious two-wallet trading that the monthly same-token wash rule can miss."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    when,
)

from spyhop.functions.money import total
from spyhop.functions.periods import shift_timestamp, utc_month
from spyhop.functions.wallets import PAIR_COLUMNS
from spyhop.operators.wash import MIN_TRADES, distinct_sales, get_identified_trades
from spyhop.scale.asof import join_next
from spyhop.scale.joins import prune_singleton_groups
from spyhop.scale.lineage import materialize
from spyhop.scale.ordered import order_within_groups, last_preceding_value, running_sum
from spyhop.schemas import TOKEN_KEYS
from spyhop.sources.inputs import read_input

TOKEN_PAIR_KEYS = (*TOKEN_KEYS, *PAIR_COLUMNS)


def rolling_wash_pairs(
    trades: DataFrame, window_duration: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find wallet pairs that traded a token at least twice within ``window_duration``, inclusive.

    Each trade emits a +1 event at its timestamp and a -1 event ``window_duration`` later. A running
    sum over these events gives the peak trade count without a self-join.
    """
    trade_times = get_identified_trades(trades).select(*TOKEN_PAIR_KEYS, "block_time")
    is_entry = col("step") == 1
    event_time = when(is_entry, col("block_time")).otherwise(
        shift_timestamp("block_time", window_duration)
    )
    events = (
        prune_singleton_groups(trade_times, TOKEN_PAIR_KEYS)
        .withColumn("step", explode(lit([1, -1])))
        .withColumn("at", event_time)
    )
    running_counts = order_within_groups(
        events, TOKEN_PAIR_KEYS, ["at", desc("step")]
    ).add(
        in_span=running_sum(col("step")),
        month_before=last_preceding_value(when(is_entry, utc_month())),
    )
    return (
        running_counts.rows()
        .filter(is_entry)
        .groupBy(*TOKEN_PAIR_KEYS)
        .agg(
            F.max("in_span").alias("peak_trades"),
            F.min(when(col("in_span") >= MIN_TRADES, col("at"))).alias("first_hit"),
            (count_if(col("month_before") == utc_month()) == 0).alias(
                "missed_by_month"
            ),
        )
        .filter(col("peak_trades") >= MIN_TRADES)
    )


def round_trip_trades(
    trades: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Match each sale to the next sale of the token back to its seller within ``max_gap``."""
    two_party_trades = get_identified_trades(trades).filter(
        col("buyer") != col("seller")
    )
    projected = two_party_trades.select(
        *TOKEN_PAIR_KEYS, "seller", "buyer", "block_time", "amount_usd"
    )
    sales = materialize(
        distinct_sales(prune_singleton_groups(projected, TOKEN_PAIR_KEYS))
    )
    reversed_sales = sales.withColumns({"seller": col("buyer"), "buyer": col("seller")})
    join_keys = [*TOKEN_KEYS, "seller", "buyer"]
    return (
        join_next(sales, reversed_sales, join_keys, "block_time", max_gap)
        .filter(isnotnull("match"))
        .select(
            *join_keys,
            col("block_time").alias("sold_at"),
            col("amount_usd").alias("sold_usd"),
            col("match.block_time").alias("returned_at"),
            col("match.amount_usd").alias("returned_usd"),
        )
    )


def cross_token_swaps(trades: DataFrame) -> DataFrame:
    """Find wallet pairs that traded in both directions in a month, across two or more tokens."""
    sold_by_first = col("seller") == col("participant1")
    flow_columns = "sales_by_1", "sales_by_2", "usd_by_1", "usd_by_2"
    has_repeat_trades = col("sales_by_1") + col("sales_by_2") >= MIN_TRADES
    return (
        get_identified_trades(trades)
        .filter(col("buyer") != col("seller"))
        .groupBy("month", *TOKEN_PAIR_KEYS)
        .agg(
            count_if(sold_by_first).alias("sales_by_1"),
            count_if(~sold_by_first).alias("sales_by_2"),
            total("amount_usd", where=sold_by_first).alias("usd_by_1"),
            total("amount_usd", where=~sold_by_first).alias("usd_by_2"),
        )
        .groupBy("month", *PAIR_COLUMNS)
        .agg(
            count("*").alias("tokens"),
            *[F.sum(name).alias(name) for name in flow_columns],
            bool_or(has_repeat_trades).alias("repeats_a_token"),
        )
        .filter((col("tokens") > 1) & (least("sales_by_1", "sales_by_2") > 0))
    )


def query_rolling_wash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallet pairs with repeat trades in any 30-day window, even across month boundaries."""
    return rolling_wash_pairs(read_input(spark, data_dir, "trades"))


def query_round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales whose token was sold back to the seller within a week."""
    return round_trip_trades(read_input(spark, data_dir, "trades"))


def query_cross_token_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallet pairs that trade different tokens in both directions."""
    return cross_token_swaps(read_input(spark, data_dir, "trades"))
