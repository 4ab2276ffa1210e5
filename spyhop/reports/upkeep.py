"""Operational reports: duplicate responses, late-arriving data and stale blacklist entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    isnull,
    sha2,
    struct,
    when,
)

from spyhop.functions.money import safe_divide, total
from spyhop.functions.periods import utc_day, utc_month
from spyhop.operators.trades import explode_trade_legs
from spyhop.operators.wash import explode_group_wallets, wash_groups
from spyhop.operators.whales import is_late_arrival
from spyhop.sources.feed import decode_responses, deduplicate_responses
from spyhop.sources.inputs import read_input, read_inputs


def repeated_response_bodies(responses: DataFrame) -> DataFrame:
    """Find response bodies that contain trades and were returned for more than one request.

    Ingestion cannot distinguish them from new trades, so each duplicate is billed, stored
    again, and turns all of its trades into wash pairs.
    """
    decoded = decode_responses(responses).withColumn("digest", sha2("body", 256))
    duplicate_count = count("*") - 1
    return (
        deduplicate_responses(
            decoded.select(
                "response_id", "fetched_at", "digest", "rows_after", "charge"
            )
        )
        .groupBy("digest", "rows_after", "charge")
        .agg(
            F.min(struct("fetched_at", "response_id")).alias("first"),
            duplicate_count.alias("repeats"),
            (duplicate_count * col("rows_after")).alias("repeated_trades"),
            (duplicate_count * col("charge")).alias("wasted_credits"),
        )
        .filter(col("repeated_trades") > 0)
        .select("first.*", "repeats", "repeated_trades", "wasted_credits")
    )


def load_lateness(trades: DataFrame) -> DataFrame:
    """Aggregate the trade count and USD volume loaded too late to be ranked, by month and market.

    ``most_days_to_load`` is the lookback that a restatement needs to cover.
    """
    is_late = is_late_arrival()
    late_usd = total("amount_usd", where=is_late)
    return trades.groupBy(utc_month().alias("month"), "market").agg(
        count("*").alias("trade_count"),
        count_if(is_late).alias("late_trades"),
        late_usd.alias("late_usd"),
        safe_divide(late_usd, F.sum("amount_usd")).alias("late_usd_share"),
        F.max(date_diff(utc_day("loaded_at"), utc_day())).alias("most_days_to_load"),
    )


def blacklist_review(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Summarize the trading evidence for each blacklist entry, since no job ever removes entries.

    ``finding`` is ``never_traded``, ``never_flagged``, ``stopped`` (not flagged in any month
    after the one it was blacklisted for), or otherwise ``continuing``.
    """
    last_trades = (
        explode_trade_legs(trades)
        .groupBy("address")
        .agg(F.max("block_time").alias("last_trade"))
    )
    wash_stats = (
        explode_group_wallets(wash_groups(trades))
        .groupBy("address")
        .agg(
            F.sum("trade_count").alias("wash_trades"),
            F.max("month").alias("last_flagged"),
        )
    )
    finding = (
        when(isnull("last_trade"), "never_traded")
        .when(isnull("last_flagged"), "never_flagged")
        .when(col("last_flagged") <= col("written_date"), "stopped")
        .otherwise("continuing")
    )
    return (
        blacklist.withColumnRenamed("participant", "address")
        .join(last_trades, "address", "left")
        .join(wash_stats, "address", "left")
        .fillna(0)
        .withColumn("finding", finding)
    )


def query_repeated_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed responses duplicated under a different ID and the credits they cost."""
    return repeated_response_bodies(read_input(spark, data_dir, "trade_responses"))


def query_load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each market's trading is loaded too late for the whale ranking."""
    return load_lateness(read_input(spark, data_dir, "trades"))


def query_blacklist_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which blacklist entries are still supported by the trade data."""
    return blacklist_review(*read_inputs(spark, data_dir, "trades", "blacklist"))
