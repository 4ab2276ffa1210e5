"""Standalone table write patterns for loads that do not need a full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_variant_get

from spyhop.functions.periods import utc_day, utc_month
from spyhop.operators.holdings import with_variant_columns
from spyhop.operators.usage import apply_charges, meter_usage, response_charges
from spyhop.operators.wash import first_flagged_date, wash_trade_pairs
from spyhop.operators.whales import build_whale_mart
from spyhop.plans.wash import get_blacklist_table
from spyhop.plans.whales import get_whales_table
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.tables import PartitionedTable, publish, require_rows


def append_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` without deduplicating, and return the full table."""
    table = PartitionedTable(df.sparkSession, path, df.schema, partition_by)
    table.append(df)
    return table.read()


def append_json_columns(holdings: DataFrame, path: str) -> DataFrame:
    """Append holdings to the table at ``path`` with their JSON columns parsed as VARIANT."""
    snapshots = holdings.withColumn("snapshot_day", utc_day("data_created_at"))
    return append_table(with_variant_columns(snapshots), path, "snapshot_day")


def query_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trades to a table partitioned by month and read them back."""
    trades = read_input(spark, data_dir, "trades").withColumn("month", utc_month())
    return append_table(trades, new_scratch_path(spark, "trades"), "month")


def query_append_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the holdings history and extract one field from each VARIANT column."""
    history = read_input(spark, data_dir, "holding_history")
    return append_json_columns(history, new_scratch_path(spark, "holdings")).select(
        "snapshot_day",
        "owner_address",
        try_variant_get("contract_variant", "$.address", "string").alias(
            "contract_address"
        ),
        try_variant_get("opensea_floor_price_variant", "$.floorPrice", "double").alias(
            "floor"
        ),
        try_variant_get("display_nft_variant", "$.tokenId", "string").alias(
            "display_token_id"
        ),
        try_variant_get("image_variant", "$.size", "long").alias("image_size"),
    )


def query_append_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whales to the mart, failing on an empty result, and read them back."""
    whales = build_whale_mart(*read_inputs(spark, data_dir, "trades", "blacklist"))
    mart = get_whales_table(spark, new_scratch_path(spark, "warehouse"))
    mart.append(require_rows(whales, "whales"))
    return mart.read().drop("day")


def query_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert flagged wallets that are not already blacklisted and read the blacklist back."""
    trades, initial_blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    blacklist = get_blacklist_table(spark, new_scratch_path(spark, "warehouse"))
    blacklist.append(initial_blacklist)
    blacklist.insert_if_absent(
        first_flagged_date(wash_trade_pairs(trades)), "participant"
    )
    return blacklist.read()


def query_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each existing credential's charges to its usage and return the published ledger."""
    ledger, responses = read_inputs(spark, data_dir, "usage_ledger", "trade_responses")
    updated_ledger = apply_charges(ledger, meter_usage(response_charges(responses)))
    return publish(
        updated_ledger.drop("charge"), new_scratch_path(spark, "usage_ledger")
    )
