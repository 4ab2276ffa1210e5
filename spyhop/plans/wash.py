"""Monthly jobs that store wash-trade pairs and blacklist the wallets involved."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spyhop.functions.periods import days_in_months, resolve_run_months
from spyhop.operators.trades import filter_trade_days, collect_trade_days
from spyhop.operators.wash import (
    filter_pair_months,
    first_flagged_date,
    wash_trade_pairs,
)
from spyhop.schemas import BLACKLIST, WASH_PAIRS
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.tables import PartitionedTable


def get_wash_pairs_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the wash-trade pairs table, partitioned by month."""
    return PartitionedTable(
        spark, f"{warehouse}/wash_pairs", WASH_PAIRS, ["start_date"]
    )


def get_blacklist_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the append-only blacklist table."""
    return PartitionedTable(spark, f"{warehouse}/blacklist", BLACKLIST)


def store_wash_pairs(
    trades: DataFrame,
    warehouse: str,
    run_period: datetime | date | Collection[date],
    **rule,
) -> DataFrame:
    """Recompute the wash-trade pairs for the given months and return the full mart.

    ``run_period`` is either a run timestamp, which selects its own month, or any date in each
    target month. ``rule`` is passed to :func:`spyhop.operators.wash.wash_trade_pairs`.
    """
    months = resolve_run_months(run_period)
    pairs = wash_trade_pairs(filter_trade_days(trades, days_in_months(months)), **rule)
    mart = get_wash_pairs_table(trades.sparkSession, warehouse)
    mart.replace(pairs, start_date=months)
    return mart.read()


def update_blacklist(
    trades: DataFrame,
    warehouse: str,
    run_period: datetime | date | Collection[date],
    initial_blacklist: DataFrame | None = None,
    **rule,
) -> DataFrame:
    """Store the given months' wash-trade pairs, blacklist their wallets and return the full list.

    ``initial_blacklist`` holds external entries, which are inserted first. A wallet's first entry
    is never updated or deleted. Both writes are idempotent, so the job is safe to retry.
    """
    stored_pairs = store_wash_pairs(trades, warehouse, run_period, **rule)
    blacklist = get_blacklist_table(trades.sparkSession, warehouse)
    if initial_blacklist is not None:
        blacklist.insert_if_absent(initial_blacklist, "participant")
    flagged = first_flagged_date(
        filter_pair_months(stored_pairs, resolve_run_months(run_period))
    )
    blacklist.insert_if_absent(flagged, "participant")
    return blacklist.read()


def query_wash_trade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the wash-trade pairs for all months."""
    trades = read_input(spark, data_dir, "trades")
    return store_wash_pairs(
        trades, new_scratch_path(spark, "warehouse"), collect_trade_days(trades)
    )


def query_update_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the wash traders from all months to the blacklist and return it."""
    trades, initial_blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    return update_blacklist(
        trades,
        new_scratch_path(spark, "warehouse"),
        collect_trade_days(trades),
        initial_blacklist,
    )
