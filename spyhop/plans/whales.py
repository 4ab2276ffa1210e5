"""Daily jobs that build and restate the whale mart and publish the holdings fetch list."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from spyhop.functions.periods import to_utc, resolve_run_days
from spyhop.operators.trades import filter_trade_days, collect_trade_days
from spyhop.operators.whales import (
    RANK_SCORE_COLUMNS,
    is_late_arrival,
    get_whale_listings,
    build_whale_mart,
    get_whales_for_runs,
)
from spyhop.scale.lineage import materialize
from spyhop.schemas import DATE, WHALES, schema
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_inputs
from spyhop.sources.tables import PartitionedTable, publish, require_rows


def get_whales_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the whale mart table, partitioned by day."""
    return PartitionedTable(
        spark,
        f"{warehouse}/whales",
        schema(WHALES, day=DATE),
        partition_by=["day"],
        sort_by=["date", "address"],
        small_partitions=True,
    )


def store_daily_whales(
    trades: DataFrame,
    blacklist: DataFrame,
    warehouse: str,
    run_period: datetime | date | Collection[date],
    **ranking_options,
) -> DataFrame:
    """Recompute the whales for the given days and return the full mart.

    ``run_period`` is either a run timestamp, which selects the previous day, or the target dates.
    ``ranking_options`` are those of :func:`spyhop.operators.whales.daily_whales`. An empty result
    means the trades have not arrived, so the job fails and leaves the mart unchanged.
    """
    days = resolve_run_days(run_period)
    whales = build_whale_mart(
        filter_trade_days(trades, days), blacklist, **ranking_options
    )
    mart = get_whales_table(trades.sparkSession, warehouse)
    mart.replace(require_rows(whales, "whales"), day=days)
    return mart.read().drop("day")


def diff_whale_ranks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the whales that ``entered``, ``left`` or ``moved`` between two mart versions."""

    def select_ranks(whales: DataFrame, alias: str) -> DataFrame:
        return whales.select("day", "address", struct(*RANK_SCORE_COLUMNS).alias(alias))

    change_type = (
        when(isnull("old"), "entered").when(isnull("new"), "left").otherwise("moved")
    ).alias("change")
    rank_columns = [
        col(version)[rank].alias(f"{version}_{rank}")
        for version in ("old", "new")
        for rank in RANK_SCORE_COLUMNS
    ]
    return (
        select_ranks(old, "old")
        .join(select_ranks(new, "new"), ["day", "address"], "full_outer")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("day", "address", change_type, *rank_columns)
    )


def restate_late_days(
    trades: DataFrame,
    blacklist: DataFrame,
    warehouse: str,
    loaded_since: datetime | None = None,
) -> DataFrame:
    """Recompute days with late-arriving trades, then publish and return the rank changes.

    Pass the time of the last restatement as ``loaded_since`` to skip days already restated.
    """
    mart = get_whales_table(trades.sparkSession, warehouse)
    late_trades = trades.filter(is_late_arrival())
    if loaded_since:
        late_trades = late_trades.filter(col("loaded_at") >= to_utc(loaded_since))
    days = collect_trade_days(late_trades)
    restated = materialize(build_whale_mart(filter_trade_days(trades, days), blacklist))
    existing = mart.read().filter(col("day").isin(days))
    changes = publish(
        diff_whale_ranks(existing, restated), f"{warehouse}/whale_restatements"
    )
    mart.replace(restated, day=days)
    return changes


def whale_fetch_list(whales: DataFrame, pages: DataFrame, warehouse: str) -> DataFrame:
    """Publish the wallets to fetch for each run in ``pages``, with their landed page counts."""
    target_wallets = (
        get_whale_listings(whales, pages)
        .groupBy("run_ts", "side", "address")
        .agg(count("*").alias("times_listed"), F.min("rank").alias("best_rank"))
    )
    page_counts = pages.groupBy("run_ts", col("owner_address").alias("address")).agg(
        count_distinct("page_no").alias("pages_landed")
    )
    fetch_list = target_wallets.join(page_counts, ["run_ts", "address"], "left").fillna(
        0, ["pages_landed"]
    )
    return publish(
        fetch_list.select(*target_wallets.columns, "pages_landed"),
        f"{warehouse}/fetch_list",
    )


def query_daily_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the whale mart for all days."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    warehouse = new_scratch_path(spark, "warehouse")
    return store_daily_whales(trades, blacklist, warehouse, collect_trade_days(trades))


def query_late_trade_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from on-time trades and return the rank changes caused by late arrivals."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    warehouse = new_scratch_path(spark, "warehouse")
    initial_whales = build_whale_mart(trades.filter(~is_late_arrival()), blacklist)
    get_whales_table(spark, warehouse).append(initial_whales)
    return restate_late_days(trades, blacklist, warehouse)


def query_whale_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wallets to fetch for each holdings run."""
    trades, blacklist, pages = read_inputs(
        spark, data_dir, "trades", "blacklist", "holding_pages"
    )
    whales = get_whales_for_runs(trades, blacklist, pages)
    return whale_fetch_list(whales, pages, new_scratch_path(spark, "warehouse"))
