"""End-to-end pipeline from landed responses to the whale and holdings marts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spyhop.operators.trades import collect_trade_days
from spyhop.operators.wash import first_flagged_date, wash_trade_pairs
from spyhop.operators.whales import daily_whales
from spyhop.plans.holdings import store_whale_holdings
from spyhop.plans.ingest import TradeWarehouse
from spyhop.plans.usage import update_usage_ledger
from spyhop.plans.wash import get_blacklist_table, update_blacklist
from spyhop.plans.whales import store_daily_whales, get_whales_table
from spyhop.scale.lineage import materialize
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_inputs
from spyhop.sources.tables import ProgressTracker

logger = logging.getLogger(__name__)


def refresh_all_marts(
    spark: SparkSession, data_dir: str, warehouse: str, run_name: str
) -> DataFrame:
    """Refresh every table in ``warehouse`` from ``data_dir`` and return the whale mart.

    Each stage reads the output of upstream stages, and any error aborts the run. Rerunning with
    the same ``run_name`` resumes at the first incomplete stage; a new name runs all stages.
    """
    history, responses, initial_blacklist, opening_ledger, pages = read_inputs(
        spark,
        data_dir,
        "trades",
        "trade_responses",
        "blacklist",
        "usage_ledger",
        "holding_pages",
    )
    store = TradeWarehouse(spark, warehouse)

    def flag_wash_traders() -> None:
        trades = store.trades()
        update_blacklist(
            trades, warehouse, collect_trade_days(trades), initial_blacklist
        )

    def rank_whales() -> None:
        trades = store.trades()
        blacklist = get_blacklist_table(spark, warehouse).read()
        store_daily_whales(trades, blacklist, warehouse, collect_trade_days(trades))

    stages = {
        "history": lambda: store.backfill(history, check=False),
        "trades": lambda: store.load(responses),
        "usage": lambda: update_usage_ledger(opening_ledger, responses, warehouse),
        "blacklist": flag_wash_traders,
        "whales": rank_whales,
        "seller_holdings": lambda: store_whale_holdings(pages, warehouse, "seller"),
        "buyer_holdings": lambda: store_whale_holdings(pages, warehouse, "buyer"),
    }
    progress = ProgressTracker(spark, f"{warehouse}/_runs/{run_name}")
    completed_stages = progress.finished()
    for name, stage in stages.items():
        if name not in completed_stages:
            logger.info("run %s: starting stage %s", run_name, name)
            stage()
            progress.mark(name)
    return get_whales_table(spark, warehouse).read().drop("day")


def query_refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a new warehouse and return the whale mart."""
    return refresh_all_marts(
        spark, data_dir, new_scratch_path(spark, "warehouse"), "first"
    )


def query_honest_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily whales, excluding blacklisted wallets and wash traders. Writes no tables."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    flagged = materialize(first_flagged_date(wash_trade_pairs(trades)))
    return daily_whales(trades, blacklist.unionByName(flagged))
