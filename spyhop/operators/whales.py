"""Whale ranking: each day's top buyers and sellers by USD volume, excluding blacklisted wallets.

The blacklist is applied after aggregation, so trades with a blacklisted wallet still count toward
the counterparty's totals. Ties are broken by ascending address, self-trades count on both sides,
and wallets with a zero total are still ranked.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from spyhop.functions.money import cast_to_doubles, to_money, total
from spyhop.functions.periods import (
    previous_utc_day,
    utc_midnight,
    shift_timestamp,
    utc_day,
)
from spyhop.operators.blacklist import exclude_blacklisted
from spyhop.operators.trades import is_buy, explode_trade_legs
from spyhop.operators.wash import trade_time
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.scale.ranking import top_k_by_any_score, rank_all
from spyhop.sources.inputs import read_input, read_inputs

WHALES_PER_SIDE = 100
TOTAL_COLUMNS = ("total_bought_amount", "total_sold_amount")
RANK_SCORE_COLUMNS = {
    "sold_rank": "total_sold_amount",
    "bought_rank": "total_bought_amount",
}
SIDE_RANK_COLUMNS = {"seller": "sold_rank", "buyer": "bought_rank"}
# Offset from the start of a day to its ranking run, at 01:45 UTC the next day.
RANKING_DELAY = timedelta(days=1, hours=1, minutes=45)


def wallet_totals(trades: DataFrame, **period_cols: Column) -> DataFrame:
    """Compute exact bought and sold totals per period and wallet in one scan and one shuffle.

    Pass the period as a keyword argument, e.g. ``wallet_totals(trades, day=utc_day())``.
    """
    legs = explode_trade_legs(trades.withColumns({**period_cols, "usd": to_money()}))
    return legs.groupBy(*period_cols, "address").agg(
        total("usd", where=is_buy()).alias("total_bought_amount"),
        total("usd", where=~is_buy()).alias("total_sold_amount"),
    )


def _sum_side(
    trades: DataFrame, address_col: str, output_col: str, day_grain: bool
) -> DataFrame:
    group_keys = trade_time(day_grain).alias("date"), col(address_col).alias("address")
    return trades.groupBy(*group_keys).agg(
        F.sum(to_money()).cast("double").alias(output_col)
    )


def sum_bought(trades: DataFrame, day_grain: bool = True) -> DataFrame:
    """Sum the USD amount bought per day and buyer.

    Null buyers are grouped together. The total is null if no trade in the group has a price.
    """
    return _sum_side(trades, "buyer", "total_bought_amount", day_grain)


def sum_sold(trades: DataFrame, day_grain: bool = True) -> DataFrame:
    """Sum the USD amount sold per day and seller.

    Null sellers are grouped together. The total is null if no trade in the group has a price.
    """
    return _sum_side(trades, "seller", "total_sold_amount", day_grain)


def join_buy_sell_totals(bought_totals: DataFrame, sold_totals: DataFrame) -> DataFrame:
    """Full outer join the bought and sold totals on date and address. A missing side is null."""
    return bought_totals.join(sold_totals, ["date", "address"], "full_outer")


def coalesce_totals(totals: DataFrame) -> DataFrame:
    """Fill null bought and sold totals with 0."""
    return totals.fillna(0, list(TOTAL_COLUMNS))


def _select_ranking_columns(ranked_totals: DataFrame, period_col: str) -> DataFrame:
    return ranked_totals.select(
        period_col, "address", *cast_to_doubles(*TOTAL_COLUMNS), *RANK_SCORE_COLUMNS
    )


def rank_wallets(totals: DataFrame, period_col: str = "date") -> DataFrame:
    """Rank every wallet within each period by amount sold and by amount bought."""
    return _select_ranking_columns(
        rank_all(totals, [period_col], "address", RANK_SCORE_COLUMNS), period_col
    )


def top_k_either_rank(
    totals: DataFrame, period_col: str = "date", k: int = WHALES_PER_SIDE
) -> DataFrame:
    """Return one row per period and wallet in the top ``k`` on either side, with both exact ranks."""
    return _select_ranking_columns(
        top_k_by_any_score(totals, [period_col], "address", RANK_SCORE_COLUMNS, k),
        period_col,
    )


def compute_non_blacklisted_totals(
    trades: DataFrame, blacklist: DataFrame, day_grain: bool = True
) -> DataFrame:
    """Compute the totals that the mart ranks, per ``date`` and non-blacklisted wallet.

    ``date`` is the start of the UTC day if ``day_grain`` is true, otherwise the exact block time.
    """
    return exclude_blacklisted(
        wallet_totals(trades, date=trade_time(day_grain)), blacklist
    )


def daily_whales(
    trades: DataFrame,
    blacklist: DataFrame,
    k: int = WHALES_PER_SIDE,
    day_grain: bool = True,
) -> DataFrame:
    """Compute the whale mart rows for every day in ``trades``."""
    return top_k_either_rank(
        compute_non_blacklisted_totals(trades, blacklist, day_grain), k=k
    )


def build_whale_mart(
    trades: DataFrame, blacklist: DataFrame, **ranking_kwargs
) -> DataFrame:
    """Return :func:`daily_whales` with a ``day`` column added to match the stored mart schema."""
    return daily_whales(trades, blacklist, **ranking_kwargs).withColumn(
        "day", utc_day("date")
    )


def is_late_arrival() -> Column:
    """Return whether a trade was loaded after the ranking run for its day."""
    return col("loaded_at") > shift_timestamp(utc_midnight(utc_day()), RANKING_DELAY)


def sort_whales_by_date(whales: DataFrame) -> DataFrame:
    """Sort the whale mart by date, then address."""
    return whales.orderBy("date", "address")


def get_whale_listings(
    whales: DataFrame, runs: DataFrame, k: int = WHALES_PER_SIDE
) -> DataFrame:
    """Return the wallets queried by each holdings run, with their ``side`` and ``rank``.

    A run includes whales from the previous day onward, with one row per day and side they rank on.
    ``whales`` must have the mart's ``day`` column and ``runs`` must have a ``run_ts`` column.
    """
    whales, metrics = materialize_with_metrics(
        materialize,
        whales.select("day", "address", *RANK_SCORE_COLUMNS),
        last=F.max("day"),
    )
    first_day = previous_utc_day("run_ts")
    last_day = lit(metrics["last"]).cast("date")
    run_days = (
        runs.select("run_ts")
        .distinct()
        .filter(first_day <= last_day)
        .withColumn("day", explode(sequence(first_day, last_day)))
    )
    rank_cols = [
        col(rank_col).alias(side) for side, rank_col in SIDE_RANK_COLUMNS.items()
    ]
    side_ranks = whales.unpivot(["day", "address"], rank_cols, "side", "rank").filter(
        col("rank") <= k
    )
    return side_ranks.join(run_days, "day").select("run_ts", "side", "address", "rank")


def get_top_wallets(whales: DataFrame, runs: DataFrame, side: str) -> DataFrame:
    """Return ``run_ts`` and ``address`` for each run's top ``seller`` or ``buyer`` wallets."""
    if side not in SIDE_RANK_COLUMNS:
        raise ValueError(f"side must be one of {list(SIDE_RANK_COLUMNS)}, not {side!r}")
    return (
        get_whale_listings(whales, runs)
        .filter(col("side") == side)
        .select("run_ts", "address")
    )


def get_whales_for_runs(
    trades: DataFrame, blacklist: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build the whale mart rows needed by ``runs``, starting the day before the earliest run."""
    first_day = lit(runs.agg(F.min(previous_utc_day("run_ts"))).first()[0]).cast("date")
    return build_whale_mart(
        trades.filter(col("block_time") >= utc_midnight(first_day)), blacklist
    )


def query_sum_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD amount bought per day and buyer."""
    return sum_bought(read_input(spark, data_dir, "trades"))


def query_sum_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD amount sold per day and seller."""
    return sum_sold(read_input(spark, data_dir, "trades"))


def query_join_buy_sell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's daily bought and sold totals, with null for a side with no trades."""
    trades = read_input(spark, data_dir, "trades")
    return join_buy_sell_totals(sum_bought(trades), sum_sold(trades))


def query_coalesce_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's daily bought and sold totals, with 0 for a side with no trades."""
    return coalesce_totals(query_join_buy_sell_totals(spark, data_dir))


def query_exclude_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals of non-blacklisted wallets."""
    totals = compute_non_blacklisted_totals(
        *read_inputs(spark, data_dir, "trades", "blacklist")
    )
    return totals.select("date", "address", *cast_to_doubles(*TOTAL_COLUMNS))


def query_rank_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sold and bought ranks of every non-blacklisted wallet."""
    return rank_wallets(
        compute_non_blacklisted_totals(
            *read_inputs(spark, data_dir, "trades", "blacklist")
        )
    )


def query_top_k_either_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily whales without writing the mart."""
    return daily_whales(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_sort_whales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily whales sorted by date."""
    return sort_whales_by_date(query_top_k_either_rank(spark, data_dir))


def _query_top_wallets(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    trades, blacklist, pages = read_inputs(
        spark, data_dir, "trades", "blacklist", "holding_pages"
    )
    return get_top_wallets(get_whales_for_runs(trades, blacklist, pages), pages, side)


def query_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sellers queried by each holdings run."""
    return _query_top_wallets(spark, data_dir, "seller")


def query_top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top buyers queried by each holdings run."""
    return _query_top_wallets(spark, data_dir, "buyer")
