"""Whale reports: rankings over time, activity by collection, and volume concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from spyhop.functions.money import cast_to_doubles, to_money, safe_divide, total
from spyhop.functions.periods import utc_day, utc_month
from spyhop.operators.blacklist import (
    drop_blacklisted,
    flag_blacklisted,
    with_listing_date,
)
from spyhop.operators.trades import get_trade_date_range, is_buy, explode_trade_legs
from spyhop.operators.whales import (
    RANK_SCORE_COLUMNS,
    TOTAL_COLUMNS,
    WHALES_PER_SIDE,
    wallet_totals,
    build_whale_mart,
)
from spyhop.scale.joins import broadcast_if_small
from spyhop.scale.lineage import materialize, materialize_as_table
from spyhop.scale.ordered import group_sum, order_within_groups, row_number, running_sum
from spyhop.scale.ranking import (
    descending_sort_keys,
    top_k_by_any_score,
    rank_all,
    top_k,
)
from spyhop.schemas import CONTRACT
from spyhop.sources.inputs import read_inputs


def wallet_daily_ranks(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each wallet's daily totals and buy/sell ranks. Blacklisted wallets get null ranks."""
    totals = flag_blacklisted(wallet_totals(trades, day=utc_day()), blacklist)
    ranked = rank_all(totals, ["day", "listed"], "address", RANK_SCORE_COLUMNS)
    rank_cols = [
        when(~col("listed"), col(rank)).alias(rank) for rank in RANK_SCORE_COLUMNS
    ]
    return ranked.select(
        "day", "address", *cast_to_doubles(*TOTAL_COLUMNS), "listed", *rank_cols
    )


def whales_point_in_time(
    trades: DataFrame, blacklist: DataFrame, k: int = WHALES_PER_SIDE
) -> DataFrame:
    """Return daily whales using the blacklist as of each day, with any later blacklisting date."""
    totals = with_listing_date(
        wallet_totals(trades, day=utc_day()), blacklist, name="listed_later"
    )
    not_yet_listed = totals.filter(
        isnull("listed_later") | (col("listed_later") > col("day"))
    )
    whales = top_k_by_any_score(
        not_yet_listed, ["day"], "address", RANK_SCORE_COLUMNS, k
    )
    return whales.select(
        "day",
        "address",
        *cast_to_doubles(*TOTAL_COLUMNS),
        *RANK_SCORE_COLUMNS,
        "listed_later",
    )


def whale_streaks(whales: DataFrame) -> DataFrame:
    """Return each wallet's streaks of consecutive days in the whale mart and the gap before each."""
    wallet_window = Window.partitionBy("address").orderBy("day")
    whale_days = whales.select(
        "address",
        "day",
        least(*RANK_SCORE_COLUMNS).alias("rank"),
        lag("day").over(wallet_window).alias("previous_day"),
        date_sub("day", F.row_number().over(wallet_window)).alias("streak"),
    )
    gap_days = date_diff("day", "previous_day") - 1
    streaks = whale_days.groupBy("address", "streak").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("days"),
        F.min("rank").alias("best_rank"),
        min_by(gap_days, "day").cast("long").alias("days_away"),
    )
    return streaks.drop("streak")


def whale_collection_flows(trades: DataFrame, whales: DataFrame) -> DataFrame:
    """Aggregate whale buys and sells per day and collection, with the collection's total volume."""
    keys = ["day", CONTRACT]
    dated_trades = trades.filter(isnotnull(CONTRACT)).withColumns(
        {"day": utc_day(), "usd": to_money()}
    )
    volume = dated_trades.groupBy(*keys).agg(total("usd").alias("volume_usd"))
    whale_keys = broadcast_if_small(whales.select("day", "address"))
    flows = (
        explode_trade_legs(dated_trades)
        .join(whale_keys, ["day", "address"], "left_semi")
        .groupBy(*keys, "side", "address")
        .agg(total("usd").alias("usd"))
        .groupBy(*keys)
        .agg(
            count_if(is_buy()).alias("whale_buyers"),
            count_if(~is_buy()).alias("whale_sellers"),
            total("usd", where=is_buy()).alias("bought_usd"),
            total("usd", where=~is_buy()).alias("sold_usd"),
        )
        .withColumn("net_usd", col("bought_usd") - col("sold_usd"))
    )
    usd_cols = cast_to_doubles("bought_usd", "sold_usd", "net_usd", "volume_usd")
    return flows.join(volume, keys).select(
        *keys, "whale_buyers", "whale_sellers", *usd_cols
    )


def collection_top_traders(
    trades: DataFrame, blacklist: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` non-blacklisted traders per month, collection and side, with volume share."""
    keys = ["month", CONTRACT]
    dated_trades = trades.filter(isnotnull(CONTRACT))
    dated_trades = dated_trades.withColumns({"month": utc_month(), "usd": to_money()})
    volume = dated_trades.groupBy(*keys).agg(total("usd").alias("volume_usd"))
    traders = (
        explode_trade_legs(dated_trades)
        .groupBy(*keys, "side", "address")
        .agg(count("*").alias("trade_count"), total("usd").alias("total_usd"))
    )
    eligible = drop_blacklisted(traders, blacklist, "address")
    top_traders = top_k(
        eligible,
        [*keys, "side"],
        [*descending_sort_keys(traders, "total_usd"), "address"],
        k,
    )
    return top_traders.join(volume, keys).select(
        *keys,
        "side",
        "place",
        "address",
        "trade_count",
        *cast_to_doubles("total_usd"),
        safe_divide("total_usd", "volume_usd").alias("volume_share"),
    )


def rolling_week_whales(
    trades: DataFrame,
    blacklist: DataFrame,
    window_days: int = 7,
    k: int = WHALES_PER_SIDE,
) -> DataFrame:
    """Return daily whales ranked by totals over the trailing ``window_days``, including that day.

    Each day's totals are added to the wallet's running sums on that day and subtracted
    ``window_days`` later. The sums are forward-filled until the wallet's next change.
    """
    _, last_day = get_trade_date_range(trades)
    is_addition = col("step") == 1
    wallet_window = Window.partitionBy("address").orderBy("day")
    running_window = wallet_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bought, sold = (
        F.sum(when(is_addition, col(name)).otherwise(-col(name)))
        for name in TOTAL_COLUMNS
    )
    rolling_totals = (
        drop_blacklisted(wallet_totals(trades, day=utc_day()), blacklist, "address")
        # A wallet has at most one row per day. Partition by wallet first so that the exploded
        # rows need no shuffle.
        .repartition("address")
        .withColumn("step", explode(lit([1, -1])))
        .withColumn(
            "day", when(is_addition, col("day")).otherwise(date_add("day", window_days))
        )
        .select(
            "day",
            "address",
            bought.over(running_window).alias("bought_usd"),
            sold.over(running_window).alias("sold_usd"),
            F.sum("step").over(running_window).alias("active_days"),
            least(date_sub(lead("day").over(wallet_window), 1), last_day).alias(
                "until"
            ),
        )
        .filter((col("active_days") > 0) & (col("day") <= col("until")))
        .withColumn("day", explode(sequence("day", "until")))
        .drop("until")
    )
    scores = {"bought_rank": "bought_usd", "sold_rank": "sold_usd"}
    # Adjacent rows mostly differ only in the day, so they compress well in columnar storage.
    whales = top_k_by_any_score(
        rolling_totals, ["day"], "address", scores, k, keep=materialize_as_table
    )
    return whales.select(
        "day", "address", *cast_to_doubles(*scores.values()), "active_days", *scores
    )


def daily_volume_concentration(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Measure volume concentration among non-blacklisted wallets per day and side.

    The Gini coefficient uses the rank-based formula rather than pairwise differences.
    """
    legs = explode_trade_legs(trades.withColumns({"day": utc_day(), "usd": to_money()}))
    totals = legs.groupBy("day", "side", "address").agg(total("usd").alias("usd"))
    totals = materialize(drop_blacklisted(totals, blacklist, "address").drop("address"))
    usd, rank, wallet_count, volume = map(col, ("usd", "nth", "wallets", "volume"))
    ranked = order_within_groups(
        totals, ["day", "side"], descending_sort_keys(totals, "usd")
    ).add(
        nth=row_number(),
        so_far=running_sum(usd),
        wallets=group_sum(lit(1)),
        volume=group_sum(usd),
    )
    reaches_half_volume = (volume > 0) & (col("so_far") >= volume - col("so_far"))
    gini_numerator = F.sum((wallet_count + 1 - 2 * rank) * usd)
    return (
        ranked.rows()
        .groupBy("day", "side")
        .agg(
            count("*").alias("wallets"),
            F.sum(usd).cast("double").alias("volume_usd"),
            safe_divide(total(usd, where=rank <= WHALES_PER_SIDE), F.sum(usd)).alias(
                "top100_share"
            ),
            F.min(when(reaches_half_volume, rank)).alias("half_wallets"),
            (safe_divide(gini_numerator, F.sum(usd)) / count("*")).alias("gini"),
        )
    )


def query_wallet_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wallet's daily totals with exact buy and sell ranks."""
    return wallet_daily_ranks(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_whales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time daily whale lists, showing which wallets were blacklisted later."""
    return whales_point_in_time(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_whale_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's streaks as a whale and the gaps between them."""
    return whale_streaks(
        build_whale_mart(*read_inputs(spark, data_dir, "trades", "blacklist"))
    )


def query_whale_collection_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily whale buy and sell volume per collection."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    return whale_collection_flows(trades, build_whale_mart(trades, blacklist))


def query_collection_top_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers and sellers per collection and month."""
    return collection_top_traders(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_rolling_week_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily whales ranked by rolling seven-day totals."""
    return rolling_week_whales(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_daily_volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily concentration metrics for buy and sell volume."""
    return daily_volume_concentration(
        *read_inputs(spark, data_dir, "trades", "blacklist")
    )
