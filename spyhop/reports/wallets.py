"""Wallet reports: profiles, cohort retention, realized gains and blacklist exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from spyhop.functions.money import cast_to_doubles, to_money, safe_divide, total
from spyhop.functions.periods import utc_day, utc_week
from spyhop.graph.edges import build_trade_edges
from spyhop.operators.blacklist import (
    drop_blacklisted,
    flag_blacklisted,
    with_listing_date,
)
from spyhop.operators.trades import (
    get_trade_date_range,
    is_buy,
    explode_trade_legs,
    build_wallet_encoder,
)
from spyhop.operators.wash import is_identified
from spyhop.scale.numbering import HashIdEncoder
from spyhop.scale.ordered import (
    group_max,
    group_sum,
    order_within_groups,
    preceding_max,
    running_sum,
)
from spyhop.schemas import CONTRACT, TOKEN_KEYS
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.tables import publish


def wallet_profiles(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per wallet. All distinct counts are exact.

    Each count is computed separately over numeric IDs, so only narrow rows are shuffled.
    """
    wallet_encoder = build_wallet_encoder(trades)
    contract_encoder = HashIdEncoder(trades.select(CONTRACT))
    trades = contract_encoder.encode(
        wallet_encoder.encode(trades, "buyer", "seller"), CONTRACT
    )
    legs = explode_trade_legs(trades)
    distinct_values = {
        "collections": legs.select("address", CONTRACT).dropna().distinct(),
        "partners": build_trade_edges(trades),
    }
    metrics = legs.groupBy("address", "market").agg(
        F.min("block_time").alias("first_seen"),
        F.max("block_time").alias("last_seen"),
        count_if(is_buy()).alias("buys"),
        count_if(~is_buy()).alias("sells"),
    )
    daily_volume = legs.groupBy("address", utc_day().alias("day")).agg(
        total("amount_usd", where=is_buy()).alias("bought_usd"),
        total("amount_usd", where=~is_buy()).alias("sold_usd"),
    )
    usd_sums = [F.sum(name).alias(name) for name in ("bought_usd", "sold_usd")]
    activity = daily_volume.groupBy("address").agg(
        count("day").alias("active_days"), *usd_sums
    )
    metrics = metrics.unionByName(activity, allowMissingColumns=True)
    for name, values in distinct_values.items():
        counts = values.groupBy("address").agg(count("*").alias(name))
        metrics = metrics.unionByName(counts, allowMissingColumns=True)
    sum_columns = (
        "active_days",
        "buys",
        "sells",
        "bought_usd",
        "sold_usd",
        "collections",
        "partners",
    )
    market_sort_key = struct((-col("buys") - col("sells")).alias("legs"), "market")
    profiles = metrics.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[total(name).alias(name) for name in sum_columns],
        F.min(when(isnotnull("market"), market_sort_key))["market"].alias(
            "main_market"
        ),
    )
    return with_listing_date(
        wallet_encoder.decode(profiles, "address"), blacklist, name="listed_on"
    )


def store_wallet_profiles(
    trades: DataFrame, blacklist: DataFrame, warehouse: str
) -> DataFrame:
    """Publish the wallet profiles as a warehouse lookup table and return it."""
    return publish(wallet_profiles(trades, blacklist), f"{warehouse}/wallet_profiles")


def wallet_cohort_retention(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute weekly retention of non-blacklisted wallets, cohorted by week of first trade."""
    _, last_day = get_trade_date_range(trades)
    wallet_weeks = (
        explode_trade_legs(trades)
        .select("address", utc_week().alias("week"))
        .distinct()
    )
    active_counts = (
        drop_blacklisted(wallet_weeks, blacklist, "address")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("address")))
        .groupBy("cohort_week", "week")
        .count()
    )
    counts_by_week = map_from_entries(collect_list(struct("week", "count")))
    cohorts = active_counts.groupBy("cohort_week").agg(counts_by_week.alias("active"))
    max_week_offset = floor(date_diff(last_day, "cohort_week") / 7).cast("int")
    week = date_add("cohort_week", 7 * col("weeks_since"))
    return (
        cohorts.withColumn("weeks_since", explode(sequence(lit(0), max_week_offset)))
        .select(
            "cohort_week",
            "weeks_since",
            try_element_at("active", "cohort_week").alias("cohort_wallets"),
            coalesce(try_element_at("active", week), lit(0)).alias("active_wallets"),
        )
        .withColumn("retention", safe_divide("active_wallets", "cohort_wallets"))
    )


def wallet_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute each wallet's realized gains on resold units, using FIFO matching per token.

    Sales are never joined to individual purchases. A sale's unmatched quantity is the amount by
    which it raises the running maximum of the shortfall (units sold minus units bought). The
    remaining sold units consume the earliest purchases, so a purchase adds to the cost basis
    only for its units that fall within the total matched quantity.
    """
    units = col("number_of_items")
    is_valid = is_identified() & isnotnull("amount_usd") & (units > 0)
    sort_keys = "block_time", "side", "amount_usd", "number_of_items"
    legs = explode_trade_legs(trades.filter(is_valid & (col("buyer") != col("seller"))))
    bought, sold = (
        when(is_side, units).otherwise(0) for is_side in (is_buy(), ~is_buy())
    )
    shortfall = greatest(col("net_sold"), lit(0))
    positions = (
        order_within_groups(
            legs.select("address", *TOKEN_KEYS, *sort_keys),
            ["address", *TOKEN_KEYS],
            sort_keys,
        )
        .add(
            bought_so_far=running_sum(bought),
            net_sold=running_sum(sold - bought),
            sold_in_all=group_sum(sold),
        )
        .add(
            unmatched_before=preceding_max(shortfall),
            unmatched_in_all=group_max(shortfall),
        )
        .rows()
    )
    unmatched = greatest(shortfall - coalesce("unmatched_before", lit(0)), lit(0))
    total_matched = col("sold_in_all") - col("unmatched_in_all")
    bought_before = col("bought_so_far") - bought
    consumed = greatest(least(total_matched - bought_before, bought), lit(0))
    unit_price = col("amount_usd") / units
    return (
        positions.groupBy("address")
        .agg(
            F.sum(sold - unmatched).alias("matched_units"),
            F.sum(unmatched).alias("unmatched_units"),
            F.sum(bought - consumed).alias("open_units"),
            F.sum((sold - unmatched) * unit_price).alias("proceeds_usd"),
            F.sum(consumed * unit_price).alias("cost_usd"),
        )
        .filter(col("matched_units") > 0)
        .withColumn("return_ratio", safe_divide("proceeds_usd", "cost_usd"))
    )


def blacklist_exposure(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each wallet's share of volume traded with blacklisted counterparties.

    Only non-blacklisted wallets with at least one such counterparty are returned.
    """
    counterparty_totals = (
        explode_trade_legs(
            trades.filter(col("buyer") != col("seller")).withColumn("usd", to_money())
        )
        .groupBy("address", "counterparty")
        .agg(count("*").alias("trades"), total("usd").alias("usd"))
    )
    is_blacklisted = col("listed")
    counterparty_sort_key = struct((-col("usd")).alias("usd"), "counterparty")
    exposed_wallets = (
        flag_blacklisted(
            counterparty_totals,
            blacklist,
            "counterparty",
            count_in=explode_trade_legs(trades),
        )
        .groupBy("address")
        .agg(
            count_if(is_blacklisted).alias("listed_partners"),
            total("trades", where=is_blacklisted).alias("listed_trades"),
            total("usd", where=is_blacklisted).alias("listed_usd"),
            total("usd").alias("total_usd"),
            F.min(when(is_blacklisted, counterparty_sort_key))["counterparty"].alias(
                "main_partner"
            ),
        )
        .filter(col("listed_partners") > 0)
    )
    return drop_blacklisted(exposed_wallets, blacklist, "address").select(
        "address",
        "listed_partners",
        "listed_trades",
        *cast_to_doubles("listed_usd", "total_usd"),
        safe_divide("listed_usd", "total_usd").alias("exposure"),
        "main_partner",
    )


def query_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lookup table of lifetime trading metrics per wallet."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    return store_wallet_profiles(
        trades, blacklist, new_scratch_path(spark, "warehouse")
    )


def query_wallet_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new wallets."""
    return wallet_cohort_retention(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_wallet_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each wallet's proceeds and cost basis for the tokens it resold."""
    return wallet_realized_gains(read_input(spark, data_dir, "trades"))


def query_blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each non-blacklisted wallet trades with blacklisted wallets."""
    return blacklist_exposure(*read_inputs(spark, data_dir, "trades", "blacklist"))
