"""Reports on stored holdings: portfolio values, holders per collection and position changes.

A wallet is often stored several times a day, once per side and again on reruns, and those rows can
conflict. They are aggregated into one position per day, wallet and contract.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    when,
)

from spyhop.functions.money import safe_divide, total
from spyhop.operators.holdings import get_identified_holdings, exclude_spam
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.lineage import materialize
from spyhop.scale.ranking import rank_all
from spyhop.sources.inputs import read_input

WALLET_DAY_KEYS = ("owner_address", "day")


def aggregate_daily_positions(history: DataFrame) -> DataFrame:
    """Take each position's max ``balance`` and ``floor``, and set ``spam`` if any row is flagged."""
    return (
        get_identified_holdings(history)
        .groupBy(*WALLET_DAY_KEYS, "contract_address")
        .agg(
            F.max("total_balance").alias("balance"),
            F.max("floor_price").alias("floor"),
            (count_if("is_spam") > 0).alias("spam"),
        )
    )


def portfolio_values(history: DataFrame) -> DataFrame:
    """Compute each wallet's daily value at floor prices and the share of its largest position."""
    is_priced = ~col("spam") & (col("balance") > 0) & (col("floor") > 0)
    position_value = when(is_priced, col("balance") * col("floor"))
    return (
        aggregate_daily_positions(history)
        .groupBy("day", "owner_address")
        .agg(
            count("*").alias("positions"),
            count_if("spam").alias("spam_positions"),
            count(position_value).alias("priced_positions"),
            total(position_value).alias("value_usd"),
            safe_divide(F.max(position_value), F.sum(position_value)).alias(
                "top_share"
            ),
        )
    )


def collections_held_by_side(history: DataFrame) -> DataFrame:
    """Count the top sellers and top buyers holding each non-spam collection per day."""
    sides = "seller", "buyer"
    holders = materialize(
        get_identified_holdings(exclude_spam(history))
        .groupBy(*WALLET_DAY_KEYS, "contract_address")
        .agg(*[bool_or(col("side") == side).alias(side) for side in sides])
    )
    daily_owner_counts = (
        holders.groupBy(*WALLET_DAY_KEYS)
        .agg(*[bool_or(side).alias(side) for side in sides])
        .groupBy("day")
        .agg(*[count_if(side).alias(f"{side}s") for side in sides])
    )
    holder_counts = holders.groupBy("day", "contract_address").agg(
        *[count_if(side).alias(f"{side}_holders") for side in sides],
        count("*").alias("holders"),
    )
    ranked = rank_all(holder_counts, ["day"], "contract_address", {"place": "holders"})
    shares = [
        safe_divide(f"{side}_holders", f"{side}s").alias(f"{side}_share")
        for side in sides
    ]
    # The owner counts have one row per calendar day, so they are small enough to broadcast.
    return ranked.join(broadcast(daily_owner_counts), "day").select(
        *holder_counts.columns, *shares, "place"
    )


def holding_changes(history: DataFrame) -> DataFrame:
    """Find positions opened, closed, increased or decreased since a wallet's previous snapshot."""
    positions = materialize(aggregate_daily_positions(history).drop("floor", "spam"))
    wallet_window = Window.partitionBy("owner_address").orderBy("day")
    snapshots = (
        positions.groupBy(*WALLET_DAY_KEYS)
        .count()
        .withColumns(
            {
                "earlier": lag("day").over(wallet_window),
                "later": lead("day").over(wallet_window),
            }
        )
    )
    # Emit each position twice: as the new side of one comparison and the old side of the next.
    comparison_rows = expr("stack(2, earlier, day, true, day, later, false)")
    is_new = col("is_new")
    grouped_positions = (
        join_group_aggregates(positions, snapshots, WALLET_DAY_KEYS, "count")
        .select(
            "owner_address",
            "contract_address",
            "balance",
            comparison_rows.alias("previous_day", "day", "is_new"),
        )
        .dropna(subset=["previous_day", "day"])
        .groupBy(*WALLET_DAY_KEYS, "contract_address", "previous_day")
    )
    old_balance, new_balance = (
        F.max(when(condition, col("balance"))) for condition in (~is_new, is_new)
    )
    change_type = (
        when(bool_and(is_new), "opened")
        .when(bool_and(~is_new), "closed")
        .when(new_balance > old_balance, "increased")
        .when(new_balance < old_balance, "decreased")
    )
    balances = old_balance.alias("old_balance"), new_balance.alias("new_balance")
    return grouped_positions.agg(change_type.alias("change"), *balances).filter(
        isnotnull("change")
    )


def query_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each whale's portfolio value at floor prices for every snapshot day."""
    return portfolio_values(read_input(spark, data_dir, "holding_history"))


def query_collections_held_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the collections held by top buyers with those held by top sellers."""
    return collections_held_by_side(read_input(spark, data_dir, "holding_history"))


def query_holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each wallet's holdings between consecutive snapshots."""
    return holding_changes(read_input(spark, data_dir, "holding_history"))
