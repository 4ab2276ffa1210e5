"""Reports on trending collections and token ownership history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from spyhop.functions.money import total
from spyhop.functions.periods import utc_day
from spyhop.operators.blacklist import drop_blacklisted
from spyhop.operators.trades import get_trade_date_range
from spyhop.operators.wash import distinct_sales
from spyhop.scale.ordered import (
    order_within_groups,
    last_preceding_value,
    lead_struct,
    row_number,
)
from spyhop.scale.ranking import top_k
from spyhop.schemas import CONTRACT, TOKEN_KEYS
from spyhop.sources.inputs import read_input, read_inputs


def trending_collections(
    trades: DataFrame, blacklist: DataFrame, window_days: int = 7, k: int = 20
) -> DataFrame:
    """Return each day's top ``k`` collections by period-over-period gain in distinct buyers.

    Each purchase marks its buyer as active for ``window_days`` days, or until their next purchase
    in that collection. A buyer's intervals never overlap, so exact rolling distinct counts reduce
    to sums.
    """
    first_day, last_day = get_trade_date_range(trades)
    purchases = (
        trades.select(CONTRACT, "buyer", utc_day().alias("day")).dropna().distinct()
    )
    next_purchase_day = lead("day").over(
        Window.partitionBy(CONTRACT, "buyer").orderBy("day")
    )
    active_intervals = (
        drop_blacklisted(purchases, blacklist, "buyer")
        .withColumn(
            "length", least(date_diff(next_purchase_day, "day"), lit(window_days))
        )
        .groupBy(CONTRACT, "day", "length")
        .count()
    )
    is_current_period = col("delay") == 0
    buyer_counts = (
        active_intervals.withColumn(
            "offset", explode(sequence(lit(0), col("length") - 1))
        )
        .withColumn("delay", explode(lit([0, window_days])))
        .groupBy(date_add("day", col("offset") + col("delay")).alias("day"), CONTRACT)
        .agg(
            total("count", where=is_current_period).alias("buyers_now"),
            total("count", where=~is_current_period).alias("buyers_before"),
        )
        .withColumn("gain", col("buyers_now") - col("buyers_before"))
    )
    has_both_periods = col("day").between(
        date_add(first_day, 2 * window_days - 1), last_day
    )
    growing_collections = buyer_counts.filter(has_both_periods & (col("gain") > 0))
    return top_k(growing_collections, ["day"], [desc("gain"), CONTRACT], k).select(
        "day", "place", CONTRACT, "buyers_now", "buyers_before", "gain"
    )


def token_ownership_history(trades: DataFrame) -> DataFrame:
    """Return token ownership intervals; ``chain_break`` flags a seller who wasn't the last buyer."""
    sales = order_within_groups(
        distinct_sales(trades), TOKEN_KEYS, ["block_time", "seller", "buyer"]
    ).add(
        sale_no=row_number(),
        last_buyer=last_preceding_value(col("buyer")),
        next_sale=lead_struct("block_time", "amount_usd"),
    )
    return sales.rows().select(
        *TOKEN_KEYS,
        "sale_no",
        col("buyer").alias("holder"),
        col("block_time").alias("valid_from"),
        col("next_sale.block_time").alias("valid_to"),
        col("amount_usd").alias("paid_usd"),
        col("next_sale.amount_usd").alias("next_usd"),
        coalesce(col("seller") != col("last_buyer"), lit(False)).alias("chain_break"),
    )


def query_trending_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 collections by week-over-week gain in distinct buyers."""
    return trending_collections(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_token_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership history of each token."""
    return token_ownership_history(read_input(spark, data_dir, "trades"))
