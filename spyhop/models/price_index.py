"""Weekly repeat-sales price index per chain (Bailey, Muth and Nourse, 1963).

Each token is compared only with its own earlier sales, so a change in the mix of tokens sold is
not mistaken for a change in prices.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lag, log

from spyhop.functions.periods import utc_week
from spyhop.functions.wallets import all_not_null
from spyhop.operators.blacklist import drop_blacklisted
from spyhop.operators.trades import filter_priced_single_sales
from spyhop.schemas import DATE, DOUBLE, LONG, TEXT, TOKEN_KEYS, schema
from spyhop.sources.inputs import read_inputs

PRICE_INDEX_SCHEMA = schema(blockchain=TEXT, week=DATE, price_index=DOUBLE, pairs=LONG)


def aggregate_weekly_resales(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count repeat sales and sum their log price changes by chain, previous sale week and week.

    These are sufficient statistics for the regression, and the number of week pairs bounds the
    row count per chain.
    """
    sales = filter_priced_single_sales(trades).where(
        all_not_null("blockchain", "token_id")
    )
    token_window = Window.partitionBy("blockchain", *TOKEN_KEYS).orderBy("week")
    return (
        drop_blacklisted(sales, blacklist, "buyer", "seller", count_in=sales)
        .groupBy("blockchain", *TOKEN_KEYS, utc_week().alias("week"))
        .agg(avg(log("amount_usd")).alias("level"))
        .withColumn("earlier_week", lag("week").over(token_window))
        .withColumn("change", col("level") - lag("level").over(token_window))
        .where(isnotnull("earlier_week"))
        .groupBy("blockchain", "earlier_week", "week")
        .agg(count("*").alias("pairs"), F.sum("change").alias("change"))
    )


def repeat_sales_index(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute the least-squares price index, with each chain's first week as the base of 100.

    Only weeks connected to the base week through repeat sales are returned.
    """

    # A nested function is serialised with the task, so executors don't need this package installed.
    def fit_index(resales: pd.DataFrame) -> pd.DataFrame:
        weeks, week_idx = np.unique(
            [*resales["earlier_week"], *resales["week"]], return_inverse=True
        )
        earlier_idx, later_idx = np.split(week_idx, 2)
        pair_counts, log_change = np.zeros((2, len(weeks), len(weeks)))
        pair_counts[earlier_idx, later_idx] = pair_counts[later_idx, earlier_idx] = (
            resales["pairs"]
        )
        log_change[earlier_idx, later_idx] = resales["change"]

        connected = np.arange(len(weeks)) == 0
        while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
            connected |= frontier
        free_idx = np.flatnonzero(connected)[1:]

        normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
        net_change = log_change.sum(axis=0) - log_change.sum(axis=1)
        log_index = np.zeros(len(weeks))
        log_index[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], net_change[free_idx]
        )
        result = {
            "blockchain": resales["blockchain"].iloc[0],
            "week": weeks,
            "price_index": 100 * np.exp(log_index),
            "pairs": pair_counts.sum(axis=0).astype("int64"),
        }
        return pd.DataFrame(result)[connected]

    return (
        aggregate_weekly_resales(trades, blacklist)
        .groupBy("blockchain")
        .applyInPandas(fit_index, PRICE_INDEX_SCHEMA)
    )


def query_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's weekly price index, based on tokens that sold more than once."""
    return repeat_sales_index(*read_inputs(spark, data_dir, "trades", "blacklist"))
