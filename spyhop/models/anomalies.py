"""Anomaly scoring of wallet behaviour, to surface manipulation that fixed rules do not cover.

Each signal is a rate per trade leg:

* ``timing``: legs in an hour in which the wallet had already traded.
* ``pricing``: the absolute log deviation of the unit price from the collection's monthly median.
* ``partners``: legs with a counterparty that the wallet had already traded with.
* ``recycling``: legs in the same token beyond one purchase and one sale.
* ``company``: legs whose counterparty is blacklisted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from spyhop.functions.money import safe_divide, total
from spyhop.functions.periods import utc_month
from spyhop.functions.wallets import all_not_null
from spyhop.operators.blacklist import flag_blacklisted
from spyhop.operators.trades import explode_trade_legs, build_wallet_encoder
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.scale.numbering import HashIdEncoder
from spyhop.schemas import CONTRACT, TOKEN_KEYS
from spyhop.sources.inputs import read_inputs

SIGNALS = ("timing", "pricing", "partners", "recycling", "company")
# Smooth each wallet's rates with this many market-average legs, so a few outliers carry little weight.
SMOOTHING_PSEUDOCOUNT = 10


def _compute_price_deviations(trades: DataFrame) -> DataFrame:
    """Return each wallet's total for the ``pricing`` signal."""
    log_price = log(safe_divide("amount_usd", "number_of_items")).alias("log_price")
    prices = trades.select(
        CONTRACT, "buyer", "seller", utc_month().alias("month"), log_price
    )
    prices = HashIdEncoder(prices.select(CONTRACT)).encode(prices, CONTRACT)
    monthly_medians = prices.groupBy(CONTRACT, "month").agg(
        percentile_approx("log_price", 0.5).alias("usual"), count("*").alias("sales")
    )
    legs = explode_trade_legs(
        join_group_aggregates(
            prices, monthly_medians, [CONTRACT, "month"], "sales", "left"
        )
    )
    deviation = F.abs(col("log_price") - col("usual"))
    return legs.groupBy("address").agg(total(deviation).alias("pricing"))


def compute_signal_counts(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each wallet's number of ``legs`` and its total for each signal.

    Signals are aggregated separately on numeric keys, so that only narrow rows are shuffled.
    """
    wallet_encoder = build_wallet_encoder(trades, blacklist)
    trades = wallet_encoder.encode(trades, "buyer", "seller")
    encoded_blacklist = wallet_encoder.encode(blacklist, "participant")
    legs = explode_trade_legs(trades)

    def count_legs_by(key: Column | str) -> DataFrame:
        return legs.groupBy("address", key).agg(count("*").alias("legs"))

    def sum_excess_legs(baseline: int, key: str) -> Column:
        return total(greatest(col("legs") - baseline, lit(0)), where=isnotnull(key))

    by_hour = count_legs_by(floor(unix_seconds("block_time") / 3600).alias("hour"))
    by_counterparty = flag_blacklisted(
        count_legs_by("counterparty"), encoded_blacklist, "counterparty", count_in=legs
    )
    by_token = count_legs_by(
        when(all_not_null(*TOKEN_KEYS), xxhash64(*TOKEN_KEYS)).alias("token")
    )
    timing_counts = by_hour.groupBy("address").agg(
        total("legs").alias("legs"), sum_excess_legs(1, "hour").alias("timing")
    )
    counterparty_counts = by_counterparty.groupBy("address").agg(
        sum_excess_legs(1, "counterparty").alias("partners"),
        total("legs", where=col("listed")).alias("company"),
    )
    retraded_tokens = by_token.filter(col("legs") > 2)
    recycling_counts = retraded_tokens.groupBy("address").agg(
        sum_excess_legs(2, "token").alias("recycling")
    )
    counts = (
        timing_counts.join(_compute_price_deviations(trades), "address")
        .join(counterparty_counts, "address")
        .join(recycling_counts, "address", "left")
        .fillna(0, ["recycling"])
    )
    return wallet_encoder.decode(counts.select("address", "legs", *SIGNALS), "address")


def wallet_anomaly_scores(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each wallet's signals as z-scores against the market rate, and their combined score.

    ``main_signal`` names the highest signal, and is null if none is above the market rate.
    """
    counts, market_rates = materialize_with_metrics(
        materialize,
        compute_signal_counts(trades, blacklist),
        **{
            name: zeroifnull(safe_divide(F.sum(name), F.sum("legs")))
            for name in SIGNALS
        },
    )
    legs = col("legs")
    smoothed_legs = col("legs") + SMOOTHING_PSEUDOCOUNT
    excess_rates = {
        name: (col(name) - legs * market_rates[name]) / smoothed_legs
        for name in SIGNALS
    }
    stddevs = counts.agg(
        *[stddev_pop(rate).alias(name) for name, rate in excess_rates.items()]
    ).first()
    z_scores = {
        name: zeroifnull(safe_divide(excess_rates[name], lit(stddevs[name])))
        for name in SIGNALS
    }
    score = sqrt(sum(greatest(col(name), lit(0.0)) ** 2 for name in SIGNALS))
    max_z_score = greatest(*SIGNALS)
    main_signal = coalesce(*[when(col(name) == max_z_score, name) for name in SIGNALS])
    summary_cols = {
        "anomaly_score": score,
        "main_signal": when(max_z_score > 0, main_signal),
    }
    return flag_blacklisted(
        counts.withColumns(z_scores).withColumns(summary_cols), blacklist
    )


def query_wallet_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet for anomalies in its trade timing, prices and counterparties."""
    return wallet_anomaly_scores(*read_inputs(spark, data_dir, "trades", "blacklist"))
