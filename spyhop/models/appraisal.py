"""Token price model trained on historical sales.

The predicted log price is the log of the collection median, plus the collection's recent drift,
plus a per-token premium. Drift and premium are means of clipped log deviations, shrunk towards
zero when there are few sales. The model has one parameter per token, so it is stored as tables
and applied with joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from spyhop.models.quality import report_metrics, with_age
from spyhop.operators.trades import filter_priced_single_sales
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.lineage import materialize
from spyhop.scale.ordered import flag_median_rows, median_of_flagged_rows
from spyhop.schemas import CONTRACT, DOUBLE, LONG, TEXT, TOKEN_KEYS, schema
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import VersionedTable

HELD_OUT_DAYS = 14
DRIFT_HALF_LIFE_DAYS = 10
# Shrinkage pseudo-counts: each effect is estimated as if this many extra sales had zero deviation.
DRIFT_SHRINKAGE = 2.0
PREMIUM_SHRINKAGE = 0.5
# Clip log deviations from the median to limit the influence of wash trades and pricing mistakes.
MAX_DEVIATION = 1.0

_MODEL_SCHEMAS = {
    "market": schema(median_usd=DOUBLE),
    "collections": schema(
        nft_contract_address=TEXT, median_usd=DOUBLE, drift=DOUBLE, sales=LONG
    ),
    "tokens": schema(
        nft_contract_address=TEXT, token_id=TEXT, premium=DOUBLE, token_sales=LONG
    ),
}


def _table(spark: SparkSession, model_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{model_dir}/{name}", _MODEL_SCHEMAS[name])


def fit_price_model(sales: DataFrame, model_dir: str) -> None:
    """Fit and save the model on single-item ``sales``, whose ``age`` is in days, starting at 0."""
    spark = sales.sparkSession
    medians = (
        flag_median_rows(sales.select(CONTRACT, "amount_usd"), [CONTRACT], "amount_usd")
        .groupBy(CONTRACT)
        .agg(
            median_of_flagged_rows("amount_usd").alias("median_usd"),
            count("*").alias("sales"),
        )
    )
    deviation = log("amount_usd") - log("median_usd")
    deviation = least(greatest(deviation, lit(-MAX_DEVIATION)), lit(MAX_DEVIATION))
    recency_weight = F.pow(0.5, col("age") / DRIFT_HALF_LIFE_DAYS)
    token_stats = materialize(
        join_group_aggregates(sales, medians, [CONTRACT], "sales")
        .groupBy(*TOKEN_KEYS, "median_usd")
        .agg(
            count("*").alias("token_sales"),
            (F.sum(deviation) / (count("*") + PREMIUM_SHRINKAGE)).alias("premium"),
            F.sum(recency_weight * deviation).alias("recent_deviation"),
            F.sum(recency_weight).alias("recency"),
        )
    )
    collection_stats = token_stats.groupBy(CONTRACT, "median_usd").agg(
        (F.sum("recent_deviation") / (F.sum("recency") + DRIFT_SHRINKAGE)).alias(
            "drift"
        ),
        F.sum("token_sales").alias("sales"),
    )
    market_stats = sales.agg(percentile_approx("amount_usd", 0.5).alias("median_usd"))
    _table(spark, model_dir, "tokens").publish(
        token_stats.filter(isnotnull("token_id"))
    )
    _table(spark, model_dir, "collections").publish(collection_stats)
    _table(spark, model_dir, "market").publish(market_stats)


def predict_prices(tokens: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_usd`` and the baseline ``median_usd`` from the saved model.

    Unseen collections fall back to the market median. A model trained on no sales predicts $1.
    """
    market_stats, collection_stats, token_stats = (
        _table(tokens.sparkSession, model_dir, name).read() for name in _MODEL_SCHEMAS
    )
    joined = join_group_aggregates(
        tokens, collection_stats, [CONTRACT], "sales", "left"
    )
    joined = join_group_aggregates(
        joined, token_stats, TOKEN_KEYS, "token_sales", "left"
    )
    median = coalesce("median_usd", lit(market_stats.first()["median_usd"] or 1.0))
    predicted = median * exp(zeroifnull("drift") + zeroifnull("premium"))
    price_cols = median.alias("median_usd"), predicted.alias("predicted_usd")
    return joined.select(*tokens.columns, *price_cols)


def sale_price_model(trades: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier single-item sales and predict prices for the held-out last two weeks."""
    sales = filter_priced_single_sales(with_age(trades)).select(
        "block_time", *TOKEN_KEYS, "amount_usd", "age"
    )
    age = col("age") - HELD_OUT_DAYS
    fit_price_model(sales.filter(age >= 0).withColumn("age", age), model_dir)
    predictions = materialize(
        predict_prices(sales.filter(age < 0).drop("age"), model_dir)
    )
    error, baseline_error = (
        avg(F.abs(log(estimate_col) - log("amount_usd")))
        for estimate_col in ("predicted_usd", "median_usd")
    )
    report_metrics(
        predictions, model_dir, log_error=error, baseline_log_error=baseline_error
    )
    return predictions.drop("median_usd")


def query_sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual price of each sale in the last two weeks."""
    return sale_price_model(
        read_input(spark, data_dir, "trades"), new_scratch_path(spark, "model")
    )
