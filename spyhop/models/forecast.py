"""Daily trade count forecasts per collection.

The expected count is the collection's recent level times a market-wide day-of-week factor. Most
collections have too few trades to estimate their own weekly seasonality.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    floor,
    isnotnull,
    lit,
    median,
    sequence,
)

from spyhop.functions.money import total
from spyhop.functions.periods import utc_day
from spyhop.models.quality import report_metrics
from spyhop.operators.trades import get_trade_date_range
from spyhop.scale.lineage import materialize
from spyhop.schemas import CONTRACT
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input

DAYS_PER_WEEK = 7
MIN_ACTIVE_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 28


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's median market-wide trade count, scaled to a mean of 1, Monday first."""
    daily_totals = history.groupBy("day").agg(F.sum("trades").alias("trades"))
    medians = dict(
        daily_totals.groupBy(F.weekday("day")).agg(median("trades")).collect()
    )
    return [
        DAYS_PER_WEEK * medians.get(weekday, 0) / (sum(medians.values()) or 1)
        for weekday in range(DAYS_PER_WEEK)
    ]


def forecast_week(history: DataFrame, cutoff_day: Column) -> DataFrame:
    """Return each active collection's ``forecast`` for the seven days after ``cutoff_day``.

    ``history`` holds each collection's ``trades`` per ``day``, up to and including the cutoff.
    """
    # Exponentially weighted mean since the collection's first trade; days without trades are zeros.
    age = date_diff(cutoff_day, "day")
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    level = F.sum(col("trades") * F.pow(decay, age)) / total_weight
    forecast_days = sequence(
        date_add(cutoff_day, 1), date_add(cutoff_day, DAYS_PER_WEEK)
    )
    expected = col("level") * lit(_weekday_factors(history))[F.weekday("day")]
    # The median minimises absolute error, and for a Poisson count it is about floor(mean + 1/3).
    forecast = floor(expected + 1 / 3).cast("double")
    return (
        history.groupBy(CONTRACT)
        .agg(level.alias("level"), count("*").alias("active_days"))
        .filter(col("active_days") >= MIN_ACTIVE_DAYS)
        .withColumn("day", explode(forecast_days))
        .select(CONTRACT, "day", forecast.alias("forecast"))
    )


def collection_activity_forecast(trades: DataFrame, model_dir: str) -> DataFrame:
    """Return ``actual`` and ``forecast`` daily trades per active collection for the last week.

    Also reports the absolute error against a seasonal naive baseline that repeats the prior week.
    """
    _, last_day = get_trade_date_range(trades)
    cutoff_day = date_sub(last_day, DAYS_PER_WEEK)
    is_held_out = col("day") > cutoff_day
    daily = trades.filter(isnotnull(CONTRACT)).groupBy(CONTRACT, utc_day().alias("day"))
    daily = materialize(daily.agg(count("*").alias("trades")))
    backtest = forecast_week(daily.filter(~is_held_out), cutoff_day)
    for name, lag_days in {"actual": 0, "week_before": DAYS_PER_WEEK}.items():
        counts = daily.withColumn("day", date_add("day", lag_days)).withColumnRenamed(
            "trades", name
        )
        backtest = backtest.join(counts.filter(is_held_out), [CONTRACT, "day"], "left")
    backtest = materialize(backtest.fillna(0))
    error, baseline_error = (
        total(F.abs(col(estimate_col) - col("actual")))
        for estimate_col in ("forecast", "week_before")
    )
    report_metrics(backtest, model_dir, error=error, baseline_error=baseline_error)
    return backtest.select(CONTRACT, "day", "actual", "forecast")


def query_collection_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trade counts per active collection for the last week."""
    trades = read_input(spark, data_dir, "trades")
    return collection_activity_forecast(trades, new_scratch_path(spark, "model"))
