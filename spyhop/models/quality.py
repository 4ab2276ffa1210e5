"""Helpers for time-based holdout splits and for recording model metrics and convergence."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_diff, lit

from spyhop.functions.periods import utc_day
from spyhop.operators.trades import get_trade_date_range
from spyhop.schemas import BOOLEAN, DOUBLE, INT, TEXT, schema
from spyhop.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

# Fits normally stop on their tolerance. This cap guards against non-convergence, which is reported.
MAX_ITERATIONS = 1000


def with_age(trades: DataFrame) -> DataFrame:
    """Add ``age``, the number of days from each trade's UTC date to the latest trade date."""
    _, last_day = get_trade_date_range(trades)
    return trades.withColumn("age", date_diff(last_day, utc_day()))


def metrics_table(spark: SparkSession, model_dir: str) -> VersionedTable:
    """Return the table of metrics from the model's latest evaluation."""
    return VersionedTable(
        spark, f"{model_dir}/quality", schema(figure=TEXT, value=DOUBLE)
    )


def report_metrics(
    scored: DataFrame, model_dir: str, **metrics: Column
) -> dict[str, float]:
    """Aggregate ``metrics`` over the scored rows, save them with the model and log them."""
    metrics_df = scored.agg(
        *[metric.cast(DOUBLE).alias(name) for name, metric in metrics.items()]
    )
    table = metrics_table(scored.sparkSession, model_dir)
    table.publish(metrics_df.unpivot([], list(metrics), "figure", "value"))
    metric_values = dict(table.read().collect())
    logger.info("quality of %s: %s", model_dir, metric_values)
    return metric_values


def convergence_table(spark: SparkSession, model_dir: str) -> VersionedTable:
    """Return the table that records a fit's iteration count and whether it converged."""
    return VersionedTable(
        spark, f"{model_dir}/fit", schema(iterations=INT, converged=BOOLEAN)
    )


def report_convergence(spark: SparkSession, model_dir: str, iterations: int) -> None:
    """Save the convergence status with the model, and warn if the fit hit ``MAX_ITERATIONS``."""
    converged = iterations < MAX_ITERATIONS
    columns = lit(iterations).alias("iterations"), lit(converged).alias("converged")
    convergence_table(spark, model_dir).publish(
        spark.range(1, numPartitions=1).select(*columns)
    )
    if not converged:
        logger.warning(
            "the fit of %s had not converged after %d iterations", model_dir, iterations
        )
