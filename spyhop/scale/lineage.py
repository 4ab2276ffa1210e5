"""Lineage truncation: results written to the shared directory survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from spyhop.session import get_shared_dir
from spyhop.sources.files import write_working_copy


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, as a reliable checkpoint, for a plan that reads them several times."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so that the planner sees the actual size.

    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, which every
    join multiplies.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_working_copy(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_with_metrics(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``keep``; return the result and ``metrics`` observed in that pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized = keep(rows.observe(observation, *metric_cols))
    return materialized, observation.get
