"""Row numbers, running aggregates and lead/lag values within groups of any size.

A window processes each group in one task, so plain windows are used only for groups that fit in
one. Hot groups are range-partitioned into evenly sized slices. Windows then run within each slice,
and a small table of per-slice summaries carries values across slice boundaries. Results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from spyhop.scale.joins import join_null_safe
from spyhop.scale.lineage import materialize
from spyhop.scale.skew import get_shuffle_partitions, split_hot_groups

_ORIGIN = "_origin"
_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class WindowMetric:
    """Defines how a window metric is computed within a slice and combined across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> WindowMetric:
    """Sum ``value``, which must not be null, up to and including the current row."""
    return WindowMetric(
        lambda window: F.sum(value).over(_running_frame(window)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> WindowMetric:
    """Compute the 1-based row number within the group, as a long."""
    return running_sum(lit(1))


def preceding_max(value: Column) -> WindowMetric:
    """Compute the maximum ``value`` over the preceding rows."""
    return WindowMetric(
        lambda window: F.max(value).over(_preceding_frame(window)),
        F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        greatest,
    )


def _group_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowMetric:
    return WindowMetric(
        lambda window: aggregate(value).over(_unbounded_frame(window)),
        aggregate(value),
        lambda summary, window: aggregate(summary).over(_unbounded_frame(window)),
        lambda local, carry: coalesce(carry, local),
    )


def group_sum(value: Column) -> WindowMetric:
    """Sum ``value`` over the whole group."""
    return _group_aggregate(F.sum, value)


def group_max(value: Column) -> WindowMetric:
    """Compute the maximum ``value`` over the whole group."""
    return _group_aggregate(F.max, value)


def last_preceding_value(value: Column) -> WindowMetric:
    """Get the last non-null ``value`` from the preceding rows. Pass a struct to include nulls."""
    return WindowMetric(
        lambda window: last(value, ignorenulls=True).over(_preceding_frame(window)),
        max_by(value, when(value.isNotNull(), col(_POSITION))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def lead_struct(*columns: str) -> WindowMetric:
    """Get the next row's ``columns`` as a struct, or null on the group's last row."""
    value = struct(*columns)
    return WindowMetric(
        lambda window: lead(value).over(window),
        min_by(value, _POSITION),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with hot groups sliced. Create with :func:`order_within_groups`."""

    ordinary: DataFrame
    hot: DataFrame | None
    group: Sequence[str]
    order: Sequence[Column | str] = ()

    def sorted_by(self, order: Sequence[Column | str]) -> Self:
        """Return the same rows sorted by ``order``. Ties are ordered arbitrarily."""
        if self.hot is None:
            return replace(self, order=order)
        num_slices = get_shuffle_partitions(self.hot.sparkSession)
        sliced = (
            # Range partitioning keeps equal keys together; the source partition ID lets it split ties.
            self.hot.withColumn(_ORIGIN, spark_partition_id())
            .repartitionByRange(num_slices, *self.group, *order, _ORIGIN)
            .sortWithinPartitions(*self.group, *order)
            .withColumn(_SLICE, spark_partition_id())
            .withColumn(_POSITION, monotonically_increasing_id())
            .drop(_ORIGIN)
        )
        # Range boundaries are sampled. Materialize so that later stages and retries see the same ones.
        sliced = materialize(sliced)
        # A hot group compresses so well that adaptive execution would otherwise coalesce its slices.
        return replace(
            self, hot=sliced.repartitionById(num_slices, _SLICE), order=order
        )

    def add(self, **metrics: WindowMetric) -> Self:
        """Add one column per metric. Later calls may reference columns added by earlier ones."""
        group_window = Window.partitionBy(*self.group).orderBy(*self.order)
        ordinary = _with_window_metrics(self.ordinary, metrics, group_window)
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        slice_window = Window.partitionBy(*self.group, _SLICE).orderBy(_POSITION)
        hot = join_null_safe(
            _with_window_metrics(self.hot, metrics, slice_window),
            broadcast(self._carried(metrics)),
            [*self.group, _SLICE],
            "left",
        )
        combined_cols = {
            name: metric.combine(col(name), col("_carried")[name])
            for name, metric in metrics.items()
        }
        return replace(
            self, ordinary=ordinary, hot=hot.withColumns(combined_cols).drop("_carried")
        )

    def rows(self) -> DataFrame:
        """Return the input rows with the metric columns added so far."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_SLICE, _POSITION))

    def _carried(self, metrics: Mapping[str, WindowMetric]) -> DataFrame:
        """Compute each slice's carry-over values. The row count is at most slices plus hot groups."""
        summaries = self.hot.groupBy(*self.group, _SLICE).agg(
            *[metric.slice_summary.alias(name) for name, metric in metrics.items()]
        )
        summary_window = Window.partitionBy(*self.group).orderBy(_SLICE)
        carry_cols = [
            m.across_slices(col(name), summary_window).alias(name)
            for name, m in metrics.items()
        ]
        return summaries.select(
            *self.group, _SLICE, struct(*carry_cols).alias("_carried")
        )


def _with_window_metrics(
    rows: DataFrame, metrics: Mapping[str, WindowMetric], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: metric.within_slice(window) for name, metric in metrics.items()}
    )


def order_within_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Sort ``rows`` by ``order`` within each ``group`` so that window metrics can be added.

    Counting group sizes takes an extra scan of the group columns. Only hot groups are materialized.
    """
    return OrderedGroups(*split_hot_groups(rows, group), group).sorted_by(order)


def flag_median_rows(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``is_middle``, true on the one or two rows whose mean ``value_col`` is the exact median."""
    numbered = (
        order_within_groups(rows, group, [value_col])
        .add(_nth=row_number(), _of=group_sum(lit(1)))
        .rows()
    )
    is_middle = (2 * col("_nth") - col("_of")).between(0, 2)
    return numbered.withColumn("is_middle", is_middle).drop("_nth", "_of")


def median_of_flagged_rows(value_col: str) -> Column:
    """Aggregate the output of :func:`flag_median_rows` into each group's median."""
    return avg(when(col("is_middle"), col(value_col)))
