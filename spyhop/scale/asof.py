"""As-of joins implemented with a union and a single sort instead of a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull, lit, struct, when

from spyhop.functions.periods import shift_timestamp
from spyhop.scale.ordered import order_within_groups, last_preceding_value


def join_latest(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    within: timedelta,
) -> DataFrame:
    """Add ``match``: the latest event with the same keys, at or up to ``within`` before ``time``.

    ``match`` is a struct of the event's non-key columns, or null if no event matches. ``events``
    must be unique on ``keys`` and ``time``, with no nulls in either.
    """
    order = [asc(time), isnull("_event")]
    within_tolerance = col(time) <= shift_timestamp(col("match")[time], within)
    return _join_asof(rows, events, keys, time, order, within_tolerance)


def join_next(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    within: timedelta,
) -> DataFrame:
    """Like :func:`join_latest`, but match the earliest event strictly after ``time``."""
    order = [desc(time), isnotnull("_event")]
    within_tolerance = col("match")[time] <= shift_timestamp(time, within)
    return _join_asof(rows, events, keys, time, order, within_tolerance)


def join_asof_forward(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Like :func:`join_latest`, but match the earliest event at or after ``time``, with no time limit."""
    order = [desc(time), isnull("_event")]
    return _join_asof(rows, events, keys, time, order, lit(True))


def _join_asof(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[Column],
    within_tolerance: Column,
) -> DataFrame:
    event_struct = struct(*[name for name in events.columns if name not in keys]).alias(
        "_event"
    )
    timeline = rows.unionByName(
        events.select(*keys, time, event_struct), allowMissingColumns=True
    )
    matched = (
        order_within_groups(timeline, keys, order)
        .add(match=last_preceding_value(col("_event")))
        .rows()
    )
    match = when(within_tolerance, col("match")).alias("match")
    return matched.filter(isnull("_event")).select(*rows.columns, match)
