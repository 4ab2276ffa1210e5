"""UTC day, week and month helpers, independent of the session and host time zones.

These functions never read the system clock: jobs always receive their period as an argument.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
ONE_DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_day(timestamp: Column | str = "block_time") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str = "block_time") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str = "block_time") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def previous_utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date before a timestamp, which is the reporting date of a daily run."""
    return date_sub(utc_day(timestamp), 1)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def month_end(start: Column | str) -> Column:
    """Return the last day of the one-month period beginning on ``start``."""
    return date_sub(add_months(start, 1), 1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Unlike an interval, this is unaffected by DST."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2024-04-01T04:00:00.654321+00:00``."""
    second_of_day = pmod(unix_seconds(timestamp), SECONDS_PER_DAY)
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_day(timestamp).cast("string"),
        floor(second_of_day / 3600),
        floor(pmod(second_of_day, 3600) / 60),
        pmod(second_of_day, 60),
        pmod(unix_micros(timestamp), 1_000_000),
    )


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def resolve_run_days(period: datetime | date | Collection[date]) -> list[date]:
    """Return the dates a daily job covers: the given dates, or the day before a run time."""
    if isinstance(period, datetime):
        return [to_utc(period).date() - ONE_DAY]
    return [period] if isinstance(period, date) else sorted(set(period))


def resolve_run_months(period: datetime | date | Collection[date]) -> list[date]:
    """Return the start date of each month that contains the given dates or run time."""
    if isinstance(period, datetime):
        period = to_utc(period).date()
    return sorted({day.replace(day=1) for day in resolve_run_days(period)})


def resolve_run_times(run_times: datetime | Collection[datetime]) -> list[datetime]:
    """Normalize one or more run times to a sorted, deduplicated list in UTC."""
    return sorted(
        {
            to_utc(dt)
            for dt in ([run_times] if isinstance(run_times, datetime) else run_times)
        }
    )


def days_in_months(months: Collection[date]) -> list[date]:
    """Return every date in ``months``, where each month is given by its first day."""
    days = (
        month_start + timedelta(days=offset)
        for month_start in months
        for offset in range(31)
    )
    return sorted({day for day in days if day.replace(day=1) in months})


def is_on_days(timestamp_col: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the UTC ``days``.

    The condition includes a range filter to allow predicate pushdown.
    """
    if not days:
        return lit(False)
    start, end = (
        datetime.combine(day, time(), UTC) for day in (min(days), max(days) + ONE_DAY)
    )
    in_range = (col(timestamp_col) >= lit(start)) & (col(timestamp_col) < lit(end))
    is_contiguous = len(set(days)) == (end - start).days
    return (
        in_range
        if is_contiguous
        else in_range & utc_day(timestamp_col).isin(list(days))
    )
