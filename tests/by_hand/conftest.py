"""Fixture for checking queries on small inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.builders import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows


def _shorten_date(value):
    if isinstance(value, datetime):
        return f"{value:%m-%d %H:%M:%S}".removesuffix(":00").removesuffix(" 00:00")
    return f"{value:%m-%d}" if isinstance(value, date) else value


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that asserts a query produces the ``expected`` rows.

    Expected dates and timestamps use the short form ``01-31`` or ``01-31 12:00``.
    """

    def assert_query_result(query, expected, where: str = "true", **tables) -> None:
        result_df = query(spark, write_tables(tmp_path, **tables)).filter(where)
        assert_same_rows(
            [tuple(map(_shorten_date, row)) for row in collect_sorted_rows(result_df)],
            expected,
        )

    return assert_query_result
