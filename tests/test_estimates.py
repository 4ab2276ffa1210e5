"""Tests that sketch estimates stay within their stated error bounds."""

from math import ceil

import pytest

from spyhop.reports import sketches
from tests.brute_force import group_by, parties
from tests.builders import create_input_df, trade
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_longer_windows_merge_sketches_from_earlier_runs(spark, warehouse):
    for rows in ([trade("2024-01-01", "a", "")], [trade("2024-01-08", None, None)]):
        sketches_df = sketches.store_wallet_sketches(
            create_input_df(spark, "trades", rows), warehouse
        )
    counts = [
        row[2:]
        for row in collect_sorted_rows(sketches.approx_active_wallets(sketches_df))
    ]
    assert counts == [(2, 2, 2), (0, 0, 2)]
