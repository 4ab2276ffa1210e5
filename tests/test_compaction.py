"""Test that compaction rewrites the trade table's files without changing its data."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from spyhop.plans.compaction import compact_trade_warehouse
from spyhop.plans.ingest import TradeWarehouse
from spyhop.schemas import TRADES
from spyhop.sources.tables import VersionedTable
from spyhop.sources.trade_table import TradeTable
from tests.builders import (
    SimulatedCrash,
    at,
    feed_row,
    create_input_df,
    response,
    inject_crash_once,
    trade,
)
from tests.compare import collect_sorted_rows

ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def trades(spark):
    """Return two days of five loads each, with duplicates and null fields, plus a single-load day."""
    rows = [
        trade(
            f"{day} {load_number % 3:02}:00",
            None,
            "b",
            loaded_at=at(f"2024-02-0{load_number}"),
        )
        for day in (ONE, TWO)
        for load_number in (1, 2, 3, 4, 5) * 2
    ]
    return create_input_df(spark, "trades", [*rows, trade(str(THREE), "a", "b")])


@pytest.fixture
def table(spark, trades, warehouse) -> TradeTable:
    table = TradeTable(spark, f"{warehouse}/trades")
    table.append_by_load_time(trades)
    return table


def test_compacts_partitions_into_fewest_sorted_files(table, trades, at_any_size):
    unchanged_files = {path for path in table.read().inputFiles() if str(THREE) in path}
    report_df = compact_trade_warehouse(table, [ONE, THREE], max_rows_per_file=4)
    metrics = collect_sorted_rows(
        report_df, "day", "row_count", "loads", "files_before", "files_after"
    )
    assert metrics == [(ONE, 10, 5, 5, 3), (THREE, 1, 1, 1, 1)]
    assert collect_sorted_rows(table.read(), *TRADES.names) == collect_sorted_rows(
        trades
    )
    files_after = set(table.read().inputFiles())
    assert unchanged_files <= files_after
    for path in files_after:
        block_times = (
            pq.ParquetFile(urlparse(path).path)
            .read(["block_time"])["block_time"]
            .to_pylist()
        )
        assert len(block_times) <= 4 and block_times == sorted(block_times)
    assert [f"trades/day={ONE}/" in path for path in table.superseded_folders()] == [
        True
    ] * 5

    table.compact([ONE, THREE], max_rows_per_file=4)
    assert set(table.read().inputFiles()) == files_after


def test_restart_after_crash_compacts_remaining_partitions(table, trades, monkeypatch):
    inject_crash_once(
        monkeypatch,
        VersionedTable,
        "publish",
        lambda versioned_table, _: versioned_table.versions(),
    )
    with pytest.raises(SimulatedCrash):
        table.compact(days_per_step=1)
    assert collect_sorted_rows(table.read(), *TRADES.names) == collect_sorted_rows(
        trades
    )
    report_df = compact_trade_warehouse(table)
    assert collect_sorted_rows(report_df, "files_before", "files_after") == [
        (1, 1),
        (1, 1),
        (5, 1),
    ]
    assert collect_sorted_rows(table.read(), *TRADES.names) == collect_sorted_rows(
        trades
    )


def test_loads_and_late_backfills_work_after_compaction(spark, warehouse):
    store = TradeWarehouse(spark, warehouse)

    def load(response_id: int) -> None:
        store.load(
            create_input_df(
                spark,
                "trade_responses",
                [response(response_id, [feed_row(token_id=response_id)])],
            )
        )

    def backfill(*token_ids: str) -> None:
        rows = [trade("2024-04-01", "a", "b", token=token_id) for token_id in token_ids]
        store.backfill(create_input_df(spark, "trades", rows))

    backfill("old")
    load(1)
    store.table().compact()
    load(1)
    load(2)
    assert collect_sorted_rows(store.trades(), "token_id") == [("1",), ("2",), ("old",)]
    backfill("old", "late")
    load(3)
    assert collect_sorted_rows(store.trades(), "token_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("late",),
        ("old",),
    ]
    assert collect_sorted_rows(store.growth(), "rows_before", "rows_added") == [(2, 3)]
