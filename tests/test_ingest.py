"""Tests that trade ingestion and usage accounting process each record exactly once."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spyhop.operators.trades import query_sort_trades_by_time, select_trade_columns
from spyhop.plans.ingest import LoadReport, TradeWarehouse, ingest_trades
from spyhop.plans.refresh import refresh_all_marts
from spyhop.plans.usage import ingest_run_report, update_usage_ledger
from spyhop.sources.feed import scan_trade_responses
from spyhop.sources.inputs import SchemaMismatchError, read_input
from spyhop.sources.tables import PartitionedTable, VersionedTable
from tests.builders import (
    SimulatedCrash,
    feed_row,
    create_input_df,
    response,
    inject_crash_once,
    trade,
    write_tables,
)
from tests.compare import collect_sorted_rows


def responses(spark, *rows):
    return create_input_df(spark, "trade_responses", rows)


def test_load_stores_only_complete_rows_and_quarantines_unusable_responses(
    spark, warehouse
):
    rows = [
        feed_row(token_id=10**77),
        feed_row(market="", token_id="2"),
        feed_row(token_id="2"),
    ]
    rows += [
        feed_row(collection=None),
        feed_row(amount_usd=float("nan")),
        feed_row(block_time="?"),
    ]
    rows += [feed_row(market=float("nan"))]
    store = TradeWarehouse(spark, warehouse)
    # The malformed response bodies are synthetic test data.
    responses_df = responses(
        spark,
        response(1, rows),
        response(1, rows),
        response(2, rows, status=429),
        response(3, body='{"result": {"rows": ['),
        response(4, body='{"state": "pending"}'),
        response(5, [feed_row(without=["seller"])]),
        response(6, []),
    )
    assert store.load(responses_df) == LoadReport(
        responses=6, quarantined=3, rows_before=8, rows_after=3
    )
    assert collect_sorted_rows(store.trades(), "row_no", "token_id") == [
        (0, str(10**77)),
        (1, "2"),
        (2, "2"),
    ]
    expected_reasons = [(3, "broken"), (4, "no_result"), (5, "missing_column")]
    assert (
        collect_sorted_rows(store.quarantined_responses(), "response_id", "reason")
        == expected_reasons
    )
    assert store.quarantined_responses().filter("body IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("unusable", "outcome"),
    [
        (response(2, body="{}"), "no_result"),
        (response(2, [feed_row(without=["seller"])]), "missing_column"),
    ],
)
def test_strict_scan_raises_on_unusable_response(spark, unusable, outcome):
    usable = response(0, status=429, body="{}"), response(1, [feed_row()])
    assert scan_trade_responses(responses(spark, *usable), strict=True).count() == 1
    with pytest.raises(PySparkException, match=f"response 2: {outcome}"):
        scan_trade_responses(responses(spark, *usable, unusable), strict=True).count()


def test_missing_trade_column_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="seller is missing"):
        select_trade_columns(create_input_df(spark, "trades", []).drop("seller"))


def test_load_interrupted_before_receipt_commit_exposes_no_rows(
    spark, warehouse, monkeypatch
):
    store = TradeWarehouse(spark, warehouse)
    store.backfill(
        create_input_df(spark, "trades", [trade("2024-03-01", "a", "b", token="old")])
    )
    history_files = store.trades().inputFiles()
    late_df = responses(
        spark, response(1, [feed_row("2024-03-01 10:00:00", token_id="late")])
    )
    inject_crash_once(
        monkeypatch,
        VersionedTable,
        "write_version",
        lambda table, *_: "loaded" in table.path,
    )
    with pytest.raises(SimulatedCrash):
        store.load(late_df)
    assert collect_sorted_rows(store.trades(), "token_id") == [("old",)]

    store.load(responses(spark, response(2, [feed_row(token_id="other")])))
    store.load(late_df)
    assert collect_sorted_rows(store.trades(), "token_id") == [
        ("late",),
        ("old",),
        ("other",),
    ]
    assert set(history_files) <= set(store.trades().inputFiles())


def test_restarted_backfill_loads_only_missing_days(spark, warehouse, monkeypatch):
    rows = [trade(f"2024-01-0{day}", "a", "b") for day in (1, 2, 2)]
    rows += [
        trade("2024-01-02", "a", "b", usd=float("nan")),
        trade("2024-01-03", None, "b"),
    ]
    history_df = create_input_df(spark, "trades", rows)
    store = TradeWarehouse(spark, warehouse)
    inject_crash_once(
        monkeypatch,
        PartitionedTable,
        "append",
        lambda table, _: table.read().count() == 1,
    )
    with pytest.raises(SimulatedCrash):
        store.backfill(history_df, days_per_step=1)
    first_day_files = {
        path for path in store.trades().inputFiles() if "2024-01-01" in path
    }

    store.backfill(history_df, days_per_step=1)
    report_cols = "day", "rows_read", "rows_stored", "rows_quarantined", "stored_usd"
    assert collect_sorted_rows(store.reconcile_backfill(), *report_cols) == [
        (date(2024, 1, 1), 1, 1, 0, 10.0),
        (date(2024, 1, 2), 3, 2, 1, 20.0),
        (date(2024, 1, 3), 1, 0, 1, 0.0),
    ]
    assert first_day_files and first_day_files <= set(store.trades().inputFiles())


def test_overlapping_batches_charge_each_response_once(spark, warehouse):
    # The credential IDs are synthetic test data.
    ledger_rows = [
        ("key_a", "b", 1998),
        ("key_b", "a", 2000),
        ("key_c", None, 5),
        ("key_d", "z", None),
    ]
    initial_df = spark.createDataFrame(
        ledger_rows, "address string, owner string, usage long"
    )
    first_batch = [
        response(1),
        response(2, datapoints=500),
        response(3, address="key_unknown"),
    ]
    update_usage_ledger(initial_df, responses(spark, *first_batch), warehouse)
    updated_df = update_usage_ledger(
        initial_df, responses(spark, *first_batch, response(4)), warehouse
    )
    assert collect_sorted_rows(updated_df.drop("owner")) == [
        ("key_a", 2, 2000, True, 2),
        ("key_b", 0, 2000, True, 3),
        ("key_c", 0, 5, True, 1),
        ("key_d", 0, None, False, None),
    ]
    over_quota_df = update_usage_ledger(
        initial_df, responses(spark, response(5)), warehouse
    )
    assert collect_sorted_rows(over_quota_df.drop("owner"))[0] == (
        "key_a",
        3,
        2001,
        False,
        None,
    )
    report_df = ingest_run_report(initial_df, responses(spark, response(5)), warehouse)
    assert collect_sorted_rows(
        report_df, "response_id", "before_usage", "after_usage"
    ) == [(5, 2000, 2001)]


def test_load_rejects_type_mismatches_and_trailing_text(spark, warehouse):
    # The malformed rows and response body are synthetic test data.
    rows = [feed_row(buyer={"a": 1}), feed_row(seller=[]), feed_row(buyer=False)]
    rows += [
        feed_row(market=float("inf")),
        feed_row(token_id=1.5),
        feed_row(buyer="false"),
    ]
    malformed_response = response(2, body=response(2, [feed_row()])["body"] + ',"x":1')
    store = TradeWarehouse(spark, warehouse)
    store.load(responses(spark, response(1, rows), malformed_response))
    assert collect_sorted_rows(store.trades(), "row_no", "buyer") == [(5, "false")]
    assert collect_sorted_rows(store.receipts(), "outcome", "charge") == [
        ("broken", 0),
        ("loaded", 1),
    ]


def test_refresh_loads_late_arriving_trades_for_stored_days(spark, tmp_path, warehouse):
    history = [trade("2024-01-01", "a", "b"), trade("2024-01-02", "c", "d")]
    before_dir = write_tables(tmp_path / "before", trades=history)
    after_dir = write_tables(
        tmp_path / "after", trades=[*history, trade("2024-01-02", "x", "y", 9e6)]
    )
    store = TradeWarehouse(spark, warehouse)
    refresh_all_marts(spark, before_dir, warehouse, "first")
    first_day_files = {
        path for path in store.trades().inputFiles() if "2024-01-01" in path
    }

    whales = collect_sorted_rows(
        refresh_all_marts(spark, after_dir, warehouse, "second")
    )
    assert whales == collect_sorted_rows(
        refresh_all_marts(spark, after_dir, str(tmp_path / "fresh"), "first")
    )
    assert len(whales) == 6
    assert first_day_files and first_day_files <= set(store.trades().inputFiles())
    with pytest.raises(ValueError, match="fewer rows than are stored for 2024-01-02"):
        store.backfill(read_input(spark, before_dir, "trades"))
