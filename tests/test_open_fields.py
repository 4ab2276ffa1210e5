"""Tests that undeclared fields are validated in the feed and preserved in the holdings."""

import json
from spyhop.plans.ingest import TradeWarehouse, query_screen_feed_rows, screen_feed_rows
from spyhop.schemas import TRADE
from spyhop.sources.feed import query_scan_trade_responses
from spyhop.sources.pages import query_trim_page_chain
from tests.builders import (
    collection,
    feed_row,
    create_input_df,
    holding_page,
    read_rows,
    response,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_row_requires_every_field_present_in_its_response(spark, warehouse):
    extra_fields = {"Fee": 0, "tip": {"a": "b"}}
    rows = [
        feed_row(**extra_fields, market=""),
        feed_row(Fee=float("nan"), tip=None),
        feed_row(**extra_fields, buyer=5, block_number="any value will do"),
        "no object",
    ]
    minimal_row = feed_row(without=["block_number", "collection"])
    responses = [
        *[response(1, rows)] * 2,
        response(2, [minimal_row]),
        response(3, rows, status=500),
    ]
    all_fields = ",".join(sorted(rows[0]))
    for _ in range(2):
        assert collect_sorted_rows(
            screen_feed_rows(
                create_input_df(spark, "trade_responses", responses), warehouse
            )
        ) == [
            (1, 0, 17, "", True),
            (1, 1, 17, "Fee,tip", False),
            (1, 2, 17, "buyer", False),
            (1, 3, 17, all_fields, False),
            (2, 0, 13, "", True),
        ]
    trade_warehouse = TradeWarehouse(spark, warehouse)
    quarantined_content = dict(
        collect_sorted_rows(
            trade_warehouse.quarantined_feed_rows(), "row_no", "content"
        )
    )
    assert [json.loads(quarantined_content[row_no]) for row_no in (2, 3)] == rows[2:]
    assert collect_sorted_rows(
        trade_warehouse.receipts(), "rows_before", "rows_after"
    ) == [(0, 0), (1, 1), (4, 1)]


def test_sample_validation_matches_python_json_reference(spark, larger_sample_dir):
    bodies = {
        r["response_id"]: r["body"]
        for r in read_rows(larger_sample_dir, "trade_responses")
    }
    typed_rows = (
        query_scan_trade_responses(spark, larger_sample_dir).toArrow().to_pylist()
    )
    raw_rows = {
        i: json.loads(bodies[i])["result"]["rows"]
        for i in {r["response_id"] for r in typed_rows}
    }
    required_fields = {
        i: sorted(set(TRADE.names).union(*rows)) for i, rows in raw_rows.items()
    }
    expected = []
    for row in typed_rows:
        response_id, row_no = row["response_id"], row["row_no"]
        values = raw_rows[response_id][row_no] | {
            name: row[name] for name in TRADE.names
        }
        missing_fields = [
            name for name in required_fields[response_id] if values.get(name) is None
        ]
        validation_result = (
            len(required_fields[response_id]),
            ",".join(missing_fields),
            not missing_fields,
        )
        expected.append((response_id, row_no, *validation_result))
    assert_same_rows(
        collect_sorted_rows(query_screen_feed_rows(spark, larger_sample_dir)), expected
    )
