"""Tests for the source data audit reports. The malformed response bodies are synthetic."""

from spyhop.reports import quality, upkeep
from tests.builders import (
    at,
    feed_row,
    holding_page,
    listed,
    owner_page,
    response,
    trade,
)


def test_page_chain_audit_reports_each_termination_status(check):
    holdings = [holding_page("loop", page_no, [{}], "p1") for page_no in range(3)]
    holdings += [
        holding_page("cut", 0, [], body="{"),
        holding_page("error", 0, [], body="{}"),
    ]
    owners = [owner_page("whole", 0, ["a", None])] * 2 + [
        owner_page("hole", 1, ["a"], "p2")
    ]
    expected = [
        ("holdings", "loop", "04-01 03:00", 3, 2, 2, False, "loop"),
        ("holdings", "cut", "04-01 03:00", 1, 1, 0, False, "broken"),
        ("holdings", "error", "04-01 03:00", 1, 1, 0, False, "no_array"),
        ("owners", "whole", "04-01 04:00", 1, 1, 2, False, "complete"),
        ("owners", "hole", "04-01 04:00", 1, 1, 1, True, "unfinished"),
    ]
    check(
        quality.query_page_chain_audit,
        expected,
        holding_pages=holdings,
        owner_pages=owners,
    )


def test_field_drift_reports_every_field_for_every_run(check):
    pages = [
        holding_page("w", 0, [{"name": None}, {"name": "null"}, {}], run="2024-04-01"),
        holding_page("w", 0, [{"Name": 1}], run="2024-04-02"),
    ]
    expected = [
        ("04-01", "name", 3, 2, 1, True, "04-01"),
        ("04-01", "Name", 3, 0, 0, False, "04-02"),
        ("04-02", "name", 1, 0, 0, True, "04-01"),
        ("04-02", "Name", 1, 1, 1, False, "04-02"),
    ]
    check(quality.query_holding_field_drift, expected, holding_pages=pages)


def test_lost_usd_counts_only_rows_with_a_single_missing_field(check):
    rows = [
        feed_row(buyer=None),
        feed_row(buyer=None, block_number="x"),
        feed_row(market=""),
    ]
    expected = [
        ("04-02", "buyer", 3, 2, 1, 10.0),
        ("04-02", "block_number", 3, 1, 0, 0.0),
    ]
    responses = [response(1, rows)] * 2
    check(
        quality.query_feed_field_gaps,
        expected,
        "missing > 0",
        trade_responses=responses,
    )


def test_spelling_audit_reports_address_variants_that_bypass_blacklist(check):
    trades = [trade("2024-01-01", "ab", "AB ", 3), trade("2024-01-01", "Ab", "é", 4)]
    trades.append(trade("2024-01-01", "É", None))
    expected = [("ab", 3, 3, 2, True, 2, 6.0)]
    check(
        quality.query_wallet_spelling_audit,
        expected,
        trades=trades,
        blacklist=listed("Ab"),
    )


def test_repeated_bodies_exclude_responses_without_trades(check):
    responses = [
        response(response_id, [feed_row()] * 2, 3000) for response_id in (7, 8, 8, 9)
    ]
    responses += [response(1), response(2)]
    check(
        upkeep.query_repeated_response_bodies,
        [("04-02", 7, 2, 4, 6)],
        trade_responses=responses,
    )


def test_load_lateness_aggregates_by_month_and_market(check):
    late_trade = trade("2024-01-01", "a", "b", 10, loaded_at=at("2024-01-05"))
    trades = [trade("2024-01-01", "a", "b", 30), late_trade]
    check(
        upkeep.query_load_lateness,
        [("01-01", "stall", 2, 1, 10.0, 0.25, 4)],
        trades=trades,
    )
