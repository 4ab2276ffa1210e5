"""Tests for paginated fetches and the snapshots and SCD Type 2 versions built from them."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from spyhop.plans.metadata import merge_collection_metadata
from spyhop.plans.whales import store_daily_whales
from spyhop.sources.pages import HOLDINGS_SOURCE
from tests.builders import (
    at,
    collection,
    create_input_df,
    holding,
    holding_page,
    owner_page,
    trade,
)
from tests.compare import collect_sorted_rows


@pytest.mark.usefixtures("at_any_size")
def test_detects_end_of_pagination_chain(spark):
    cursors = {
        "strays": {0: "p1", 1: "p2", 2: None, 3: "p9"},
        "loop": {0: "p1", 1: "p1", 2: "p2", 3: None},
        "empty": {0: "", 1: "p1"},
        "hole": {0: "p1", 2: None},
        "open": {0: "p1", 1: "p2", 2: "p1", 3: "p2"},
    }
    rows = [
        holding_page(key, n, [{}], cursors[key][n])
        for key in cursors
        for n in cursors[key]
    ]
    chains_df = HOLDINGS_SOURCE.chains(
        HOLDINGS_SOURCE.heads(create_input_df(spark, "holding_pages", rows * 2))
    )
    assert collect_sorted_rows(
        chains_df, "owner_address", "live_pages", "has_gap", "ending", "complete"
    ) == [
        ("empty", 1, False, "complete", True),
        ("hole", 2, True, "complete", False),
        ("loop", 2, False, "loop", False),
        ("open", 4, False, "unfinished", False),
        ("strays", 3, False, "complete", True),
    ]


def test_metadata_merge_closes_changed_versions_and_is_idempotent(spark, warehouse):
    floor_prices = {1: 5.0, 2: 5.0, 4: None, 5: 5.0}

    def merge_days(*days):
        rows = [
            holding("w", "c", f"2024-03-0{day}", floor=floor_prices[day])
            for day in days
        ]
        versions_df = merge_collection_metadata(
            create_input_df(spark, "holding_history", rows), warehouse
        )
        validity_cols = F.day("valid_from"), F.day("valid_to")
        return collect_sorted_rows(
            versions_df.select("version", "floor_price", *validity_cols)
        )

    assert merge_days(1, 2) == [(1, 5.0, 1, None)]
    assert merge_days(4) == [(1, 5.0, 1, 4), (2, None, 4, None)]
    assert (
        merge_days(5)
        == merge_days(5)
        == merge_days(2)
        == [(1, 5.0, 1, 4), (2, None, 4, 5), (3, 5.0, 5, None)]
    )


def test_late_arriving_snapshot_is_versioned_in_date_order(spark, warehouse):
    for floor_prices in ({1: 5.0, 3: 5.0}, {2: 9.0}):
        rows = [
            holding("w", "c", f"2024-03-0{day}", floor=price)
            for day, price in floor_prices.items()
        ]
        versions_df = merge_collection_metadata(
            create_input_df(spark, "holding_history", rows), warehouse
        )
    assert collect_sorted_rows(versions_df, "version", "floor_price") == [
        (1, 5.0),
        (2, 9.0),
        (3, 5.0),
    ]
