"""Tests for the wallet holdings and contract ownership reports."""

from spyhop.reports import overlap, owners, portfolios
from tests.builders import holding, listed, owner_page, trade

SNAPSHOTS = [
    owner_page("c", 0, ["a", "b", "b", None], run="2024-03-01"),
    owner_page("c", 0, ["lost"], "never landed", run="2024-03-02"),
    owner_page("c", 0, ["b"], "p1", run="2024-03-03"),
    owner_page("c", 1, ["B", "d"], run="2024-03-03"),
    owner_page("c", 0, [], run="2024-03-04"),
]


def held(**contracts_by_wallet: str) -> list[dict]:
    return [
        holding(wallet, c)
        for wallet, contracts in contracts_by_wallet.items()
        for c in contracts
    ]


def test_co_held_pairs_require_three_common_holders_excluding_spam(check):
    history = held(u="abc", v="abcc", w="ab", x="a", y="d") + [
        holding("w", "c", is_spam=True)
    ]
    expected = [("a", "b", 3, 4, 3, 1.25, 0.75)]
    check(overlap.query_co_held_collections, expected, holding_history=history)


def test_similarity_threshold_is_inclusive_and_small_portfolios_are_excluded(check):
    history = held(
        u="abcdefghij", v="abcdefg", w="abcdefg", x="efghij", y="wxyz", z="wxyz"
    )
    expected = [("u", "v", 7, 0.7), ("u", "w", 7, 0.7), ("v", "w", 7, 1.0)]
    check(overlap.query_similar_portfolios, expected, holding_history=history)


def test_churn_skips_incomplete_snapshots(check):
    expected = [
        ("c", "03-01", 2, None, None, None, None),
        ("c", "03-03", 3, "03-01", 2, 1, 1),
        ("c", "03-04", 0, "03-03", 0, 3, 0),
    ]
    check(owners.query_owner_churn, expected, owner_pages=SNAPSHOTS)


def test_snapshot_includes_sales_at_the_same_timestamp(check):
    sales = {
        "old": "02-01",
        "a": "03-01",
        "tied": "03-01",
        "d": "03-01 00:00:01",
        "late": "03-05",
    }
    trades = [trade(f"2024-{time}", "s", buyer) for buyer, time in sales.items()]
    expected = [
        ("c", "03-01", 1, 1, 1, 1),
        ("c", "03-03", 1, 2, 0, 1),
        ("c", "03-04", 0, 0, 1, 0),
    ]
    tables = {
        "owner_pages": SNAPSHOTS,
        "trades": trades,
        "blacklist": listed("b", "tied"),
    }
    check(owners.query_owners_against_trades, expected, **tables)


def test_position_uses_max_balance_and_floor_price(check):
    history = [
        holding("w", "a", balance=3.0, floor=1),
        holding("w", "a", balance=1.0, floor=2, side="seller"),
        holding("w", "b", floor=2),
        holding("w", "s", floor=50, is_spam=True),
        holding("v", "a", balance=0.0, floor=2),
    ]
    expected = [("03-01", "w", 3, 1, 2, 8.0, 0.75), ("03-01", "v", 1, 0, 0, 0.0, None)]
    check(portfolios.query_portfolio_values, expected, holding_history=history)


def test_share_is_null_for_side_without_wallets(check):
    history = held(u="ca", v="ccb") + [holding("s", "c", side="seller", is_spam=True)]
    expected = [
        ("03-01", "c", 0, 2, 2, None, 1.0, 1),
        ("03-01", "a", 0, 1, 1, None, 0.5, 2),
        ("03-01", "b", 0, 1, 1, None, 0.5, 3),
    ]
    check(portfolios.query_collections_held_by_side, expected, holding_history=history)


def test_holding_changes_span_snapshot_gaps_and_skip_null_balance_comparisons(check):
    previous = {"up": 1.0, "down": 2.0, "same": 1.0, "unknown": None, "gone": 1.0}
    current = {"up": 2.0, "down": 1.0, "same": 1.0, "unknown": 5.0, "new": None}
    history = [
        holding("w", name, "2024-03-01", balance) for name, balance in previous.items()
    ]
    history += [
        holding("w", name, "2024-03-09", balance) for name, balance in current.items()
    ]
    expected = [
        ("w", "03-09", "up", "03-01", "increased", 1.0, 2.0),
        ("w", "03-09", "down", "03-01", "decreased", 2.0, 1.0),
        ("w", "03-09", "gone", "03-01", "closed", 1.0, None),
        ("w", "03-09", "new", "03-01", "opened", None, None),
    ]
    check(portfolios.query_holding_changes, expected, holding_history=history)
