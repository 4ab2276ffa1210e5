"""Test the graph, matching and regression queries against brute-force reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from spyhop.graph import communities, loops, rings, structure
from spyhop.models.price_index import query_repeat_sales_index
from spyhop.reports.wallets import query_wallet_realized_gains
from spyhop.scale import lineage
from spyhop.schemas import CONTRACT
from tests import brute_force
from tests.builders import create_input_df, listed, read_rows, trade, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows

BRUTE_FORCE = {
    rings.query_wash_rings: brute_force.wash_rings,
    structure.query_blacklist_distance: brute_force.blacklist_distance,
    structure.query_trading_core: brute_force.trading_core,
    structure.query_wallet_pagerank: brute_force.wallet_pagerank,
    loops.query_token_trading_loops: brute_force.token_trading_loops,
    loops.query_three_wallet_cycles: brute_force.three_wallet_cycles,
    query_wallet_realized_gains: brute_force.wallet_realized_gains,
    query_repeat_sales_index: brute_force.repeat_sales_index,
}


def assert_matches_brute_force(result_df, query, data_dir: str) -> None:
    blacklisted_wallets = {
        entry["participant"] for entry in read_rows(data_dir, "blacklist")
    }
    expected = list(
        BRUTE_FORCE[query](read_rows(data_dir, "trades"), blacklisted_wallets)
    )
    assert expected
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("query", BRUTE_FORCE)
def test_query_matches_brute_force_on_sample_tables(spark, sample_dir, query):
    assert_matches_brute_force(query(spark, sample_dir), query, sample_dir)


def test_community_modularity_exceeds_collection_baseline(spark, larger_sample_dir):
    trades = brute_force.filter_two_party_trades(read_rows(larger_sample_dir, "trades"))
    adjacency = brute_force.neighbours(trades)
    trade_counts = Counter(
        (wallet, row[CONTRACT]) for row in trades for wallet in brute_force.parties(row)
    )
    top_contract_by_wallet = dict(
        pair for pair, _ in reversed(trade_counts.most_common())
    )
    actual = collect_sorted_rows(
        communities.query_wallet_communities(spark, larger_sample_dir)
    )
    assert [address for address, *_ in actual] == sorted(adjacency)
    for (community_id, size), members in brute_force.group_by(
        actual, lambda row: row[1:]
    ).items():
        assert (community_id, size) == (min(members)[0], len(members))
    modularity = brute_force.modularity(
        adjacency, {address: community_id for address, community_id, _ in actual}
    )
    assert modularity > max(
        0.4, brute_force.modularity(adjacency, top_contract_by_wallet)
    )


def test_detects_communities_within_single_collection(spark):
    cliques = [[f"{clique}{member}" for member in range(6)] for clique in "abc"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [("a1", "b1"), ("b2", "c2"), ("solo", "solo"), ("lone", None)]
    rows = [trade("2024-01-01", *edge) for edge in edges]
    Random(1).shuffle(rows)
    communities_df = communities.wallet_communities(
        create_input_df(spark, "trades", rows)
    )
    assert collect_sorted_rows(communities_df) == [
        (member, clique[0], 6) for clique in cliques for member in clique
    ]


def test_merges_adjacent_cliques_to_exceed_collection_baseline(spark):
    cliques = [[f"{clique:02}{member}" for member in "abcd"] for clique in range(40)]
    rows = [
        trade("2024-01-01", *edge, contract=clique[0])
        for clique, next_clique in zip(cliques, cliques[1:] + cliques)
        for edge in [*combinations(clique, 2), (clique[3], next_clique[0])]
    ]
    communities_df = communities.wallet_communities(
        create_input_df(spark, "trades", rows)
    )
    adjacency = brute_force.neighbours(rows)
    clique_by_wallet = {w: clique[0] for clique in cliques for w in clique}
    modularity = brute_force.modularity(
        adjacency, dict(collect_sorted_rows(communities_df, "address", "community_id"))
    )
    assert modularity > brute_force.modularity(adjacency, clique_by_wallet) + 0.03


@pytest.mark.parametrize(
    "query",
    [
        rings.query_wash_rings,
        structure.query_blacklist_distance,
        structure.query_trading_core,
    ],
)
def test_long_chains_and_high_degree_hub_converge_in_few_iterations(
    spark, tmp_path, monkeypatch, query
):
    chain, ring, band = (
        [f"{prefix}{number:03}" for number in range(400)] for prefix in "crb"
    )
    edges = [
        *pairwise(["hub", *chain]),
        *pairwise([*ring, ring[0]]),
        *combinations(band[:7], 2),
    ]
    edges += [("hub", f"leaf{number}") for number in range(2000)]
    # In this degree-6 band graph, k-core peeling removes one wallet at a time from the low-degree end.
    edges += [edge for offset in (1, 2, 3) for edge in zip(band, band[offset:])]
    trades = [trade("2024-01-01", *edge) for edge in edges] * 2
    data_dir = write_tables(tmp_path, trades=trades, blacklist=listed("leaf7", "c300"))
    write_calls = []
    original_write = lineage.write_working_copy
    monkeypatch.setattr(
        lineage,
        "write_working_copy",
        lambda df: write_calls.append(1) or original_write(df),
    )
    assert_matches_brute_force(query(spark, data_dir), query, data_dir)
    assert len(write_calls) < 30
