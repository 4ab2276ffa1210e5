"""Brute-force Python reference implementations of the queries that SQL cannot express."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import pairwise
from math import log
from statistics import fmean

import numpy as np


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def month(row: dict):
    return row["block_time"].date().replace(day=1)


def token(row: dict) -> tuple:
    return row["nft_contract_address"], row["token_id"]


def parties(row: dict) -> tuple:
    return row["seller"], row["buyer"]


def sum_usd(rows: Iterable[dict]) -> float:
    return float(sum(row["amount_usd"] or 0 for row in rows))


def filter_identified_trades(trades: list[dict]) -> list[dict]:
    return [row for row in trades if None not in (*token(row), *parties(row))]


def filter_two_party_trades(trades: list[dict]) -> list[dict]:
    return [
        row
        for row in trades
        if None not in parties(row) and row["seller"] != row["buyer"]
    ]


def neighbours(trades: list[dict]) -> dict[str, set]:
    adjacency = defaultdict(set)
    for seller, buyer in map(parties, filter_two_party_trades(trades)):
        adjacency[seller].add(buyer)
        adjacency[buyer].add(seller)
    return dict(adjacency)


def compute_distances(source, adjacency: dict) -> dict:
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def wash_groups(trades: list[dict]) -> list[list[dict]]:
    groups = group_by(
        filter_identified_trades(trades),
        lambda r: (month(r), token(r), *sorted(parties(r))),
    )
    return [rows for rows in groups.values() if len(rows) > 1]


def wash_rings(trades: list[dict], _listed: set) -> Iterable[tuple]:
    wash_trades = [row for rows in wash_groups(trades) for row in rows]
    adjacency = neighbours(wash_trades)
    for wallet in {wallet for row in wash_trades for wallet in parties(row)}:
        ring = compute_distances(wallet, adjacency)
        ring_trades = [row for row in wash_trades if row["buyer"] in ring]
        yield wallet, min(ring), len(ring), len(ring_trades), sum_usd(ring_trades)


def blacklist_distance(trades: list[dict], listed: set) -> Iterable[tuple]:
    adjacency = neighbours(trades)
    distances = {source: compute_distances(source, adjacency) for source in listed}
    for wallet in {wallet for row in trades for wallet in parties(row)} - {None}:
        candidates = [
            (hops[wallet], source)
            for source, hops in distances.items()
            if wallet in hops
        ]
        yield wallet, *min(candidates, default=(None, None))


def trading_core(trades: list[dict], listed: set) -> Iterable[tuple]:
    adjacency = neighbours(trades)
    core = set(adjacency)
    while low_degree := {
        wallet for wallet in core if len(adjacency[wallet] & core) < 5
    }:
        core -= low_degree
    return [(w, len(adjacency[w]), len(adjacency[w] & core), w in listed) for w in core]


def wallet_pagerank(trades: list[dict], listed: set) -> Iterable[tuple]:
    edges = [
        r
        for r in filter_two_party_trades(trades)
        if r["amount_usd"] and not listed & {*parties(r)}
    ]
    out_weights = {
        buyer: sum_usd(rows)
        for buyer, rows in group_by(edges, lambda r: r["buyer"]).items()
    }
    wallets = {wallet for row in edges for wallet in parties(row)}
    scores = {wallet: 1 / len(wallets) for wallet in wallets}
    for _ in range(20):
        dangling_mass = sum(scores[wallet] for wallet in wallets - out_weights.keys())
        contributions = {wallet: dangling_mass / len(wallets) for wallet in wallets}
        for row in edges:
            seller, buyer = parties(row)
            contributions[seller] += (
                scores[buyer] * row["amount_usd"] / out_weights[buyer]
            )
        scores = {
            wallet: 0.15 / len(wallets) + 0.85 * contributions[wallet]
            for wallet in wallets
        }
    return scores.items()


def _buyers_by_seller(rows: list[dict]) -> dict[str, set]:
    by_seller = group_by(rows, lambda row: row["seller"])
    return {
        seller: {row["buyer"] for row in sales} for seller, sales in by_seller.items()
    }


def token_trading_loops(trades: list[dict], _listed: set) -> Iterable[tuple]:
    groups = group_by(
        filter_two_party_trades(filter_identified_trades(trades)),
        lambda row: (month(row), *token(row)),
    )
    for key, rows in groups.items():
        successors = _buyers_by_seller(rows)
        reachable = {
            wallet: compute_distances(wallet, successors) for wallet in successors
        }
        components = {
            frozenset(v for v in reachable[w] if w in reachable.get(v, ()))
            for w in reachable
        }
        for component in components:
            if loop_trades := [row for row in rows if {*parties(row)} <= component]:
                yield *key, min(component), len(component), len(loop_trades), sum_usd(
                    loop_trades
                )


def three_wallet_cycles(trades: list[dict], _listed: set) -> Iterable[tuple]:
    groups = group_by(
        filter_two_party_trades(filter_identified_trades(trades)),
        lambda row: (month(row), token(row)[0]),
    )
    for key, rows in groups.items():
        edges = group_by(rows, parties)
        successors = _buyers_by_seller(rows)
        for a, b in edges:
            for c in successors.get(b, ()):
                if (c, a) in edges and a < min(b, c):
                    cycle_edges = edges[a, b], edges[b, c], edges[c, a]
                    shared_tokens = set.intersection(
                        *[set(map(token, edge)) for edge in cycle_edges]
                    )
                    sales = [row for edge in cycle_edges for row in edge]
                    yield *key, a, b, c, len(sales), sum_usd(sales), len(shared_tokens)


def modularity(adjacency: dict[str, set], community: dict) -> float:
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[w] == community[v] for w in adjacency for v in adjacency[w]
    )
    volumes = Counter(
        community[wallet] for wallet in adjacency for _ in adjacency[wallet]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def wallet_realized_gains(trades: list[dict], _listed: set) -> Iterable[tuple]:
    events = sorted(
        (
            row["block_time"],
            side,
            row["amount_usd"],
            row["number_of_items"],
            row[side],
            token(row),
        )
        for row in filter_two_party_trades(filter_identified_trades(trades))
        if row["amount_usd"] is not None and (row["number_of_items"] or 0) > 0
        for side in ("buyer", "seller")
    )
    lots_by_position = defaultdict(deque)
    totals_by_wallet = defaultdict(Counter)
    for _, side, usd, units, wallet, token_key in events:
        open_lots, totals = (
            lots_by_position[wallet, token_key],
            totals_by_wallet[wallet],
        )
        for _ in range(units):
            if side == "buyer":
                open_lots.append(usd / units)
                totals.update(open=1)
            elif open_lots:
                totals.update(
                    matched=1, open=-1, proceeds=usd / units, cost=open_lots.popleft()
                )
            else:
                totals.update(unmatched=1)
    for wallet, totals in totals_by_wallet.items():
        if totals["matched"]:
            metrics = [
                totals[name]
                for name in ("matched", "unmatched", "open", "proceeds", "cost")
            ]
            yield wallet, *metrics, (
                totals["proceeds"] / totals["cost"] if totals["cost"] else None
            )


def repeat_sales_index(trades: list[dict], listed: set) -> Iterable[tuple]:
    def get_week_start(row: dict):
        return row["block_time"].date() - timedelta(days=row["block_time"].weekday())

    eligible_trades = [
        row
        for row in trades
        if None not in (row["blockchain"], *token(row)) and not listed & {*parties(row)}
        if row["number_of_items"] == 1 and row["amount_usd"]
    ]
    for chain, sales in group_by(
        eligible_trades, lambda row: row["blockchain"]
    ).items():
        pairs, adjacency = [], defaultdict(list)
        for rows in group_by(sales, token).values():
            by_week = group_by(rows, get_week_start)
            mean_log_price = {
                w: fmean(log(row["amount_usd"]) for row in by_week[w]) for w in by_week
            }
            for earlier, later in pairwise(sorted(mean_log_price)):
                pairs.append(
                    (earlier, later, mean_log_price[later] - mean_log_price[earlier])
                )
                adjacency[earlier].append(later)
                adjacency[later].append(earlier)
        if pairs:
            weeks = sorted(compute_distances(min(adjacency), adjacency))
            design_matrix = [
                [(w == end) - (w == start) for w in weeks[1:]]
                for start, end, _ in pairs
            ]
            coefficients = np.linalg.lstsq(
                np.array(design_matrix), [log_return for *_, log_return in pairs]
            )[0]
            for w, log_index in zip(weeks, [0, *coefficients]):
                yield chain, w, float(100 * np.exp(log_index)), len(adjacency[w])
