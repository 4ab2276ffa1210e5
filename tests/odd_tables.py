"""Generate a small market dataset of edge cases. All data, including malformed rows, is synthetic."""

import json
from datetime import date, timedelta
from random import Random

from spyhop.schemas import FEED_ROW, TRADE
from tests.builders import (
    at,
    collection,
    feed_row,
    holding,
    holding_page,
    listed,
    owner_page,
    response,
    trade,
)

FREQUENT_WALLETS = [
    "w0",
    "w1",
    "w2",
    "w3",
    "w4",
    "w5",
    "w6",
    "W1",
    "w2 ",
    "",
    "wé",
    "w😀",
    "wｚ",
]
BACKGROUND_WALLETS = [f"x{number:03}" for number in range(140)]
CONTRACTS = ["c0", "c0", "c0", "c1", "c2", "C1", ""]
PRICES = [0, 0.1, 0.2, 0.3, 1, 10, 10, 10, 10, 12.3456789, 100, 2500.5, None]
# There are no trades on January 1, and March 10 is a daylight saving time transition in New York.
DAYS = [
    "01-30",
    "01-31",
    "02-01",
    "02-02",
    "02-08",
    "02-29",
    "03-01",
    "03-02",
    "03-09",
    "03-10",
]
RUN_TIMESTAMPS = ["2024-03-02 03:00:00.000123", "2024-03-10 02:30", "2024-03-10 09:00"]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _trades(rng: Random) -> list[dict]:
    def generate_timestamp(day: str | None = None):
        # Use few distinct offsets so that ties and gaps exactly at a rule's threshold are common.
        minutes = rng.choice([0, 0, 10, 20, 30, 41, 300, 1439])
        return at(f"2024-{day or rng.choice(DAYS)}") + timedelta(minutes=minutes)

    def generate_trade(
        seller: str, buyer: str, day: str | None = None, **overrides
    ) -> dict:
        random_fields = {
            "usd": rng.choice(PRICES),
            "token": rng.choice(["1", "2", "3", "", "9" * 78]),
            "contract": rng.choice(CONTRACTS),
            "number_of_items": rng.choice([1, 1, 1, 1, 1, 0, 2, 3]),
            "amount_original": rng.choice([0.0, 0.5, 2.0]),
            "market": rng.choice(["stall", "stall", "Stall", "hall", ""]),
            "blockchain": rng.choice(["chain", "chain", "side"]),
            "currency_symbol": rng.choice(["COIN", "COIN", "GEM"]),
        }
        row = trade(generate_timestamp(day), seller, buyer, **random_fields | overrides)
        if rng.random() < 0.15:
            row[rng.choice(TRADE.names[1:])] = None
        if rng.random() < 0.15:
            delay = rng.choice([timedelta(hours=25, minutes=45), timedelta(hours=72)])
            row["loaded_at"] = row["block_time"] + delay * rng.choice([1, 1, 9])
        return row

    rows = [generate_trade(*rng.choices(FREQUENT_WALLETS, k=2)) for _ in range(330)]
    rows += [
        generate_trade(wallet, rng.choice(BACKGROUND_WALLETS), "03-09")
        for wallet in BACKGROUND_WALLETS
    ]
    rows += [
        generate_trade(*rng.sample(["w0", "w5"], 2), token="1", contract="c0")
        for _ in range(240)
    ]
    rows += [trade("2024-02-01", None, None)] * 2 + [
        trade("2024-02-02", "alone", None)
    ] * 2
    replayed_rows = [
        row | {"loaded_at": at("2024-05-01")} for row in rng.sample(rows, 25)
    ]
    return _with_duplicates(rng, rows + replayed_rows)


def _generate_responses(rng: Random) -> list[dict]:
    def generate_feed_row() -> dict:
        overrides = rng.choice(
            [{}] * 8
            + [
                {rng.choice(FEED_ROW.names): None},
                {"without": [rng.choice(FEED_ROW.names)]},
            ]
            + [
                {"amount_usd": float("nan")},
                {"block_time": "pending"},
                {"number_of_items": "two"},
            ]
            + [{"token_id": 10**77 + 1}, {"market": ""}]
        )
        parties = dict(zip(("seller", "buyer"), rng.choices(BACKGROUND_WALLETS, k=2)))
        day = rng.choice(["03-10", "04-01", "04-01", "04-02"])
        return feed_row(
            f"2024-{day} {rng.randrange(24):02}:30:00", **parties | overrides
        )

    def generate_response(response_id: int, rows: list[dict], **kwargs) -> dict:
        return response(
            response_id,
            rows,
            datapoints=rng.choice([0, 500, 1500, 2500, 2501, 40_000, None]),
            fetched=rng.choice(["2024-04-02 00:40", "2024-04-02 23:59", "2024-04-04"]),
            address=rng.choice(["key_a", "key_a", "key_b", "key_null", "key_unknown"]),
            **kwargs,
        )

    rows = [
        generate_response(
            90 - n, [generate_feed_row() for _ in range(rng.randrange(6))]
        )
        for n in range(36)
    ]
    valid_body = generate_response(0, [feed_row()])["body"]
    # The malformed bodies and the credential IDs are synthetic test data.
    bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body[:60],
        "{}",
        "[]",
        '{"result": {"rows": 5}}',
    ]
    bodies += [json.dumps(json.loads(valid_body), indent=2), valid_body, valid_body]
    rows += [generate_response(100 + n, [], body=body) for n, body in enumerate(bodies)]
    rows += [
        generate_response(200, [feed_row()], status=429),
        generate_response(201, [feed_row()], status=None),
    ]
    rows += [
        generate_response(202, [feed_row(without=["seller"])] * 2),
        generate_response(203, [None, 5, feed_row()]),
    ]
    return _with_duplicates(rng, rows)


def _generate_page_chains(
    rng: Random, keys: list[str], make_page, make_element
) -> list[dict]:
    long_chain_with_orphan = ["p1", "p2", "p3", "p4", "p5", None, "p9"]
    cursor_chains = [[None]] * 4 + [[""], ["p1", None], long_chain_with_orphan] * 2
    cursor_chains += [["p1", "p1", "p2"], ["p1", "p2"], ["p1", "p2", "p1", None]]
    rows = []
    for key in keys:
        for run_timestamp in RUN_TIMESTAMPS:
            for page_no, cursor in enumerate(rng.choice(cursor_chains)):
                elements = [make_element() for _ in range(rng.randrange(4))]
                row = make_page(key, page_no, elements, cursor, run_timestamp)
                malformed_bodies = [
                    None,
                    row["body"][:-2],
                    '{"error": {}}',
                    json.dumps({"pageKey": cursor}),
                ]
                if rng.random() < 0.1:
                    row["body"] = rng.choice(malformed_bodies)
                if rng.random() < 0.95:
                    rows.append(row)
    return _with_duplicates(rng, rows)


def _generate_collection(rng: Random) -> dict:
    fields = {
        "name": rng.choice(['Owls "rare"\n', "Füchse 😀", "", None]),
        "openSea": rng.choice([{"floorPrice": 80.0}, {"floorPrice": 1.25e7}, {}, None]),
        "totalBalance": rng.choice(
            ["3", " 7 ", "1e3", "-2", "1.5", "0x1f", "1d", "NaN", ""]
        ),
        "numDistinctTokensOwned": rng.choice(["1", "1,200", "n/a", None]),
        "isSpam": rng.choice([True, False, None]),
        "displayNft": {"tokenId": rng.choice(["7", 10**77 + 1])},
        "contract": rng.choice([None, {"symbol": "NONE"}, {"address": "c1"}]),
        "bannerImageUrl": "https://img.example/wide.png",
        "verified": rng.choice([True, None]),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.6
    }
    return collection(rng.choice(CONTRACTS), **sampled_fields)


def _history(rng: Random) -> list[dict]:
    contracts = ["c0", "c1", "c2", "C1", ""] + [f"k{number}" for number in range(9)]
    portfolios = {
        wallet: rng.sample(contracts, rng.randint(1, 11)) for wallet in FREQUENT_WALLETS
    }
    portfolios |= {
        "all": contracts,
        **dict.fromkeys(["twin1", "twin2", "twin3"], contracts[:7]),
    }
    portfolios |= {"seven_tenths": contracts[:10]}
    timestamps = [
        "2024-01-31",
        "2024-02-28 03:00",
        "2024-02-28 09:00",
        "2024-03-01",
        "2024-03-09 00:10",
    ]
    rows = [
        holding(
            wallet,
            contract,
            timestamp,
            balance=rng.choice([None, 0.0, 1.0, 1.0, 2.0, -2.0]),
            floor=rng.choice([None, 0, 10.0, 10.0, 25.5]),
            side=rng.choice(["buyer", "seller"]),
            is_spam=rng.choice([False] * 6 + [None, True]),
            collection_name=rng.choice(["Owls"] * 8 + ["Öwls", None]),
        )
        for wallet, portfolio in portfolios.items()
        for contract in [*portfolio, None]
        for timestamp in rng.sample(timestamps, 2)
    ]
    malformed_rows = [
        holding("w0", "c0") | {"contract": text} for text in (None, "{}", '{"addr')
    ]
    return _with_duplicates(rng, rows + malformed_rows)
