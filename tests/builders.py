"""Builders for small test input tables. All wallets, credentials and responses are synthetic."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spyhop.schemas import INPUT_TABLES


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a point chosen by the test."""


def at(moment: str | datetime) -> datetime:
    """Parse a string such as ``2024-01-31 12:00`` as UTC. Datetimes are returned unchanged."""
    return (
        datetime.fromisoformat(moment).replace(tzinfo=UTC)
        if isinstance(moment, str)
        else moment
    )


def trade(
    time: str | datetime, seller, buyer, usd=10.0, token="1", contract="c", **overrides
) -> dict:
    """Build a ``trades`` row, loaded on time by default."""
    time = at(time)
    return {
        "block_time": time,
        "number_of_items": 1,
        "amount_original": 1.0,
        "amount_usd": usd if usd is None else float(usd),
        "token_id": token,
        "buyer": buyer,
        "market": "stall",
        "trade_category": "buy",
        "trade_type": "single",
        "seller": seller,
        "blockchain": "chain",
        "currency_symbol": "COIN",
        "nft_contract_address": contract,
        "loaded_at": time.replace(hour=0, minute=40, second=0, microsecond=0)
        + timedelta(days=1),
        **overrides,
    }


def feed_row(
    time: str = "2024-04-01 12:00:00", without: Sequence[str] = (), **overrides
) -> dict:
    """Build a trade feed row with every field except those named in ``without``."""
    row = trade("2024-04-01", "a", "b")
    row |= {
        "block_time": f"{time}.000 UTC",
        "block_number": 7,
        "collection": "Owls",
        **overrides,
    }
    return {
        name: value
        for name, value in row.items()
        if name not in ("loaded_at", *without)
    }


def response(
    response_id: int, rows=(), datapoints=1000, fetched="2024-04-02", **overrides
) -> dict:
    """Build a ``trade_responses`` row for a successful request."""
    result = {"rows": list(rows), "metadata": {"datapoint_count": datapoints}}
    return {
        "response_id": response_id,
        "address": "key_a",
        "fetched_at": at(fetched),
        "status": 200,
        "body": json.dumps({"result": result}),
        **overrides,
    }


def collection(address: str = "c", **overrides) -> dict:
    """Build a collection entry for a holdings page."""
    return {
        "name": "Owls",
        "contract": {"address": address},
        "totalBalance": "1",
        **overrides,
    }


def holding_page(
    owner, page_no, collections, cursor=None, run="2024-04-01 03:00", **overrides
) -> dict:
    """Build a ``holding_pages`` row."""
    body = json.dumps({"collections": collections, "pageKey": cursor})
    return {
        "owner_address": owner,
        "run_ts": at(run),
        "page_no": page_no,
        "body": body,
        **overrides,
    }


def owner_page(
    contract, page_no, owners, cursor=None, run="2024-04-01 04:00", **overrides
) -> dict:
    """Build an ``owner_pages`` row, using the alternative cursor field name ``page_key``."""
    body = json.dumps({"owners": owners, "page_key": cursor})
    return {
        "contract": contract,
        "run_ts": at(run),
        "page_no": page_no,
        "body": body,
        **overrides,
    }


def holding(
    owner, contract, time="2024-03-01 03:00", balance=1.0, floor=None, **overrides
) -> dict:
    """Build a ``holding_history`` row."""
    return {
        "owner_address": owner,
        "side": "buyer",
        "contract": json.dumps({"address": contract}),
        "opensea_floor_price": json.dumps({"floorPrice": floor}),
        "total_balance": balance,
        "data_created_at": at(time),
        **overrides,
    }


def listed(*wallets: str | None, on: date = date(2023, 12, 1)) -> list[dict]:
    """Build a ``blacklist`` row for each wallet."""
    return [{"participant": wallet, "written_date": on} for wallet in wallets]


def _to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_file(path: Path, table_name: str, rows: Sequence[dict]) -> str:
    """Write ``rows`` to a single Parquet file with the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written with no rows."""
    for table_name in INPUT_TABLES:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, for computing expected results in Python."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def inject_crash_once(
    monkeypatch, target, method: str, predicate=lambda *args: True
) -> None:
    """Patch ``method`` to raise :class:`SimulatedCrash` on the first call matching ``predicate``."""
    original = getattr(target, method)
    crash_pending = [True]

    def wrapper(*args, **kwargs):
        if crash_pending and predicate(*args):
            crash_pending.clear()
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)
