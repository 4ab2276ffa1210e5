"""Test the CLI commands end to end, starting from an empty warehouse."""

from pathlib import Path

import pytest

from spyhop.catalog import discover_queries
from spyhop.cli import main
from spyhop.plans.whales import get_whales_table
from spyhop.streaming.alerts import blacklisted_trades_table
from tests import builders
from tests.compare import collect_sorted_rows


@pytest.fixture
def data_dir(tmp_path) -> str:
    wash_trade = builders.trade("2024-04-01", "x", "y")
    return builders.write_tables(
        tmp_path / "data",
        trades=[wash_trade, wash_trade],
        trade_responses=[builders.response(1, [builders.feed_row()])],
        holding_pages=[
            builders.holding_page("a", 0, [builders.collection()], run="2024-04-02")
        ],
        owner_pages=[builders.owner_page("c", 0, ["a"])],
        tracked_contracts=[{"contract": "c"}],
        blacklist=builders.listed("x"),
    )


def test_stream_requires_its_input_tables(spark, data_dir, warehouse):
    stream_args = ["stream", "blacklisted-trades", "--warehouse", warehouse]
    stream_args += ["--landing", f"{data_dir}/trades*.parquet"]
    with pytest.raises(SystemExit, match="--blacklist"):
        main(stream_args)
    main([*stream_args, "--blacklist", f"{data_dir}/blacklist.parquet"])
    assert blacklisted_trades_table(spark, warehouse).read().count() == 2


def test_lists_queries_and_writes_query_output(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    output_path = str(Path(tmp_path, "result"))
    main(["query", "first_flagged_date", "--data", data_dir, "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path), "participant") == [
        ("x",),
        ("y",),
    ]


def test_job_fails_when_input_table_is_missing(spark, data_dir, warehouse):
    with pytest.raises(FileNotFoundError, match="trades"):
        main(["wash-pairs", "--months", "2024-04", "--warehouse", warehouse])
    main(
        ["backfill", "--trades", f"{data_dir}/trades.parquet", "--warehouse", warehouse]
    )
    with pytest.raises(FileNotFoundError, match="blacklist"):
        main(["whales", "--days", "2024-04-01", "--warehouse", warehouse])


def test_compact_prints_superseded_directories(spark, data_dir, warehouse, capsys):
    responses_path = f"{data_dir}/trade_responses.parquet"
    main(
        ["backfill", "--trades", f"{data_dir}/trades.parquet", "--warehouse", warehouse]
    )
    main(["screen", "--trade-responses", responses_path, "--warehouse", warehouse])
    main(["compact", "--days", "2024-04-01", "--warehouse", warehouse])
    printed_paths = capsys.readouterr().out.split()
    assert [Path(path).name for path in printed_paths] == ["load_id=0", "load_id=1"]
