"""Test compaction of multi-file day partitions where file boundaries split rows with equal timestamps."""

from spyhop.sources.trade_table import TradeTable
from tests.builders import create_input_df, trade
from tests.compare import collect_sorted_rows


def test_files_are_full_when_boundaries_split_equal_timestamps(spark, warehouse):
    minutes = [0, 1, 2, 3, 4, *[5] * 10, 6, 7, 7, 8, 9, 9, 10]
    rows = [
        trade(f"2024-01-01 10:{minute:02}", "a", "b", usd)
        for usd, minute in enumerate(minutes)
    ]
    trades_df = create_input_df(spark, "trades", rows)
    table = TradeTable(spark, f"{warehouse}/trades")
    table.append_by_load_time(trades_df)
    table.compact(max_rows_per_file=4)
    assert collect_sorted_rows(table.layout(), "rows", "files", "largest") == [
        (22, 6, 4)
    ]
    assert collect_sorted_rows(table.read(), *trades_df.columns) == collect_sorted_rows(
        trades_df
    )
