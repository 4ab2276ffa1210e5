"""Tests for top-k ranking of groups with far more than k rows."""

from pyspark.sql.functions import least

from spyhop.scale import ranking
from tests.compare import collect_sorted_rows


def test_top_k_of_large_groups_is_exact_without_full_sort(spark, monkeypatch):
    df = spark.range(12_010).selectExpr(
        "if(id < 10, -1, id % 3) AS day",
        "string(id) AS address",
        "cast(id * 7919 % 101 - 50 AS decimal(38,6)) AS bought",
        "cast(if(id % 1999 = 0, id, 0) AS decimal(38,6)) AS sold",
    )
    score_cols = {"bought_rank": "bought", "sold_rank": "sold"}
    expected_df = ranking.rank_all(df, ["day"], "address", score_cols).filter(
        least(*score_cols) <= 5
    )
    monkeypatch.delattr(ranking, "OrderedGroups")
    assert collect_sorted_rows(
        ranking.top_k_by_any_score(df, ["day"], "address", score_cols, 5)
    ) == collect_sorted_rows(expected_df)
