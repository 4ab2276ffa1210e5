"""Tests that the skew-handling utilities return exact results and split hot groups."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from spyhop.scale import ordered
from spyhop.scale.asof import join_latest, join_next
from spyhop.scale.joins import GroupAggregates, join_in_blocks, prune_singleton_groups
from spyhop.scale.ranking import top_k_by_any_score, rank_all
from spyhop.scale.skew import split_hot_groups
from spyhop.session import get_shared_dir
from tests.builders import at
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (group, member, x, y) rows with many tied scores, about half in one hot group."""
    rng = Random(3)
    groups = ["hot"] * 6 + ["warm", "warm", "", None, "a", "b"]
    rows = [
        (rng.choice(groups), member, rng.randint(-3, 3), rng.randrange(2))
        for member in range(300)
    ]
    return rows + [("single", 999, 0, 0)]


def create_df(spark, rows):
    return spark.createDataFrame(
        rows, "g string, member long, x long, y long"
    ).repartition(3)


def group_sorted_rows(rows, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), sort_key(row)))
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


@pytest.mark.usefixtures("at_any_size")
def test_window_functions_match_python_reference(spark, skewed):
    x = col("x")
    result_df = (
        ordered.order_within_groups(
            create_df(spark, skewed), ["g"], [desc("y"), "member"]
        )
        .add(
            nth=ordered.row_number(),
            so_far=ordered.running_sum(x),
            in_all=ordered.group_sum(x),
            last_three=ordered.last_preceding_value(when(x == 3, col("member"))),
            following=ordered.lead_struct("member"),
        )
        .add(
            high=ordered.preceding_max(col("so_far")),
            peak=ordered.group_max(col("so_far")),
        )
        .rows()
        .withColumn("following", col("following.member"))
    )
    expected = []
    for rows in group_sorted_rows(skewed, lambda row: (-row[3], row[1])):
        running_sums = list(accumulate(row[2] for row in rows))
        for i, row in enumerate(rows):
            preceding_matches = [None] + [
                prev_row[1] for prev_row in rows[:i] if prev_row[2] == 3
            ]
            next_member = rows[i + 1][1] if i + 1 < len(rows) else None
            preceding_max = max(running_sums[:i], default=None)
            window_values = (
                i + 1,
                running_sums[i],
                running_sums[-1],
                preceding_matches[-1],
                next_member,
                preceding_max,
                max(running_sums),
            )
            expected.append(row + window_values)
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.usefixtures("at_any_size")
def test_rank_all_and_top_k_match_full_sort(spark, skewed):
    rows = [row for row in skewed if row[0] is not None]
    x_rank, y_rank = (
        {
            row: rank
            for group_rows in group_sorted_rows(
                rows, lambda row: (-row[score_index], row[1])
            )
            for rank, row in enumerate(group_rows, start=1)
        }
        for score_index in (2, 3)
    )
    expected = [(*row, x_rank[row], y_rank[row]) for row in rows]
    args = create_df(spark, rows), ["g"], "member", {"x_rank": "x", "y_rank": "y"}
    assert_same_rows(collect_sorted_rows(rank_all(*args)), expected)
    for k in (1, 8):
        assert_same_rows(
            collect_sorted_rows(top_k_by_any_score(*args, k)),
            [r for r in expected if min(r[4:]) <= k],
        )


def test_group_is_hot_only_above_per_task_threshold(spark):
    df = spark.range(90_000).withColumn("g", when(col("id") < 60_000, col("id")))
    regular_df, hot_df = split_hot_groups(df, ["g"])
    assert (regular_df.count(), hot_df.count()) == (60_000, 30_000)
    assert split_hot_groups(df, ["id"])[1] is None


def test_hot_group_of_duplicate_rows_is_partitioned_evenly(spark):
    duplicates_df = spark.range(80_000, numPartitions=8).select(
        lit("a").alias("g"), lit(1).alias("x")
    )
    numbered_df = (
        ordered.order_within_groups(duplicates_df, ["g"], ["x"])
        .add(nth=ordered.row_number())
        .rows()
    )
    result = numbered_df.withColumn("task", spark_partition_id()).toArrow()
    assert sorted(result["nth"].to_pylist()) == list(range(1, 80_001))
    assert max(Counter(result["task"].to_pylist()).values()) <= 30_000


@pytest.mark.usefixtures("at_any_size")
def test_decimals_beyond_double_precision_rank_exactly(spark):
    amounts = ["0", "0", "0.000001", "90000000000000", "90000000000000.000001"]
    rows = [("day", member, Decimal(amount)) for member, amount in enumerate(amounts)]
    totals_df = spark.createDataFrame(rows, "g string, member long, usd decimal(38, 6)")
    top_k_df = top_k_by_any_score(totals_df, ["g"], "member", {"place": "usd"}, 4)
    assert collect_sorted_rows(top_k_df, "place", "member") == [
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 0),
    ]


@pytest.mark.usefixtures("at_any_size")
def test_medians_are_exact(spark):
    values = {"odd": [5, 1, 1, 9, 7], "even": [4, 1, 2, 2, 3, 10], "one": [3]}
    df = spark.createDataFrame(
        [(g, v) for g in values for v in values[g]], "g string, v long"
    )
    medians_df = (
        ordered.flag_median_rows(df, ["g"], "v")
        .groupBy("g")
        .agg(ordered.median_of_flagged_rows("v"))
    )
    assert dict(medians_df.collect()) == {"odd": 5, "even": 2.5, "one": 3}


@pytest.mark.usefixtures("at_any_size")
def test_asof_joins_respect_time_bounds(spark):
    def create_events_df(key, *hour_offsets):
        rows = [
            (key, at("2024-03-10") + timedelta(hours=offset), offset)
            for offset in hour_offsets
        ]
        return spark.createDataFrame(rows, "key string, time timestamp, hour long")

    left_df = create_events_df("a", -1, 0, 2, 3, 4, 6).unionByName(
        create_events_df(None, 7)
    )
    right_df = create_events_df("a", 0, 6).unionByName(create_events_df("b", 3))

    def collect_matched_hours(join_fn) -> list:
        joined_df = join_fn(left_df, right_df, ["key"], "time", timedelta(hours=2))
        return [
            match
            for _, match in collect_sorted_rows(
                joined_df.select("hour", col("match")["hour"])
            )
        ]

    assert collect_matched_hours(join_latest) == [None, 0, 0, None, None, 6, None]
    assert collect_matched_hours(join_next) == [0, None, None, None, 6, None, None]


def test_hot_key_of_duplicate_rows_is_salted(spark):
    df = spark.range(90_000, numPartitions=12).select(
        greatest("id", lit(60_000)).alias("k")
    )
    group_counts = GroupAggregates(
        df.groupBy("k").count(), ["k"], "count", allow_broadcast=False
    )
    salted_counts_df = group_counts.scatter(df).groupBy(*group_counts.join_keys).count()
    assert salted_counts_df.agg(F.max("count")).first()[0] <= 30_000
    assert dict(group_counts.join(df).groupBy("count").agg(count("*")).collect()) == {
        60_001: 60_001,
        1: 29_999,
    }


def test_block_join_returns_each_match_exactly_once(spark):
    df = spark.range(700).withColumn("key", lit("a"))
    joined_df = join_in_blocks(df, df.withColumnRenamed("id", "other"), "key")
    assert joined_df.agg(count("*"), count_distinct("id", "other")).first() == (
        490_000,
        490_000,
    )


def test_prune_singleton_groups_keeps_rows_with_duplicate_keys(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",), ("b",)], "key string")
    assert collect_sorted_rows(prune_singleton_groups(df, ["key"])) == [
        (None,),
        (None,),
        ("b",),
        ("b",),
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
