"""Tests for skewed joins: a hot key with a third of the rows is spread over tasks, matched or not."""

import pytest
from pyspark.sql.functions import assert_true, col, lit, when

from spyhop.operators.blacklist import drop_blacklisted, flag_blacklisted
from spyhop.scale.joins import MAX_BROADCAST_ROWS_SETTING, join_lookup
from tests.builders import settings
from tests.compare import largest_partition, collect_sorted_rows

ROW_COUNT = 6000


@pytest.mark.parametrize(
    ("hot_key", "how"),
    [(2, "inner"), (2, "left"), (-1, "left"), (-1, "left_anti"), (None, "left")],
)
def test_join_lookup_spreads_hot_key_across_partitions(spark, many_tasks, hot_key, how):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = spark.range(ROW_COUNT).withColumn("key", join_key)
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS value")

    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert largest_partition(joined_df) < 2 * ROW_COUNT / many_tasks


@pytest.mark.parametrize("hot_wallet", ["2", "unlisted", None])
def test_large_blacklist_join_spreads_hot_wallet_across_partitions(
    spark, many_tasks, hot_wallet
):
    wallet = col("id").cast("string")
    seller = when(col("id") % 3 == 0, lit(hot_wallet)).otherwise(wallet)
    trades_df = spark.range(ROW_COUNT).select(
        wallet.alias("buyer"), seller.alias("seller")
    )
    blacklist_df = spark.range(2, ROW_COUNT, 10).select(wallet.alias("participant"))
    blacklisted = {participant for (participant,) in collect_sorted_rows(blacklist_df)}

    flagged_df = flag_blacklisted(trades_df, blacklist_df, "seller", count_in=trades_df)
    filtered_df = drop_blacklisted(
        trades_df, blacklist_df, "buyer", "seller", count_in=trades_df
    )

    assert collect_sorted_rows(flagged_df) == [
        (*row, row[1] in blacklisted) for row in collect_sorted_rows(trades_df)
    ]
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(trades_df) if blacklisted.isdisjoint(row)
    ]
    assert (
        max(map(largest_partition, (flagged_df, filtered_df)))
        < 2 * ROW_COUNT / many_tasks
    )


def test_wide_lookup_is_not_broadcast_despite_low_row_count(spark, many_tasks):
    df = spark.range(ROW_COUNT)
    lookup_df = spark.range(3).withColumn("value", lit("wide"))
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: "100"}):
        joined_df = join_lookup(df, lookup_df, ["id"], "left", is_narrow=False)
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_count_in_avoids_evaluating_input_to_count_keys(spark, many_tasks):
    keys_df = spark.range(ROW_COUNT).selectExpr("id % 2 AS key")
    failing_df = keys_df.filter(assert_true(col("key") < 0).isNull())
    lookup_df = spark.range(1).toDF("key")
    assert join_lookup(failing_df, lookup_df, ["key"], count_in=keys_df).columns == [
        "key"
    ]
