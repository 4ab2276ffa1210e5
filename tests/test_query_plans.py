"""Tests for physical plan properties that determine whether a job scales."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql.functions import signum
from spyhop.operators.wash import query_filter_pair_month
from spyhop.plans.ingest import TradeWarehouse
from spyhop.reports.prices import query_collection_daily_candles
from spyhop.reports.whales import query_collection_top_traders
from spyhop.scale.joins import GroupAggregates, join_in_blocks


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_replicated_side_of_salted_or_block_join_is_not_broadcast(spark):
    df = spark.range(30_000).withColumn("key", signum("id"))
    group_counts = GroupAggregates(
        df.groupBy("key").count(), ["key"], "count", allow_broadcast=False
    )
    small_df = df.filter("id < 3").toDF("other", "key")
    for joined_df in (group_counts.join(df), join_in_blocks(df, small_df, "key")):
        joined_df.collect()
        final_plan = get_query_plan(joined_df).split("Initial Plan")[0]
        assert "SortMergeJoin" in final_plan
