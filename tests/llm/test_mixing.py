"""Tests that source mixing samples exactly the word budget of each source."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spyhop.llm.mixing import MixingPlan, query_source_mixing
from spyhop.llm.prefix_sums import random_key, with_prefix_sum
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def sources(spark, word_counts: dict):
    """Create a corpus of ten-word documents with the given total word count per source."""
    names = [
        name
        for name, word_count in word_counts.items()
        for _ in range(word_count // 10)
    ]
    return create_corpus_df(
        spark, [document(i, prose(i, 10), source=name) for i, name in enumerate(names)]
    )


def get_counts_by_source(report) -> dict:
    totals = report.groupBy("source").agg(F.max("target"), F.sum("taken")).collect()
    return {source: (target, taken) for source, target, taken in totals}


def count_words_by_source(docs) -> Counter:
    counts = Counter()
    for source, text in collect_sorted_rows(docs, "source", "text"):
        counts[source] += len(split_words(text))
    return counts


def test_prefix_sums_match_window_function(spark, at_any_size):
    df = spark.range(3000).select("id", (col("id") % 3 == 0).alias("group"))
    df = df.withColumn("key", random_key(0, "id"))
    expected_sum = F.sum("id").over(Window.partitionBy("group").orderBy("key")) - col(
        "id"
    )
    actual_df = with_prefix_sum(df, "group", "key", col("id"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumn("before", expected_sum)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1300 words, B is allocated 500 and capped at 30; the null source is then allocated 794 and capped at 600.
    report = MixingPlan(
        sources(spark, {"a": 500, "B": 10, "é": 590, None: 200})
    ).report()
    assert get_counts_by_source(report) == {
        "B": (30, 30),
        "a": (pytest.approx(670 * 2 / 3), 447),
        "é": (pytest.approx(670 / 3), 223),
        None: (600, 600),
    }


def test_mixed_documents_follow_explicit_source_weights(spark):
    docs = sources(spark, {"books": 100, None: 300, "spam": 100})
    mixed_df = MixingPlan(
        docs, {"books": 1, None: 1, "absent": 9}, share=0.9
    ).documents()
    assert count_words_by_source(mixed_df) == {"books": 225, None: 225}
    rows = collect_sorted_rows(mixed_df, "doc_id", "text", "n_chars")
    assert all(
        prose(doc_id, 10).startswith(text) and length == len(text)
        for doc_id, text, length in rows
    )
    assert Counter(len(split_words(text)) for _, text, _ in rows) == {10: 44, 5: 2}
    assert set(Counter(doc_id for doc_id, *_ in rows if doc_id < 10).values()) == {2, 3}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = sources(spark, {"a": 400, "b": 800})
    baseline = collect_sorted_rows(MixingPlan(docs).report())
    assert collect_sorted_rows(MixingPlan(docs.repartition(5)).report()) == baseline
    assert collect_sorted_rows(MixingPlan(docs, seed=1).report()) != baseline


def test_query_meets_every_source_target(spark, larger_sample_dir):
    report = query_source_mixing(spark, larger_sample_dir)
    source_counts = get_counts_by_source(report).values()
    assert all(abs(taken - target) <= 0.5 for target, taken in source_counts)
    (total_words,) = report.agg(F.sum("size")).first()
    assert sum(target for target, _ in source_counts) == pytest.approx(total_words)
    assert report.filter("taken < 0 OR taken > 3 * size").isEmpty()


def test_handles_edge_case_rows(spark, at_any_size):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "size", "epoch", "target"
    )
    plan = MixingPlan(docs)
    report, mixed_df = plan.report(), plan.documents()
    assert collect_sorted_rows(report, "size") == sorted(
        (len(split_words(r["text"])),) for r in make_edge_case_documents()
    )
    assert mixed_df.columns == docs.columns
    sampled_counts = {
        source: taken for source, (_, taken) in get_counts_by_source(report).items()
    }
    assert count_words_by_source(mixed_df) == sampled_counts


def test_duplicate_rows_are_truncated_equally(spark):
    plan = MixingPlan(
        create_corpus_df(spark, [document(1, prose(1, 10))] * 4), share=0.5
    )
    assert collect_sorted_rows(plan.report(), "taken") == [(5,)] * 4


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, " ")]])
def test_handles_corpus_without_words(spark, rows):
    plan = MixingPlan(create_corpus_df(spark, rows))
    assert collect_sorted_rows(plan.report(), "source_size", "target", "taken") == [
        (0, 0, 0)
    ] * len(rows)
    assert plan.documents().collect() == []
