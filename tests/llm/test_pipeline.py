"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter

import corpus_pipeline
from spyhop.scale.lineage import materialize_as_table
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    DOCUMENT,
    create_corpus_df,
    document,
    make_edge_case_documents,
    prose,
    replace_words,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def collect_stage_results(spark, docs_df, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize_as_table(stage(spark, docs_df, data_dir)))
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [
        document(i, prose(i, 70), source="web" if i % 4 else "books") for i in range(40)
    ]
    low_quality = [document(i, prose(i).replace(" ", " ### ")) for i in range(40, 52)]
    too_short = [document(52, "too short")]
    duplicates = [
        document(53, prose(1, 70)),
        document(54, replace_words(prose(2, 70), [30])),
    ]
    contaminated = [document(55, f"{prose(55)} {prose(99, 25)}")]
    rows = clean + low_quality + too_short + duplicates + contaminated
    labels = [(i, int(i < 40)) for i in range(20, 50)]
    data_dir = write_corpus(tmp_path, rows, labels, [(0, prose(99, 25))])

    *filtered_dfs, mixed_df, sharded_df = collect_stage_results(
        spark, create_corpus_df(spark, rows), data_dir
    )
    expected_by_stage = clean + duplicates + contaminated, clean + contaminated, clean
    for result_df, expected in zip(filtered_dfs, expected_by_stage, strict=True):
        assert collect_sorted_rows(result_df) == [
            tuple(row.values()) for row in expected
        ]
    words_by_source = Counter(
        row["source"] for row in mixed_df.collect() for _ in split_words(row["text"])
    )
    assert (mixed_df.columns, words_by_source) == (
        DOCUMENT.names,
        {"books": 2000, "web": 800},
    )
    assert collect_sorted_rows(sharded_df, *DOCUMENT.names) == collect_sorted_rows(
        mixed_df
    )
    assert {shard for (shard,) in collect_sorted_rows(sharded_df, "shard")} == set(
        range(8)
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(sharded_df)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents())
    )
    *upstream_dfs, sharded_df = collect_stage_results(
        spark, docs_df, write_corpus(tmp_path, [])
    )
    assert all(result_df.columns == docs_df.columns for result_df in upstream_dfs)
    assert {doc_id for (doc_id,) in collect_sorted_rows(sharded_df, "doc_id")} == {
        None,
        -7,
        4,
        5,
        6,
        8,
    }


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
