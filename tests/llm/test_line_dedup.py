"""Tests for line deduplication: lines in three or more documents are kept only for the highest ID."""

from collections import defaultdict

import numpy as np
import pytest

from spyhop.llm.line_dedup import (
    build_line_index,
    drop_repeated_lines,
    query_line_dedup,
)
from spyhop.llm.line_dedup_sql import KEPT_LINES_SQL
from spyhop.llm.perfect_hash import PerfectHash
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    largest_partition,
    collect_sorted_rows,
)
from tests.llm.builders import (
    create_corpus_df,
    document,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(params=["broadcast", "at the shards"])
def dedup(request):
    """Return the dedup operator with many small shards, using broadcast or per-shard lookups."""
    sharded_options = {"max_broadcast_keys": -1, "probes_per_task": 40}
    options = {} if request.param == "broadcast" else sharded_options
    return lambda docs: drop_repeated_lines(
        docs, build_line_index(docs, 20, 16), **options
    )


def brute_force_line_dedup(rows: list[dict]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def precedence(doc_id: int | None) -> float:
        return float("-inf") if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(list)
    for row in rows:
        for line_key in set(map(normalize, (row["text"] or "").split("\n"))):
            doc_ids_by_line[line_key].append(row["doc_id"])
    repeated_lines = {
        line: ids
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    canonical_doc_ids = {
        line: max(ids, key=precedence) for line, ids in repeated_lines.items()
    }
    results = []
    for row in rows:
        lines, doc_id = (row["text"] or "").split("\n"), row["doc_id"]
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append((doc_id, len(lines), "\n".join(retained_lines)))
    return results


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(
        PerfectHash(perfect_hash.level_sizes, perfect_hash.bits).numbers(keys)
    ) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 256


def test_thresholds_are_twenty_code_points_and_three_documents(spark, dedup):
    min_length_line = "é" * 19 + "x"
    short_line = "é" * 19
    rare_line = "a line of two documents only"
    texts = [
        f"{min_length_line}\n{short_line}\n{rare_line}\n{rare_line}\n{min_length_line}",
        f"\t{'é' * 19}X \r\n{short_line}\n{min_length_line.upper()}\n",
        f"{min_length_line}\n{short_line}\n{rare_line}\n{min_length_line}",
    ]
    assert collect_sorted_rows(
        dedup(create_corpus_df(spark, make_documents(texts))),
        "doc_id",
        "text",
        "dropped_lines",
    ) == [
        (0, f"{short_line}\n{rare_line}\n{rare_line}", [0, 4]),
        (1, f"{short_line}\n{min_length_line.upper()}\n", [0]),
        (2, texts[2], []),
    ]


def test_edge_case_rows_match_brute_force(spark, sample_dir, dedup):
    rows = make_edge_case_documents() + read_sample_rows(sample_dir)
    docs = with_conflicting_columns(create_corpus_df(spark, rows), "N_LINES")
    deduped_df = dedup(docs)
    assert deduped_df.columns == [
        *docs.drop("n_lines").columns,
        "n_lines",
        "dropped_lines",
    ]
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "n_lines", "text"),
        brute_force_line_dedup(rows),
    )


@pytest.mark.parametrize(
    "hot_id", [None, 10**6], ids=["loses its line", "keeps its line"]
)
def test_hot_key_is_distributed_across_partitions(spark, many_tasks, hot_id):
    shared_line = "a line that every document holds"
    rows = (
        make_documents(f"{shared_line}\n{i}" for i in range(2000))
        + [document(hot_id, shared_line)] * 1000
    )
    docs = create_corpus_df(spark, rows).repartition(many_tasks)
    deduped_df = drop_repeated_lines(
        docs, build_line_index(docs), max_broadcast_keys=-1
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "n_lines", "text"),
        brute_force_line_dedup(rows),
    )
    assert largest_partition(deduped_df) < len(rows) / 5


def test_empty_input_returns_empty_result(spark, dedup):
    assert dedup(create_corpus_df(spark, [])).collect() == []


def test_index_is_reusable_across_thresholds(spark):
    docs = create_corpus_df(
        spark, make_documents(["one line that two documents have"] * 2)
    )
    index = build_line_index(docs)
    assert collect_sorted_rows(
        drop_repeated_lines(docs, index, 2), "dropped_lines"
    ) == [([],), ([0],)]
    assert collect_sorted_rows(
        drop_repeated_lines(docs, index, 3), "dropped_lines"
    ) == [([],), ([],)]


def test_query_matches_reference_sql(spark, larger_sample_dir):
    assert_matches_sql(
        query_line_dedup(spark, larger_sample_dir), KEPT_LINES_SQL, larger_sample_dir
    )
