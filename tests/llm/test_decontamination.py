"""Tests that benchmark items match if and only if they are within the edit distance threshold."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
    min_substring_edit_distance,
    query_decontamination,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    make_documents,
    make_edge_case_documents,
    prose,
    replace_words,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def leaks(spark, texts, items, **options) -> list[tuple]:
    docs = create_corpus_df(spark, make_documents(texts))
    matches_df = find_contamination(docs, benchmark(spark, enumerate(items)), **options)
    return collect_sorted_rows(matches_df.select("key.doc_id", "item_id", "distance"))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(0, 10**6), (20, 10**6), (35, 200)]
)
def test_search_matches_brute_force(spark, percent, block_bytes):
    rng = Random(percent)
    items = [rng.choices("abc", k=rng.randint(1, 24)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 70)) for _ in range(100)] + items
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= len(item) * percent // 100
    ]
    texts, items = map(" ".join, texts), map(" ".join, items)
    assert (
        leaks(spark, texts, items, error_percent=percent, block_bytes=block_bytes)
        == expected
    )


def test_default_edit_distance_threshold_is_20_percent_of_words(spark):
    item = prose(1, 30)
    texts = [
        f"{prose(2)} “{item.upper().replace(' ', ',\n')}” {prose(3)}",
        replace_words(item, range(2, 30, 5)),
        replace_words(item, range(2, 30, 4)),
        " ".join(item.split()[:15]),
        " ".join(item.split()[15:]),
        "他问：今天的天气非常好吗，我们去公园。",
    ]
    assert leaks(spark, texts, [item, "今天的天气非常好，我们去公园"]) == [
        (0, 0, 0),
        (1, 0, 6),
        (5, 1, 1),
    ]


def test_query_flags_contaminated_sample_documents(spark, larger_sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row["text"])
        for row in read_sample_rows(larger_sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(larger_sample_dir)
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(flagged for _, flagged in expected)
    report = query_decontamination(spark, larger_sample_dir)
    assert_same_rows(collect_sorted_rows(report, "doc_id", "contaminated"), expected)


def test_handles_edge_case_rows(spark, at_any_size):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "item_id", "distance"
    )
    items = [(None, prose(2)), (1, None), (2, "?!"), (3, prose(4)), (3, prose(4))]
    items = with_conflicting_columns(
        benchmark(spark, [*items, (4, prose(259, 500))]), "doc_id"
    )
    report = contamination_report(docs, find_contamination(docs, items))
    flagged = collect_sorted_rows(
        report.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert flagged == [(None, 1, None), *[(5, 1, 3)] * 3, (8, 1, 4)]
    for block_bytes in (10**6, 2000):
        clean_df = drop_contaminated(docs, items, block_bytes=block_bytes)
        assert (clean_df.columns, clean_df.count()) == (
            docs.columns,
            len(make_edge_case_documents()) - 5,
        )


def test_handles_empty_inputs(spark):
    assert leaks(spark, [], ["an item"]) == leaks(spark, ["a text"], []) == []
    assert leaks(spark, [None], ["an item"]) == leaks(spark, ["a text"], [""]) == []
