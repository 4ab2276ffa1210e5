"""Test that segment-tree token counts match full-text tokenization, before and after edits."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from spyhop.llm.token_counts import (
    Vocabulary,
    apply_edits,
    count_tokens,
    query_token_counts,
)
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
FRAGMENTS = (
    "the| the| |  |\n|\n\n|\t|'s|'|ll|re|12|.|,|é|猫|。|🦉|\u00a0|\x1c|ing|a/b".split(
        "|"
    )
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="module")
def whole_count():
    """Return a reference token counter that uses the `tokenizers` library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def edited(counts_df, edits, vocabulary, segment_chars=256):
    edits_df = counts_df.sparkSession.createDataFrame(
        list(enumerate(edits)), EDITS_SCHEMA
    )
    joined_df = counts_df.join(edits_df, "doc_id")
    return apply_edits(joined_df, col("edits"), vocabulary, segment_chars).drop("edits")


def test_edge_case_counts_match_reference_tokenizer(spark, vocabulary, whole_count):
    rows = make_edge_case_documents() + make_documents(
        ["<|endoftext|> is only text here"]
    )
    counts_df = count_tokens(
        with_conflicting_columns(create_corpus_df(spark, rows), "n_tokens"), vocabulary
    )
    prefix_edit = expr("array(named_struct('start', 0, 'end', 0, 'replacement', 'So'))")
    for result_df, prefix in (
        (counts_df, ""),
        (apply_edits(counts_df, prefix_edit, vocabulary), "So"),
    ):
        expected = sorted(
            (whole_count(prefix + (row["text"] or "")), "extra") for row in rows
        )
        assert collect_sorted_rows(result_df, "n_tokens", "row") == expected


def test_counts_very_long_whitespace_run(vocabulary):
    assert vocabulary.count(" " * 1_200_000 + "a") == 1_200_000


@pytest.mark.parametrize("segment_chars", [1, 12])
def test_persisted_segment_trees_stay_correct_after_random_edits(
    spark, tmp_path, vocabulary, whole_count, segment_chars
):
    rng = Random(segment_chars)

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [generate_text(60) for _ in range(400)]
    counts_df = count_tokens(
        create_corpus_df(spark, make_documents(texts)), vocabulary, segment_chars
    )
    for iteration in range(3):
        counts_df.write.parquet(path := str(tmp_path / str(iteration)))
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            edits.append(
                [
                    (start, end, generate_text(8))
                    for start, end in zip(offsets[::2], offsets[1::2])
                ]
            )
            for start, end, replacement in reversed(edits[-1]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = edited(spark.read.parquet(path), edits, vocabulary, segment_chars)
        expected = [
            (doc_id, text, whole_count(text)) for doc_id, text in enumerate(texts)
        ]
        assert collect_sorted_rows(counts_df, "doc_id", "text", "n_tokens") == expected


def test_edit_reencodes_only_nearby_segments(spark, vocabulary):
    counts_df = count_tokens(
        create_corpus_df(spark, make_documents([prose(1, 20_000)] * 2)), vocabulary
    )
    result_df = edited(counts_df, [[(50_000, 50_004, "owl")], []], vocabulary)
    (reencoded_without_edit,), (reencoded_with_edit,) = collect_sorted_rows(
        result_df, "reencoded_chars"
    )
    assert reencoded_without_edit == 0 < reencoded_with_edit < 600


def test_handles_edge_case_edits(spark, vocabulary):
    cases = [
        ("abcdef", None, "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, 3, None)], "adef"),
        ("abcdef", [(4, 99, "y"), (-5, 1, "x")], "xbcdy"),
        ("abcdef", [(2, 5, "y"), (1, 3, "x"), (1, 3, "x")], "axf"),
        ("abcdef", [(0, 6, "")], ""),
        (None, [], None),
    ]
    texts, edits, expected = zip(*cases)
    result_df = edited(
        count_tokens(create_corpus_df(spark, make_documents(texts)), vocabulary),
        edits,
        vocabulary,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_rejects_stale_segment_tree(spark, vocabulary):
    counts_df = count_tokens(
        create_corpus_df(spark, make_documents(["short"])), vocabulary
    )
    with pytest.raises(PythonException, match="count it again"):
        edited(
            counts_df.withColumn("text", lit("now longer")), [[]], vocabulary
        ).collect()


def test_query_updates_counts_after_redaction(spark, tmp_path, whole_count):
    # The credential below is a fake test value.
    texts = ["use token = 0123456789abcdef0123 here", "nothing to hide"]
    result_df = query_token_counts(spark, write_corpus(tmp_path, make_documents(texts)))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "n_tokens_redacted"
    ) == [
        (0, whole_count(texts[0]), whole_count("use token = [REDACTED] here")),
        (1, 3, 3),
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert query_token_counts(spark, write_corpus(tmp_path, [])).collect() == []
