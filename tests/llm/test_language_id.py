"""Tests for language identification by n-gram out-of-place distance."""

import re
import zlib
from collections import Counter

from spyhop.llm.language_id import identify_languages, learn_profiles, query_language_id
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)


def count_ngrams(text: str) -> Counter:
    counts = Counter()
    for word, frequency in Counter(re.findall(r"[^\W\d_]+", text.lower())).items():
        padded = f" {word} "
        for ngram in (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ):
            counts[ngram] += frequency
    del counts[" "]
    return counts


def most_frequent(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)[:60]
    rows.append(document(999, " ".join(row["text"] for row in rows), None))
    profiles = {
        lang: most_frequent(
            count_ngrams(" ".join(r["text"] for r in rows if r["lang"] == lang)), 80
        )
        for lang in {row["lang"] for row in rows} - {None}
    }

    def predict_language(text: str) -> tuple[str, float]:
        counts = count_ngrams(text)
        top_ngrams = most_frequent(counts, 30)
        doc_ranks = {
            ngram: sum(counts[other] > counts[ngram] for other in top_ngrams)
            for ngram in top_ngrams
        }
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - doc_ranks[g]) if g in profile else 80
                    for g in top_ngrams
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (80 * len(top_ngrams))

    docs = create_corpus_df(spark, rows)
    predictions_df = identify_languages(docs, learn_profiles(docs, 80), 30)
    expected = [(row["doc_id"], *predict_language(row["text"])) for row in rows]
    assert_same_rows(
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score"), expected
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    rows = read_sample_rows(larger_sample_dir)
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "leaked"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    predictions_df = query_language_id(
        spark, write_corpus(tmp_path, masked_rows)
    ).filter("held_out")
    predicted = dict(collect_sorted_rows(predictions_df, "doc_id", "lang_pred"))
    assert predicted.keys() == true_labels.keys()
    assert "leaked" not in predicted.values()
    assert sum(
        predicted[doc_id] == lang for doc_id, lang in true_labels.items()
    ) >= 0.98 * len(true_labels)


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "score", "gram", "rank"
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, learn_profiles(docs)), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_documents())
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in ("en", "fr") and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_breaks_ties_alphabetically_by_language_code(spark):
    docs = create_corpus_df(
        spark, [document(1, "same words", "zz"), document(2, "same words", "aa")]
    )
    assert (
        collect_sorted_rows(identify_languages(docs, learn_profiles(docs)), "lang_pred")
        == [("aa",)] * 2
    )


def test_handles_empty_inputs(spark):
    empty_df = create_corpus_df(spark, [])
    single_doc_df = create_corpus_df(spark, [document(1, "words")])
    assert collect_sorted_rows(
        identify_languages(single_doc_df, learn_profiles(empty_df)), "lang_pred"
    ) == [("und",)]
    assert identify_languages(empty_df, learn_profiles(single_doc_df)).collect() == []
