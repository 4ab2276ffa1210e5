"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three, taken from lowercase
words padded with a space on each side. Each document is assigned the language whose profile has
the smallest out-of-place distance to the document's profile.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc

from spyhop.llm.batches import (
    limit_batch_bytes,
    concat_ranges,
    find_run_starts,
    text_udf,
)
from spyhop.llm.corpus import prevent_inlining, read_table, row_struct
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.scale.ranking import top_k

PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_ROWS = 2_000_000
UNDETERMINED = "und"

# Each n-gram is packed into a long, using 21 bits per code point.
_CODE_POINT_BITS = 21
_CHUNK_CHARS = 1 << 16
_MARK, _LETTER = 1, 2

NgramCounts = tuple[np.ndarray, np.ndarray]


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies code points as letter, combining mark or other (0)."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], 0) for category in categories), np.uint8
    )


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams, kind="stable")
    starts = find_run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _count_ngrams(text: str, char_classes: np.ndarray) -> NgramCounts:
    """Return the distinct n-grams of ``text`` in ascending order, along with their counts."""
    padded, partial_counts = f" {text.lower()}  ", []
    for start in range(0, len(padded) - 2, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + 2]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
        in_word = char_classes[code_points] > 0
        code_points = np.where(in_word, code_points, ord(" "))
        bigrams = code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
        mid_in_word = in_word[1:-1]
        ngrams = [
            code_points[1:-1][mid_in_word],
            bigrams[mid_in_word | in_word[:-2]],
            trigrams[mid_in_word],
        ]
        ngrams = np.concatenate([np.sort(group) for group in ngrams])
        starts = find_run_starts(ngrams)
        partial_counts.append((ngrams[starts], np.diff(starts, append=len(ngrams))))
    return _merge_counts(partial_counts)


def learn_profiles(
    labelled_docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Compute the ``profile_size`` most frequent n-grams per ``lang`` from the full ``text``.

    Returns ``lang``, ``gram``, ``count`` and a zero-based ``rank``, with ties broken by code point.
    Rows with a null language or text are ignored, and duplicate rows are each counted.
    """
    limit_batch_bytes(labelled_docs.sparkSession)
    char_classes = _build_char_class_table()

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_lang = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                ngrams, counts = _count_ngrams(" ".join(texts), char_classes)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})

    counts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_batch_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_k(
        counts, ["lang"], [desc("count"), "gram"], profile_size, place="rank"
    )
    return ranked.withColumn("rank", col("rank") - 1)


class _LanguageClassifier:
    """Nearest-profile classifier. Profiles are sorted by n-gram to search all languages at once."""

    def __init__(self, profiles: pa.Table, doc_profile_size: int):
        profiles = profiles.sort_by("gram")
        self.grams = profiles["gram"].to_numpy()
        self.ranks = profiles["rank"].to_numpy()
        self.languages, self.owners = np.unique(
            profiles["lang"].to_numpy(), return_inverse=True
        )
        self.document_size = doc_profile_size
        self.penalty = max(doc_profile_size, self.ranks.max(initial=0) + 1)
        self.kinds = _build_char_class_table()

    def classify(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, self.kinds)
        unigrams = ngrams[ngrams <= sys.maxunicode]
        if not len(self.languages) or _LETTER not in self.kinds[unigrams]:
            return UNDETERMINED, 0.0
        top_indices = np.argsort(-counts, kind="stable")[: self.document_size]
        # Tied n-grams share a rank; otherwise the ranking for a short text would be mostly noise.
        doc_ranks = np.searchsorted(-counts[top_indices], -counts[top_indices])
        starts = np.searchsorted(self.grams, ngrams[top_indices])
        match_counts = (
            np.searchsorted(self.grams, ngrams[top_indices], "right") - starts
        )
        matches = concat_ranges(starts, match_counts)
        rank_distances = np.abs(
            self.ranks[matches] - np.repeat(doc_ranks, match_counts)
        )
        scores = np.bincount(
            self.owners[matches], self.penalty - rank_distances, len(self.languages)
        )
        return self.languages[scores.argmax()], scores.max() / (
            self.penalty * len(top_indices)
        )

    def nearest_language(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(map(self.classify, texts.to_pylist()), result_type)


def identify_languages(
    docs: DataFrame, profiles: DataFrame, doc_profile_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, ``1 - distance / max_distance``.

    Only ``text`` is read, without truncation. Texts that are null or contain no letters get ``und``
    and a score of 0, as do all rows if ``profiles`` is empty. Ties go to the language code that
    sorts first. Rows are classified independently, so duplicates get the same result and empty
    input gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten; other
    columns pass through.
    """
    profiles, metrics = materialize_with_metrics(materialize, profiles, rows=count("*"))
    if metrics["rows"] > MAX_PROFILE_ROWS:
        raise ValueError(
            f"{metrics['rows']} profile rows are too many; does lang hold languages?"
        )
    classifier = _LanguageClassifier(profiles.toArrow(), doc_profile_size)
    predict = text_udf(
        docs.sparkSession, classifier.nearest_language, "lang_pred string, score double"
    )
    predictions = docs.drop("lang_pred", "score").select(
        row_struct(), prevent_inlining(predict("text")).alias("new")
    )
    return predictions.select("row.*", "new.*")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
