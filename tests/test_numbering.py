"""Tests for encoding strings as numeric IDs."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from spyhop.scale.numbering import HashIdEncoder
from tests.compare import collect_sorted_rows


def test_strings_with_hash_collisions_get_distinct_ids(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: original_xxhash64(*cols) if cols[1:] else length(*cols),
    )
    names_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("",), (None,)], "name string"
    )
    encoder = HashIdEncoder(names_df)
    encoded_df = encoder.encode(names_df, "name")
    assert encoded_df.dropna().distinct().count() == 3
    assert collect_sorted_rows(
        encoder.decode(encoded_df.dropna(), "name")
    ) == collect_sorted_rows(names_df.dropna())
