"""Corpus table schemas, plus the tokenization and row key shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    split,
    struct,
    xxhash64,
)

from spyhop.sources.inputs import input_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "benchmark": {"item_id": "long", "text": "string"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, selecting and casting the columns in its schema."""
    columns = [
        col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[table_name].items()
    ]
    return spark.read.parquet(input_path(data_dir, table_name)).select(*columns)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, to tolerate null and duplicate IDs.

    The struct itself is never null, and joins compare its fields null-safely.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a single ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def prevent_inlining(expr: Column) -> Column:
    """Evaluate ``expr`` once per row by preventing Spark from inlining it into downstream filters."""
    return explode(array(expr))
