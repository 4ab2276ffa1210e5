"""Builders for small test corpora. All text, credentials and data corruption are synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row id count new order lines dropped node group before pool _range _lane".split()


def prose(seed: int, length: int = 60) -> str:
    """Generate ``length`` random pseudo-words. Texts from different seeds share no phrases."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(length))
    return " ".join(map("".join, words))


def replace_words(text: str, positions: Iterable[int], tag: str = "x") -> str:
    """Replace the words at ``positions`` with ``tag`` followed by the word index."""
    position_set = set(positions)
    return " ".join(
        f"{tag}{i}" if i in position_set else word
        for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    """Build a row of the ``documents`` table."""
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build one document per text, with sequential IDs starting at 0."""
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls, blank and very long texts, unusual characters and duplicates."""
    shared_line = "This line is long enough and stands in many texts."
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\n\v\f\r\n"),
        document(None, None, None, None),
        document(None, f"{prose(1)}\n{shared_line}"),
        document(None, prose(2), source=None),
        document(4, f"{shared_line}\n{prose(3)}", lang=None),
        *[document(5, f"{prose(4)}\n{shared_line}", source="")] * 3,
        document(6, prose(5), source="Web"),
        document(6, prose(6), source="Web"),
        document(
            -7, f"🦉 ÉTÉ été\x00 a\u00a0b\u2028c\x1cd İ 猫が好き\r\n{prose(7)}\n", "fr"
        ),
        document(8, "\n".join(prose(100 + line, 500) for line in range(160))),
        document(9, "z" * 300_000),
        document(2**63 - 1, "12 345 !?"),
    ]


def create_corpus_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``rows``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, a dotted name and a map type to ``df``."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_names, "a.b")
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_corpus(
    data_dir: Path, documents: Sequence[dict], labels=(), benchmark=()
) -> str:
    """Write the corpus tables to ``data_dir``; ``labels`` and ``benchmark`` hold (ID, value) pairs."""
    tables = {
        "documents": pa.Table.from_pylist(list(documents), DOCUMENT),
        "labels": _pairs_to_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": _pairs_to_table(benchmark, item_id=pa.int64(), text=pa.string()),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _pairs_to_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
