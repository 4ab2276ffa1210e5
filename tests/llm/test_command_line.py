"""Tests for running a corpus query by name from the command line."""

from spyhop.llm.__main__ import main
from tests.compare import collect_sorted_rows
from tests.llm.builders import make_documents, write_corpus


def test_writes_query_result_to_output_path(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, make_documents(["an item", "no leak"]), benchmark=[(1, "An item")]
    )
    main(["decontamination", "--data", data_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
    ]
