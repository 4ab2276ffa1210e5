"""Tests for relational database writes, using an in-process embedded Derby database."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from spyhop.schemas import DATE, LONG, TEXT, TIMESTAMP, schema
from spyhop.sources.database import create_scratch_database
from tests.builders import at, collection, holding_page, response, trade
from tests.compare import collect_sorted_rows

ROW_SCHEMA = schema(name=TEXT, day=DATE, amount=LONG)
ONE, TWO = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture(scope="module")
def database(spark):
    return create_scratch_database(spark)


def test_replace_atomically_overwrites_only_given_periods(spark, database):
    initial_df = spark.createDataFrame([("a", ONE, 1), ("b", TWO, 2)], ROW_SCHEMA)
    database.replace("mart", initial_df, "day", [ONE, TWO])
    rerun_df = spark.createDataFrame([(None, TWO, 3)], ROW_SCHEMA)
    database.replace("mart", rerun_df, "day", [TWO])
    with pytest.raises(Py4JJavaError):
        database.replace(
            "mart", rerun_df.withColumnRenamed("amount", "unknown"), "day", [ONE, TWO]
        )
    assert collect_sorted_rows(database.read("mart", split_by="day")) == [
        (None, TWO, 3),
        ("a", ONE, 1),
    ]


def test_timestamps_round_trip_and_work_as_period_keys(spark, database):
    timestamps = [at("2024-03-10 02:30:00.000123"), at("2024-11-03 05:30")]
    df = spark.createDataFrame([(ts,) for ts in timestamps], schema(stamp=TIMESTAMP))
    for _ in range(2):
        database.replace("stamps", df, "stamp", timestamps)
    assert collect_sorted_rows(
        database.read("stamps", split_by="stamp")
    ) == collect_sorted_rows(df)


def test_key_matching_is_case_and_whitespace_sensitive(spark, database):
    for rows in ([("a", ONE, 1)], [("a", TWO, 2), ("a ", TWO, 2), ("A", TWO, None)]):
        database.insert_if_absent(
            "ledger", spark.createDataFrame(rows, ROW_SCHEMA), "name", "day"
        )
    updates_df = spark.createDataFrame(
        [("a ", 7), ("unknown", 9)], "name string, amount long"
    )
    database.update_by_key("ledger", updates_df, "name")
    stored_df = database.read("ledger", split_by="amount")
    assert collect_sorted_rows(stored_df) == [
        ("A", TWO, None),
        ("a", ONE, 1),
        ("a ", TWO, 7),
    ]


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_save, calls = DataFrameWriter.save, []

    def save_with_one_retry(writer):
        original_save(writer)
        calls.append(writer)
        if len(calls) == 2:
            original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_one_retry)
    database.append("retried", spark.createDataFrame([("a", ONE, 1)], ROW_SCHEMA))
    assert (collect_sorted_rows(database.read("retried")), len(calls)) == (
        [("a", ONE, 1)],
        3,
    )
