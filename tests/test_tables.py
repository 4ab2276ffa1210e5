"""Tests for schema-validated reads and idempotent table writes."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from spyhop.schemas import DATE, LONG, TEXT, TIMESTAMP, schema
from spyhop.sources import files
from spyhop.sources.inputs import SchemaMismatchError, scan_table
from spyhop.sources.tables import (
    PartitionedTable,
    ProgressTracker,
    VersionedTable,
    read_published,
)
from spyhop.streaming.keyed import TOMBSTONE_COLUMN, KeyedTable, MonthlyState
from tests.builders import SimulatedCrash, inject_crash_once
from tests.compare import collect_sorted_rows

ROW_SCHEMA = schema(name=TEXT, day=DATE)
ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, warehouse):
    spark.sql(
        "SELECT 'a' AS name, TIMESTAMP_NTZ '2024-01-01 05:00' AS at"
    ).write.parquet(warehouse)
    with pytest.raises(
        SchemaMismatchError, match="name is string, not bigint; day is missing"
    ):
        scan_table(spark, warehouse, schema(name=LONG, day=DATE))
    timestamp_ntz_df = scan_table(spark, warehouse, schema(at=TIMESTAMP))
    assert collect_sorted_rows(timestamp_ntz_df) == [(datetime(2024, 1, 1, 5),)]


def test_unwritten_table_reads_as_empty_with_full_schema(spark, warehouse):
    for table_cls in (PartitionedTable, VersionedTable):
        df = table_cls(spark, warehouse, ROW_SCHEMA).read()
        assert (df.schema, df.count()) == (ROW_SCHEMA, 0)


def test_append_keeps_duplicates(spark, warehouse):
    table = PartitionedTable(spark, warehouse, ROW_SCHEMA, ["day"])
    for _ in range(2):
        table.append(spark.createDataFrame([("a", ONE)], ROW_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", ONE)] * 2


def test_replace_overwrites_or_clears_only_specified_partitions(spark, warehouse):
    table = PartitionedTable(spark, warehouse, ROW_SCHEMA, ["day"])
    table.append(
        spark.createDataFrame([("a", ONE), ("b", TWO), ("c", THREE)], ROW_SCHEMA)
    )
    table.replace(spark.createDataFrame([("new", TWO)], ROW_SCHEMA), day=[TWO, THREE])
    table.replace(spark.createDataFrame([], ROW_SCHEMA), day=[])
    assert collect_sorted_rows(table.read()) == [("a", ONE), ("new", TWO)]
    with pytest.raises(ValueError, match="name the partitions"):
        table.replace(table.read())


def test_insert_if_absent_keeps_existing_row_and_rejects_null_keys(spark, warehouse):
    table = PartitionedTable(spark, warehouse, ROW_SCHEMA)
    table.insert_if_absent(spark.createDataFrame([("a", TWO)], ROW_SCHEMA), "name")
    table.insert_if_absent(
        spark.createDataFrame([("a", ONE), ("", ONE)], ROW_SCHEMA), "name"
    )
    with pytest.raises(PySparkException, match="null name"):
        table.insert_if_absent(
            spark.createDataFrame([("b", ONE), (None, ONE)], ROW_SCHEMA), "name"
        )
    assert collect_sorted_rows(table.read()) == [("", ONE), ("a", TWO)]


def test_failed_publish_keeps_previous_version_current(spark, warehouse, monkeypatch):
    table = VersionedTable(spark, warehouse, ROW_SCHEMA)
    table.publish(spark.createDataFrame([("old", ONE)], ROW_SCHEMA))
    updated_df = table.read().withColumn("name", lit("new"))
    inject_crash_once(monkeypatch, ProgressTracker, "mark")
    with pytest.raises(SimulatedCrash):
        table.publish(updated_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_published(spark, warehouse))
        == [("old", ONE)]
    )
    table.publish(updated_df)
    assert (collect_sorted_rows(table.read()), list(table.versions())) == (
        [("new", ONE)],
        [1, 2],
    )


def test_upsert_replaces_by_key_across_retries_and_compaction(spark, warehouse):
    table = KeyedTable(spark, warehouse, ROW_SCHEMA, ["name"], compact_every=2)
    batches = [
        [("a", ONE), ("b", ONE), (None, ONE)],
        [("a", TWO), ("a", THREE)],
        [(None, TWO)],
        [("c", ONE)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(spark.createDataFrame(batches[batch_id], ROW_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [
        (None, TWO),
        ("a", TWO),
        ("a", THREE),
        ("b", ONE),
        ("c", ONE),
    ]
    assert collect_sorted_rows(table.read(before=1)) == [
        (None, ONE),
        ("a", ONE),
        ("b", ONE),
    ]
    assert not any("_version=1" in path for path in table.read().inputFiles())
    for batch_id, name in {4: "a", 5: "c"}.items():
        tombstone_df = spark.createDataFrame([(name, None)], ROW_SCHEMA).withColumn(
            TOMBSTONE_COLUMN, lit(True)
        )
        table.upsert(tombstone_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(None, TWO), ("b", ONE)]


def test_monthly_state_reads_only_requested_months(spark, warehouse):
    state_schema = schema(name=TEXT, month=DATE)
    february = date(2024, 2, 1)
    state = MonthlyState(spark, warehouse, state_schema, ["name", "month"])
    state.upsert(spark.createDataFrame([("a", ONE), ("a", february)], state_schema), 0)
    df = state.read([february, date(2024, 3, 1)], before=1)
    assert (state.months(), collect_sorted_rows(df)) == (
        [ONE, february],
        [("a", february)],
    )
    assert all(f"/{february}/" in path for path in df.inputFiles())


def test_key_lookup_reads_only_matching_buckets_of_compacted_runs(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(spark, warehouse, ROW_SCHEMA, ["name"], compact_every=2)

    def upsert_batch(batch_id: int) -> None:
        rows = [
            (str(name), date(2024, 1, batch_id + 1)) for name in range(batch_id, 100)
        ]
        table.upsert(spark.createDataFrame(rows, ROW_SCHEMA), batch_id)

    for batch_id in range(5):
        upsert_batch(batch_id)
    inject_crash_once(monkeypatch, files, "touch", lambda _, path: "_runs" in path)
    with pytest.raises(SimulatedCrash):
        upsert_batch(5)
    rows_before_compaction = collect_sorted_rows(table.read())
    upsert_batch(5)
    assert (
        collect_sorted_rows(table.read()) == rows_before_compaction
        and len(table.read().inputFiles()) > 20
    )
    matched_df = table.read(matching=spark.sql("SELECT '2' AS name"))
    assert collect_sorted_rows(matched_df) == [("2", THREE)]
    assert sorted(path.split("/")[-3] for path in matched_df.inputFiles()) == [
        "0-3",
        "4-5",
    ]


def test_missing_input_and_skipped_version_raise_errors(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, warehouse, ROW_SCHEMA).existing()
    with pytest.raises(ValueError, match="lacks version 4"):
        VersionedTable(spark, warehouse, ROW_SCHEMA).write_version(
            5, spark.createDataFrame([], ROW_SCHEMA)
        )
