"""Helpers for reading file streams and for starting and awaiting streaming queries."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spyhop.sources.files import write_working_copy
from spyhop.sources.inputs import read_input


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in the directory ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a new warehouse."""
    spark = df.sparkSession
    rows_per_file = ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    path = write_working_copy(df, maxRecordsPerFile=rows_per_file)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(spark, path, df.schema, ceil(num_files / num_batches))


def replay_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` and replay it with :func:`replay_as_stream`."""
    return replay_as_stream(read_input(spark, data_dir, table_name))


def start(
    writer: DataStreamWriter, warehouse: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` in ``warehouse``.

    If ``every`` gives a trigger interval, such as ``"1 minute"``, the query runs indefinitely.
    Otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{warehouse}/_streams/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
