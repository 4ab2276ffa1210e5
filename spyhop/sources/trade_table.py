"""Trade storage, partitioned by day and load, with compacted copies of whole days."""

import secrets
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    input_file_name,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from spyhop.functions.periods import utc_day
from spyhop.operators.trades import collect_distinct_dates
from spyhop.scale.joins import broadcast_if_small
from spyhop.scale.lineage import materialize
from spyhop.scale.ordered import order_within_groups, row_number, running_sum
from spyhop.scale.skew import get_shuffle_partitions
from spyhop.schemas import DATE, INT, LONG, TRADES, schema
from spyhop.sources import files
from spyhop.sources.tables import PartitionedTable, VersionedTable

MAX_ROWS_PER_FILE = 1_000_000

STORED_TRADES = schema(TRADES, response_id=LONG, row_no=INT, day=DATE, load_id=LONG)


class TradeTable:
    """Trades partitioned by day. Each load adds a subpartition per day, so small files accumulate.

    Compaction writes a new copy of a day, then atomically publishes it as the replacement for that
    day's loads up to a given load ID. Readers never see both, and an interruption loses no data.
    Compaction never modifies or deletes files: :meth:`superseded_folders` lists the directories
    that are no longer read. Load IDs must increase, and IDs >= ``unfinished_load`` are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, unfinished_load: int = 2**63 - 1
    ):
        self.loads = PartitionedTable(
            spark, path, STORED_TRADES, ["day", "load_id"], ["block_time"]
        )
        self._spark = spark
        self._unfinished_load = unfinished_load
        self._copies = f"{path}_compacted"
        self._compacted = VersionedTable(
            spark, f"{path}_compacted_days", schema(day=DATE, copy=LONG, last_load=LONG)
        )

    def read(self) -> DataFrame:
        """Read each stored trade exactly once, combining compacted copies with newer loads."""
        loads_df = self.loads.read().filter(col("load_id") < self._unfinished_load)
        manifest = (
            self._compacted.read().collect() if self._compacted.versions() else []
        )
        if not manifest:
            return loads_df
        last_loads = ", ".join(
            f"DATE '{row['day']}', {row['last_load']}L" for row in manifest
        )
        is_newer = expr(f"coalesce(load_id > map({last_loads})[day], true)")
        reader = self._spark.read.schema(STORED_TRADES).option("basePath", self._copies)
        compacted_df = reader.parquet(
            *[self._folder(row["day"], row["copy"]) for row in manifest]
        )
        return loads_df.filter(is_newer).unionByName(
            compacted_df.select(*STORED_TRADES.names)
        )

    def append_by_load_time(self, trades: DataFrame) -> None:
        """Append externally loaded trades, deriving each load ID from ``loaded_at``."""
        partition_columns = {"day": utc_day(), "load_id": unix_micros("loaded_at")}
        null_lineage_columns = dict.fromkeys(["response_id", "row_no"], lit(None))
        self.loads.append(trades.withColumns(partition_columns | null_lineage_columns))

    def layout(self, days: Collection[date] | None = None) -> DataFrame:
        """Return per-day counts of ``rows``, data ``files`` and rows in the ``largest`` file."""
        df = (
            self.read()
            if days is None
            else self.read().filter(col("day").isin(list(days)))
        )
        by_file = df.select("day", input_file_name().alias("file")).groupBy(
            "day", "file"
        )
        return (
            by_file.count()
            .groupBy("day")
            .agg(
                F.sum("count").alias("rows"),
                count("*").alias("files"),
                F.max("count").alias("largest"),
            )
        )

    def compact(
        self,
        days: Collection[date] | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
        days_per_step: int = 120,
    ) -> None:
        """Compact ``days`` (default: all) into the fewest files, skipping days already compact."""
        has_excess_files = col("files") > ceil(col("rows") / max_rows_per_file)
        to_compact = self.layout(days).filter(
            has_excess_files | (col("largest") > max_rows_per_file)
        )
        for day_batch in batched(
            collect_distinct_dates(to_compact, col("day")), days_per_step
        ):
            self._publish_copies(
                self.read().filter(col("day").isin(*day_batch)), max_rows_per_file
            )

    def replace_load(
        self, df: DataFrame, load_id: int, days: Collection[date], max_rows: int
    ) -> None:
        """Overwrite an earlier load on ``days`` with ``df``, which has at most ``max_rows`` rows."""
        self.loads.sized_for(max_rows).replace(df, day=days, load_id=[load_id])
        if not self._compacted.versions():
            return
        compacted_days = set(days).intersection(
            collect_distinct_dates(self._compacted.read(), col("day"))
        )
        if compacted_days:
            other_loads_df = self.read().filter(col("load_id") != load_id)
            rebuilt_df = other_loads_df.unionByName(df.select(*STORED_TRADES.names))
            rebuilt_df = rebuilt_df.filter(col("day").isin(*compacted_days))
            self._publish_copies(rebuilt_df, MAX_ROWS_PER_FILE, stored_by_day=False)

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers skip. Delete them only after running jobs end."""
        superseded = []
        for day, copy_id, last_load in self._compacted.read().collect():
            load_paths = files.glob_paths(
                self._spark, f"{self.loads.path}/day={day}/load_id=*"
            )
            superseded += [
                path for path in load_paths if int(path.rpartition("=")[2]) <= last_load
            ]
            copy_paths = files.glob_paths(self._spark, self._folder(day, "*"))
            superseded += [
                path for path in copy_paths if not path.endswith(f"={copy_id}")
            ]
        return sorted(superseded)

    def _folder(self, day: date, copy_id: int | str) -> str:
        return f"{self._copies}/day={day}/copy={copy_id}"

    def _publish_copies(
        self, df: DataFrame, max_rows_per_file: int, stored_by_day: bool = True
    ) -> None:
        """Write and publish compacted copies of whole days, with one task per file.

        If ``df`` is ``stored_by_day``, a day that fits in one file is coalesced without a shuffle.
        """
        copy_id = secrets.randbits(63)
        df = df.select(
            *[col(field.name).cast(field.dataType) for field in STORED_TRADES]
        )
        day_stats = materialize(
            df.groupBy("day").agg(
                F.max("load_id").alias("newest"), count("*").alias("rows")
            )
        )
        sizes = dict(day_stats.select("day", "rows").collect())
        small_days = [
            day
            for day, size in sizes.items()
            if stored_by_day and size <= max_rows_per_file
        ]
        self._merge_days(df, small_days, copy_id)
        if remaining_days := sizes.keys() - small_days:
            (
                _with_file_numbers(
                    df.filter(col("day").isin(*remaining_days)), max_rows_per_file
                )
                .repartition(get_shuffle_partitions(self._spark), "day", "file_no")
                .select(*STORED_TRADES.names, lit(copy_id).alias("copy"))
                .sortWithinPartitions("day", "copy", "block_time")
                .write.partitionBy("day", "copy")
                .option("maxRecordsPerFile", max_rows_per_file)
                .parquet(self._copies, mode="append", compression=files.CODEC)
            )
        self._compacted.publish(
            day_stats.join(self._compacted.read(), "day", "full").select(
                "day",
                when(isnotnull("newest"), copy_id).otherwise(col("copy")).alias("copy"),
                greatest("newest", "last_load").alias("last_load"),
            )
        )

    def _merge_days(self, df: DataFrame, days: Collection[date], copy_id: int) -> None:
        def compact_day(day: date) -> None:
            day_df = df.filter(col("day") == day).drop("day").coalesce(1)
            writer = day_df.sortWithinPartitions("block_time").write
            writer.parquet(self._folder(day, copy_id), compression=files.CODEC)

        with ThreadPoolExecutor(self._spark.sparkContext.defaultParallelism) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(compact_day), day)
                for day in days
            ]
        for future in futures:
            future.result()


def _with_file_numbers(df: DataFrame, max_rows_per_file: int) -> DataFrame:
    """Add a ``file_no`` column that assigns each day's rows to files in timestamp order.

    Row counts per timestamp determine the file boundaries. Only rows whose timestamp falls on a
    boundary are shuffled to get a row number.
    """

    def get_file_number(offset_sql: str) -> Column:
        return expr(f"({offset_sql}) div {max_rows_per_file:d}")

    timestamp_counts = materialize(df.groupBy("day", "block_time").count())
    boundaries = (
        order_within_groups(timestamp_counts, ["day"], ["block_time"])
        .add(through=running_sum(col("count")))
        .rows()
        .withColumn("before", col("through") - col("count"))
        .filter(get_file_number("before") < get_file_number("through"))
        .groupBy("day")
        .agg(collect_list(struct("block_time", "before", "through")).alias("cuts"))
    )
    last_boundary = array_max(
        F.filter("cuts", lambda x: x["block_time"] <= col("block_time"))
    )
    joined_df = df.join(broadcast_if_small(boundaries), "day", "left").withColumn(
        "cut", last_boundary
    )
    on_boundary = col("cut.block_time").eqNullSafe(col("block_time"))
    boundary_df = order_within_groups(
        materialize(joined_df.filter(on_boundary)), ["day", "block_time"], df.columns
    )
    boundary_df = boundary_df.add(nth=row_number()).rows()
    parts = [
        (boundary_df, "cut.before + nth - 1"),
        (joined_df.filter(~on_boundary), "zeroifnull(cut.through)"),
    ]
    boundary_df, interior_df = (
        part.select(*df.columns, get_file_number(offset_sql).alias("file_no"))
        for part, offset_sql in parts
    )
    return boundary_df.unionByName(interior_df)
