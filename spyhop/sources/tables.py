"""Parquet output tables, laid out so that an interrupted job can be rerun safely.

Each table assumes a single writer. This module never deletes a path: a rerun has Spark overwrite
the partitions it writes, and a full table refresh goes to a new version directory.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, raise_error
from pyspark.sql.types import StructType

from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.sources import files

_SINGLE_FILE_MAX_ROWS = 50_000


class EmptyResultError(ValueError):
    """Raised when a result that must contain rows is empty."""


def create_empty_df(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of ``table_schema``."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in table_schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Materialize ``df`` before a write, raising :class:`EmptyResultError` if it is empty."""
    df, metrics = materialize_with_metrics(materialize, df, rows=count("*"))
    if not metrics["rows"]:
        raise EmptyResultError(f"found no {description}; nothing was written")
    return df


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the date or integer columns in ``partition_by``.

    Rows are sorted by ``sort_by`` within each file. Set ``small_partitions`` when every partition
    fits in one file; otherwise Spark splits large partitions across several write tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    small_partitions: bool = False

    def sized_for(self, row_count: int) -> Self:
        """Return a copy of this table configured for a write of ``row_count`` rows in total."""
        return replace(self, small_partitions=row_count <= _SINGLE_FILE_MAX_ROWS)

    def existing(self) -> Self:
        """Return this table for use as a job input, raising an error if it does not exist."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def read(self) -> DataFrame:
        """Read the table, or no rows if it is absent. Columns missing from older files are null."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating against existing rows."""
        self._writer(df).mode("append").parquet(self.path)

    def insert_if_absent(self, df: DataFrame, key: str) -> None:
        """Insert the rows whose ``key`` is new. Keys must be unique; a null key raises an error."""
        null_key_error = raise_error(f"cannot insert a null {key} into {self.path}")
        validated_df = df.withColumn(key, coalesce(key, null_key_error))
        self.append(validated_df.join(self.read().select(key), key, "left_anti"))

    def replace(self, df: DataFrame, **partition_spec: Collection) -> None:
        """Overwrite the partitions in ``partition_spec``, such as ``day=[...]``, with ``df``.

        Other partitions are unchanged. A matching partition that receives no rows is truncated.
        """
        stale_dirs = self._stored_subfolders(partition_spec)
        if stale_dirs:
            df = materialize(df)
            incoming_partitions = df.select(*self.partition_by).distinct().collect()
            stale_dirs -= {self._subfolder(values) for values in incoming_partitions}
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        for partition_dir in sorted(stale_dirs):
            empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*[col(field.name).cast(field.dataType) for field in self.schema])
        if self.small_partitions:
            # Repartition explicitly, or Spark would write all the small files serially in one task.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        else:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.option("compression", files.CODEC).partitionBy(
            *self.partition_by
        )

    def _subfolder(self, values: Iterable) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _stored_subfolders(self, partition_spec: Mapping[str, Collection]) -> set[str]:
        if not partition_spec or not set(partition_spec) <= set(self.partition_by):
            raise ValueError(
                f"name the partitions to replace by some of {self.partition_by}"
            )
        # Omit the glob braces for a single value to avoid listing all its sibling directories.
        column_globs = {
            name: ("{}" if len(values) == 1 else "{{{}}}").format(
                ",".join(map(str, values))
            )
            for name, values in partition_spec.items()
        }
        pattern = self._subfolder(
            column_globs.get(name, "*") for name in self.partition_by
        )
        paths = files.glob_paths(self.spark, f"{self.path}/{pattern}")
        return {"/".join(path.split("/")[-len(self.partition_by) :]) for path in paths}


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks completed steps as marker files in a directory."""

    spark: SparkSession
    path: str

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return set(files.list_directory(self.spark, self.path))

    def has_finished(self, step: str) -> bool:
        """Return whether ``step`` is marked as complete."""
        return files.exists(self.spark, f"{self.path}/{step}")

    def mark(self, step: str) -> None:
        """Mark ``step`` as complete, meaning that all its output has been written."""
        files.touch(self.spark, f"{self.path}/{step}")


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version. A version is visible only once it is committed.

    Versions are consecutive from 0 or 1, so the latest is found without a full directory listing.
    Set ``has_gaps`` for a table that skips version numbers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    has_gaps: bool = False

    def versions(self, before: int | None = None) -> Sequence[int]:
        """Return committed versions in ascending order, optionally only those below ``before``."""
        committed = (
            sorted(map(int, self._progress().finished()))
            if self.has_gaps
            else self._probed()
        )
        return (
            committed if before is None else committed[: bisect_left(committed, before)]
        )

    def _probed(self) -> range:
        def is_missing(version: int) -> bool:
            return not self._progress().has_finished(str(version))

        first = upper_bound = int(is_missing(0))
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return range(
            first, bisect_left(range(upper_bound), True, first, key=is_missing)
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one. A retried write reuses the same number."""
        return max(self.versions()[-1:], default=0) + 1

    def write_version(self, version: int, df: DataFrame) -> None:
        """Write and commit ``df`` as ``version``, overwriting any earlier attempt."""
        is_consecutive = version <= 1 or self._progress().has_finished(str(version - 1))
        if not (is_consecutive or self.has_gaps):
            raise ValueError(
                f"{self.path} lacks version {version - 1}, so {version} cannot follow"
            )
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        writer = typed_df.write.option("compression", files.CODEC)
        writer.mode("overwrite").parquet(f"{self.path}/_version={version}")
        self._progress().mark(str(version))

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions, with each row's version number in ``_version``."""
        read_schema = StructType(list(self.schema)).add("_version", "long")
        paths = [f"{self.path}/_version={version}" for version in versions]
        if not paths:
            return create_empty_df(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def publish(self, df: DataFrame) -> None:
        """Publish ``df`` as the next version. If interrupted, the previous one stays current."""
        self.write_version(self.next_version(), df)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_versions(self.versions()[-1:]).drop("_version")

    def _progress(self) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.path}/_finished")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.publish(df)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by :func:`publish` at ``path``, inferring its schema."""
    versions = VersionedTable(spark, path, StructType()).versions()
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(f"{path}/_version={versions[-1]}")
