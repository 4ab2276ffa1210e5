"""Parquet tables that support upserts from micro-batches."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, xxhash64
from pyspark.sql.types import StructType

from spyhop.operators.trades import collect_distinct_dates
from spyhop.scale.sieve import BloomFilter
from spyhop.schemas import BOOLEAN, schema
from spyhop.sources import files
from spyhop.sources.batch_log import BatchLog
from spyhop.sources.tables import VersionedTable, create_empty_df

# A row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"


def _get_latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_version")))
    return (
        changes.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
    )


def _get_active_records(
    changes: DataFrame, keys: Sequence[str], matching: DataFrame | None
) -> DataFrame:
    if matching is not None:
        changes = changes.join(matching, matching.columns, "left_semi")
    return _get_latest_records(changes, keys).filter(
        ~col(TOMBSTONE_COLUMN).eqNullSafe(True)
    )


def _prefilter_by_key_hash(
    changes: DataFrame, matching: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop most unmatched rows from both inputs with a Bloom filter, shuffling only key hashes."""
    keys = matching.columns
    matching = matching.select(
        *[col(key).cast(changes.schema[key].dataType) for key in keys]
    )
    stored_hashes, lookup_hashes = (
        df.select(xxhash64(*keys).alias("key")) for df in (changes, matching)
    )
    bloom_filter = BloomFilter(
        stored_hashes.distinct().join(lookup_hashes.distinct(), "key")
    )
    return (
        bloom_filter.keep(changes, keys),
        bloom_filter.keep(matching, keys).distinct(),
    )


class KeyedTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same ``keys``.

    Each batch writes only its own rows, under its batch ID, so replaying it is idempotent. Batches
    are compacted ``compact_every`` at a time and bucketed by ``bucket_by`` (default: the keys).
    Every batch of the stream must be written unless ``has_gaps`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
        bucket_by: Sequence[str] = (),
        has_gaps: bool = False,
    ):
        batches = VersionedTable(
            spark, path, schema(table_schema, **{TOMBSTONE_COLUMN: BOOLEAN}), has_gaps
        )
        self._log = BatchLog(batches, bucket_by or keys, compact_every)
        self._columns = table_schema.names
        self._keys = list(keys)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the batch ID ``before``.

        ``matching`` holds a subset of the key columns and restricts the read to those key values.
        """
        changes = self.changes(before, matching)
        return _get_active_records(changes, self._keys, matching).select(*self._columns)

    def changes(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the change log that :meth:`read` deduplicates, with batch IDs in ``_version``."""
        return self._log.read(before, matching)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one batch."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        self._log.append(
            batch_id, df, lambda changes: _get_latest_records(changes, self._keys)
        )


class MonthlyState:
    """Streaming state with one :class:`KeyedTable` per ``month``, which the keys must determine.

    Without a watermark to expire it, state grows with the full history. Partitioning by month lets
    a batch read and compact only the months it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._path = path
        self._declared = table_schema
        self._keys = keys

    def months(self) -> list[date]:
        """Return the months that have stored state, in ascending order."""
        return sorted(
            map(date.fromisoformat, files.list_directory(self._spark, self._path))
        )

    def read(
        self, months: Iterable[date], before: int, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the state for the given ``months``. See :meth:`KeyedTable.read`."""
        stored_months = sorted(set(months) & set(self.months()))
        if not stored_months:
            return create_empty_df(self._spark, self._declared)
        changes = [
            self._table(month).changes(before, matching) for month in stored_months
        ]
        changes = reduce(DataFrame.union, changes)
        if matching is not None:
            changes, matching = _prefilter_by_key_hash(changes, matching)
        return _get_active_records(changes, self._keys, matching).select(
            *self._declared.names
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. ``df`` is scanned once per month, so it is best materialized first."""
        for month in collect_distinct_dates(df, col("month")):
            self._table(month).upsert(df.filter(col("month") == month), batch_id)

    def _table(self, month: date) -> KeyedTable:
        path = f"{self._path}/{month}"
        return KeyedTable(self._spark, path, self._declared, self._keys, has_gaps=True)
