"""Append-only batch log with tiered compaction and bucket pruning for lookups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spyhop.sources import files
from spyhop.sources.tables import VersionedTable

_BUCKETS_PER_BATCH = 4
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class BatchLog:
    """The union of all versions of ``batches``, with LSM-style tiered compaction.

    Every ``fan_in`` batches are compacted into a run, every ``fan_in`` runs into a larger run, and
    so on. Both write amplification and the number of runs per read are therefore logarithmic.
    Runs are hash-bucketed on ``bucket_by``, and larger runs have more buckets.
    """

    batches: VersionedTable
    bucket_by: Sequence[str]
    fan_in: int = 16

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write a batch and compact the run it completes, if any, applying ``compact_fn`` to it."""
        self.batches.write_version(batch_id, df)
        committed_ids = self.batches.versions(before=batch_id + 1)
        run = next(iter(self._runs_ending(committed_ids)), None)
        if run and not self._is_merged(run):
            merged = self._read(run, None)
            merged = (compact_fn(merged) if compact_fn else merged).withColumn(
                "bucket", self._bucket(len(run))
            )
            writer = merged.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.parquet(self._folder(run), mode="overwrite")
            files.touch(self.batches.spark, f"{self._folder(run)}/_finished")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the batches with an ID below ``before``, with the batch ID in ``_version``.

        If ``matching`` has the bucket columns, buckets that none of its rows hash to are pruned.
        """
        return self._read(self.batches.versions(before), matching)

    def _read(self, batch_ids: Sequence[int], matching: DataFrame | None) -> DataFrame:
        spark = self.batches.spark
        single_batches = []
        runs = []
        while batch_ids:
            run = next(
                filter(self._is_merged, self._runs_ending(batch_ids)), batch_ids[-1:]
            )
            (runs if len(run) > 1 else single_batches).append(run)
            batch_ids = batch_ids[: -len(run)]
        uncompacted_df = self.batches.read_versions(
            batch_id for (batch_id,) in single_batches
        )
        bucket_ids = range(_MAX_BUCKETS)
        if (
            runs
            and matching is not None
            and set(self.bucket_by) <= set(matching.columns)
        ):
            bucket_ids = [
                row[0] for row in matching.select(self._bucket()).distinct().collect()
            ]
        paths = []
        for run in runs:
            run_buckets = {
                str(bucket % _bucket_count(len(run))) for bucket in bucket_ids
            }
            bucket_paths = files.glob_paths(spark, f"{self._folder(run)}/bucket=*")
            paths += [
                path for path in bucket_paths if path.rpartition("=")[2] in run_buckets
            ]
        if not paths:
            return uncompacted_df
        return uncompacted_df.union(
            spark.read.schema(uncompacted_df.schema).parquet(*paths)
        )

    def _runs_ending(self, batch_ids: Sequence[int]) -> list[Sequence[int]]:
        """Return the runs that end at the last of ``batch_ids``, longest first."""
        lengths = (
            self.fan_in**level for level in range(len(batch_ids).bit_length(), 0, -1)
        )
        return [
            batch_ids[-length:] for length in lengths if len(batch_ids) % length == 0
        ]

    def _folder(self, run: Sequence[int]) -> str:
        return f"{self.batches.path}/_runs/{run[0]}-{run[-1]}"

    def _is_merged(self, run: Sequence[int]) -> bool:
        return files.exists(self.batches.spark, f"{self._folder(run)}/_finished")

    def _bucket(self, batch_count: int = _MAX_BUCKETS) -> Column:
        key_cols = [
            col(name).cast(self.batches.schema[name].dataType)
            for name in self.bucket_by
        ]
        return pmod(xxhash64(*key_cols), lit(_bucket_count(batch_count)))


def _bucket_count(batch_count: int) -> int:
    """Return a power-of-two bucket count, so finer bucket IDs map to coarser ones by modulo."""
    return min(_MAX_BUCKETS, 1 << (_BUCKETS_PER_BATCH * batch_count - 1).bit_length())
