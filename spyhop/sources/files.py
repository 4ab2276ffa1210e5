"""File utilities for table storage on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

from spyhop.session import new_scratch_path

# Most stored data is hex strings, which zstd halves and Spark's default codec cannot compress.
CODEC = "zstd"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_working_copy(rows: DataFrame, **options: int | str) -> str:
    """Write ``rows`` to a new scratch directory, deleted on application exit; return its path."""
    path = new_scratch_path(rows.sparkSession, "work")
    rows.write.options(**options).mode("errorifexists").parquet(path, compression=CODEC)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return path
