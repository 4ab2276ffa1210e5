"""Read input tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from spyhop.schemas import INPUT_TABLES, TIMESTAMP


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise unless ``actual_schema`` has every expected column with the expected type.

    Spark reads a missing Parquet column as nulls, which jobs would silently treat as real data.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")


def scan_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read the expected columns from a Parquet path, treating timezone-naive timestamps as UTC."""
    actual_schema = StructType()
    for field in spark.read.parquet(path).schema:
        is_ntz = isinstance(field.dataType, TimestampNTZType)
        actual_schema.add(field.name, TIMESTAMP if is_ntz else field.dataType)
    require_columns(actual_schema, expected_schema, path)
    return (
        spark.read.schema(expected_schema).parquet(path).select(*expected_schema.names)
    )


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return scan_table(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def query_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's trades table, validated against its declared schema."""
    return read_input(spark, data_dir, "trades")
