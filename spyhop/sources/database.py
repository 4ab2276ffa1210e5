"""Read from and write to a relational warehouse over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.schemas import TEXT
from spyhop.session import is_local, new_scratch_path

URL_SETTING = "spark.spyhop.jdbc.url"

_STAGING_ATTEMPTS = 3
_KEY_TYPE = "VARCHAR(4000)"


@dataclass(frozen=True)
class Database:
    """A database with ANSI quoting and ``MERGE``, such as PostgreSQL 15 or Derby.

    Writes are atomic: tasks write to a staging table in parallel, then a single transaction
    applies the rows to the target table. ``properties`` are passed to the JDBC connection, and
    ``prefix`` is prepended to every table name. Table names are not escaped and must be trusted.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    prefix: str = ""
    connections: int = 8

    def read(
        self, table: str, split_by: str | None = None, bound_dates: Sequence[date] = ()
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the ``split_by`` column.

        The partition bounds do not filter rows. Callers that filter by date should pass those dates
        as ``bound_dates``, so that the filtered range is split evenly across partitions.
        """
        full_name = self.prefix + table
        low = None
        high = None
        if bound_dates:
            low = f"{min(bound_dates)} 00:00:00"
            high = f"{max(bound_dates)} 23:59:59"
        elif split_by:
            bounds_query = f'SELECT MIN("{split_by}") AS "low", MAX("{split_by}") AS "high" FROM {full_name}'
            bound_cols = [col(bound).cast("string") for bound in ("low", "high")]
            low, high = self._load(query=bounds_query).select(*bound_cols).first()
        partition_options = (
            {"partitionColumn": split_by, "lowerBound": low, "upperBound": high}
            if low
            else {}
        )
        return self._load(dbtable=full_name, **partition_options)

    def exists(self, table: str) -> bool:
        """Return whether the table exists and can be queried."""
        with self._connection() as connection:
            try:
                _execute(connection, f"SELECT 1 FROM {self.prefix}{table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
            return True

    def append(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Append ``df``, creating the table if needed. Pass its string ``key`` column, if any."""
        self._insert(table, df, key=key)

    def replace(
        self,
        table: str,
        df: DataFrame,
        column: str,
        values: Sequence,
        json_columns: Sequence[str] = (),
    ) -> None:
        """Delete the rows whose ``column`` is in ``values`` and insert ``df``, in one transaction.

        The ``json_columns`` are stored as JSONB on PostgreSQL and as text elsewhere.
        """
        self._insert(table, df, outdated=(column, values), json_columns=json_columns)

    def insert_if_absent(
        self, table: str, df: DataFrame, key: str, split_by: str
    ) -> None:
        """Insert rows with a new ``key``. Keys are compared in Spark, so collation is ignored."""
        if self.exists(table):
            df = df.join(self.read(table, split_by).select(key), key, "left_anti")
        self.append(table, df, key)

    def update_by_key(self, table: str, df: DataFrame, key: str) -> None:
        """Update non-key columns from ``df`` where the string ``key`` matches; never insert."""
        set_clause = ", ".join(
            f'"{name}" = s."{name}"' for name in df.columns if name != key
        )
        # Some databases ignore trailing spaces in string comparisons.
        merge_condition = (
            f't."{key}" = s."{key}" AND LENGTH(t."{key}") = LENGTH(s."{key}")'
        )
        with self._staged(df, key) as staging_table, self._connection() as connection:
            _execute(
                connection,
                f"MERGE INTO {self.prefix}{table} t USING {staging_table} s ON {merge_condition} "
                f"WHEN MATCHED THEN UPDATE SET {set_clause}",
            )
            connection.commit()

    def _insert(
        self,
        table: str,
        df: DataFrame,
        key: str | None = None,
        outdated: tuple[str, Sequence] = ("", ()),
        json_columns: Sequence[str] = (),
    ) -> None:
        target = self.prefix + table
        is_new = not self.exists(table)
        jsonb_columns = json_columns if self.url.startswith("jdbc:postgresql:") else ()
        column_list = ", ".join(f'"{name}"' for name in df.columns)
        select_list = ", ".join(
            (
                f'CAST("{name}" AS JSONB) AS "{name}"'
                if name in jsonb_columns
                else f'"{name}"'
            )
            for name in df.columns
        )
        column, periods = outdated
        with self._staged(df, key) as staging_table, self._connection() as connection:
            select_sql = f"SELECT {select_list} FROM {staging_table}"
            if is_new:
                _execute(
                    connection, f"CREATE TABLE {target} AS {select_sql} WITH NO DATA"
                )
            elif periods:
                placeholders = ", ".join("?" * len(periods))
                _execute(
                    connection,
                    f'DELETE FROM {target} WHERE "{column}" IN ({placeholders})',
                    periods,
                )
            _execute(connection, f"INSERT INTO {target} ({column_list}) {select_sql}")
            connection.commit()

    @contextmanager
    def _staged(self, df: DataFrame, key: str | None) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit.

        A task that is lost after committing is retried and writes duplicate rows, so the row count
        is validated and the table is rewritten on a mismatch.
        """
        df, metrics = materialize_with_metrics(materialize, df, rows=count("*"))
        staging_table = f"staging_{uuid.uuid4().hex}"
        options = self._options(dbtable=staging_table)
        if key and df.schema[key].dataType == TEXT:
            options["createTableColumnTypes"] = f"{key} {_KEY_TYPE}"
        df.limit(0).write.format("jdbc").options(**options).save()
        try:
            for _ in range(_STAGING_ATTEMPTS):
                df.write.format("jdbc").options(**options).mode("overwrite").save()
                staged = self._load(
                    query=f'SELECT COUNT(*) AS "rows" FROM {staging_table}'
                ).first()
                if staged["rows"] == metrics["rows"]:
                    break
            else:
                raise RuntimeError(
                    f"staged {staged['rows']} rows in place of {metrics['rows']}"
                )
            yield staging_table
        finally:
            with self._connection() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")
                connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection that rolls back uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _options(self, **options: str) -> dict[str, str]:
        defaults = {"numPartitions": str(self.connections), "fetchsize": "10000"}
        return {"url": self.url, **defaults, **self.properties, **options}

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options(**options)).load()


def _execute(connection, sql: str, parameters: Sequence = ()) -> None:
    statement = connection.prepareStatement(sql)
    try:
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        statement.execute()
    finally:
        statement.close()


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an isolated publish target that does not affect existing tables.

    Uses the database at ``spark.spyhop.jdbc.url`` with a unique table prefix. If that is unset,
    local sessions fall back to an embedded Derby database, visible only to the driver process.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url, prefix=f"trial_{uuid.uuid4().hex[:12]}_")
    db_uri = urlparse(new_scratch_path(spark, "database"))
    if not is_local(spark) or db_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_uri.path}.log"
    )
    return Database(spark, f"jdbc:derby:{db_uri.path};create=true")
