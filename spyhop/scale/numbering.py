"""Numeric surrogate keys that replace long strings, such as addresses, during shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from spyhop.scale.lineage import materialize_as_table


class HashIdEncoder:
    """Maps each distinct string in a single-column DataFrame to a unique 64-bit ID.

    IDs are hashes, so encoding needs no join. All distinct strings are checked for collisions, and
    the hash is re-salted until there are none. IDs do not preserve the strings' sort order.
    """

    def __init__(self, values: DataFrame):
        self._texts = materialize_as_table(values.toDF("text").dropna().distinct())
        self._salt: list[Column] = []
        while (
            self._texts.groupBy(self._of("text"))
            .count()
            .filter(col("count") > 1)
            .count()
        ):
            self._salt.append(lit(0))

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the strings in ``columns``, which must be known, with IDs. Nulls are preserved."""
        return rows.withColumns({column: self._of(column) for column in columns})

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the IDs in ``column`` with their strings. The IDs must not be null or skewed."""
        joined = rows.join(self.table(column, "_text"), column)
        return joined.withColumn(column, col("_text")).select(*rows.columns)

    def table(self, id_col: str, text_col: str) -> DataFrame:
        """Return the ID-to-string lookup table with the given column names."""
        return self._texts.select(
            self._of("text").alias(id_col), col("text").alias(text_col)
        )

    def _of(self, column: str) -> Column:
        return when(isnotnull(column), xxhash64(*self._salt, column))
