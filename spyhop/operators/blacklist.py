"""Wallet blacklist lookups and filters.

The blacklist only grows, so it is broadcast while small and joined with a shuffle after that.
Per-wallet aggregates partition evenly, but trade-level rows are skewed: one wallet may appear in a
third of all trades. For skewed inputs pass ``count_in``, a cheap-to-scan DataFrame with the same
wallet columns, which is used to find the hot keys to salt.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from spyhop.scale.joins import join_lookup


def _join_blacklist(
    df: DataFrame,
    entries: DataFrame,
    wallet_col: str,
    how: str,
    count_in: DataFrame | None,
) -> DataFrame:
    if count_in is None:
        return df.join(entries, wallet_col, how)
    return join_lookup(df, entries, [wallet_col], how, count_in=count_in)


def with_listing_date(
    df: DataFrame,
    blacklist: DataFrame,
    wallet_col: str = "address",
    name: str = "written_date",
) -> DataFrame:
    """Add the date on which the wallet was blacklisted, or null if it is not blacklisted."""
    entries = blacklist.select("participant", "written_date").toDF(wallet_col, name)
    return df.join(entries, wallet_col, "left").select(*df.columns, name)


def flag_blacklisted(
    df: DataFrame,
    blacklist: DataFrame,
    wallet_col: str = "address",
    name: str = "listed",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column for whether the wallet is blacklisted. It is false for null wallets."""
    entries = blacklist.select(
        col("participant").alias(wallet_col), lit(True).alias(name)
    )
    joined = _join_blacklist(df, entries, wallet_col, "left", count_in)
    return joined.select(*df.columns, isnotnull(name).alias(name))


def drop_blacklisted(
    df: DataFrame,
    blacklist: DataFrame,
    *wallet_cols: str,
    count_in: DataFrame | None = None
) -> DataFrame:
    """Drop rows that have a blacklisted wallet in any of ``wallet_cols``."""
    filtered = df
    for wallet_col in wallet_cols:
        entries = blacklist.select(col("participant").alias(wallet_col))
        filtered = _join_blacklist(filtered, entries, wallet_col, "left_anti", count_in)
    return filtered.select(*df.columns)


def exclude_blacklisted(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Keep rows whose ``address`` is not blacklisted, using SQL ``NOT IN`` null semantics.

    A null blacklist entry excludes every row, and a null address is kept only if the blacklist is
    empty. Spark's built-in ``NOT IN`` is avoided because it would always broadcast the blacklist.
    """
    entry_count = blacklist.agg(count("*")).scalar()
    null_count = blacklist.agg(count_if(isnull("participant"))).scalar()
    passes_null_check = (null_count == 0) & (isnotnull("address") | (entry_count == 0))
    return drop_blacklisted(df, blacklist, "address").filter(passes_null_check)
