"""Arithmetic helpers for USD amounts.

Floating-point sums depend on summation order, which could swap ranks between runs. Amounts that
are ranked or compared are therefore summed as decimals with a scale of 6.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 6)
MONEY_TOTAL = DecimalType(38, 6)


def to_money(amount: str = "amount_usd") -> Column:
    """Cast an amount to a six-place decimal for exact summation. Nulls are preserved."""
    return col(amount).cast(MONEY)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_to_doubles(*names: str) -> list[Column]:
    """Cast the named decimal columns to doubles for reporting, keeping their names."""
    return [col(name).cast("double").alias(name) for name in names]
