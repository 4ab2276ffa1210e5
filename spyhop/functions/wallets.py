"""Column expressions for the two parties to a trade. Addresses are compared bytewise, as is."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, greatest, isnotnull, least

PAIR_COLUMNS = ("participant1", "participant2")


def canonical_pair(
    left_col: str = "buyer", right_col: str = "seller"
) -> dict[str, Column]:
    """Return two wallets as an undirected pair, with the smaller address first.

    If one address is null, both participants are set to the non-null address.
    """
    return {
        "participant1": least(left_col, right_col),
        "participant2": greatest(left_col, right_col),
    }


def pair_members() -> Column:
    """Return the distinct wallets of a canonical pair: one for a self-trade, otherwise two."""
    return array_distinct(array(*PAIR_COLUMNS))


def all_not_null(*cols: Column | str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, map(isnotnull, cols))
