"""Discovery of the library's queries by name.

A query is a function ``query_<name>(spark, data_dir)`` that runs one operator, job or report over
a directory of input tables. Any output it writes goes to a new scratch directory.
"""

import importlib
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MARKETPLACE_PACKAGES = tuple(
    f"spyhop.{name}"
    for name in (
        "graph",
        "models",
        "operators",
        "plans",
        "reports",
        "sources",
        "streaming",
    )
)


def discover_queries(
    packages: Iterable[str] = MARKETPLACE_PACKAGES,
) -> dict[str, Query]:
    """Return the queries defined in the modules of ``packages``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, packages):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, value in vars(importlib.import_module(module.name)).items():
                if name.startswith("query_") and value.__module__ == module.name:
                    queries[name.removeprefix("query_")] = value
    return queries
