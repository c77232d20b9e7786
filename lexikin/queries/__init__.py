"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

``sources.tables.SCHEMAS`` lists the tables. Queries that write results also take ``output``, a
folder that must not already contain those results; it defaults to scratch space.

The ``.sql`` files alongside the queries are naive reference implementations for DuckDB. See
``queries.sql``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name. A query is a public function defined in a subpackage."""
    subpackages = [
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in vars(importlib.import_module(subpackage)).items()
        if inspect.isfunction(function)
        and function.__module__ == subpackage
        and name[0] != "_"
    }
