"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries are self-contained: each runs any job or trains any model it needs in a new folder under
`spark.checkpoint.dir`. Where the result can be expressed in SQL, an adjacent `..._SQL` constant holds the equivalent
DuckDB query, over views named after the input tables.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
