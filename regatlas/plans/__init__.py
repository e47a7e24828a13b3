"""Built-in queries. Each takes a SparkSession and a workbook store folder, and returns a DataFrame.

Queries that write tables or files use a new folder under `spark.checkpoint.dir`; batch queries
can override this with `output`. The `sql` folder contains DuckDB reference implementations for verification.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regatlas.plans import collection, components, files, quality, registers, streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (files, registers, components, quality, collection, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
