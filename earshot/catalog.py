"""Discovery and lookup of the predefined queries in ``earshot.plans``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    module_names = (info.name for info in pkgutil.iter_modules(plans.__path__))
    modules = (
        importlib.import_module(f"{plans.__name__}.{m}")
        for m in module_names
        if m[0] != "_"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
