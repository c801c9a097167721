"""Look up queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "ingestion",
    "inventory",
    "ownership",
    "labels",
    "rollups",
    "baselines",
    "rankings",
    "traffic",
    "reports",
    "upkeep",
    "streams",
    "discovery",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), f"{query.__name__.upper()}_SQL", None
    )
