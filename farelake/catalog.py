"""Registry of named queries. Each takes a SparkSession and a source table directory and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "maintenance",
    "audits",
    "reports",
    "network",
    "models",
    "streaming",
)
SHARED_VIEWS = Path(__file__).parent / "sources" / "sql" / "trip_views.sql"

_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register `function` as a CLI query under its own name and return it unchanged."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, keyed and sorted by name."""
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"farelake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def load_reference_sql(function: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the source tables, or None if it has no SQL equivalent.

    The SQL is read from `sql/<name>.sql` next to the query's module and may reference the views in SHARED_VIEWS.
    """
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    if not sql_path.exists():
        return None
    return f"{SHARED_VIEWS.read_text()}SELECT * FROM (\n{sql_path.read_text()})"
