"""Registry of built-in queries, with reference SQL for most of them.

A query is a public function `(spark, data_dir)` in a package's `queries` module. Its reference SQL, in DuckDB's
dialect, is the file of the same name in that package's `sql` directory. The SQL favours simplicity over
scalability, which makes it an independent implementation for the tests to compare against.
"""

import inspect
import re
from collections.abc import Callable, Collection
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "streaming",
    "quality",
    "serving",
    "analytics",
    "logistics",
    "learning",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"fleetmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_standalone_sql(name: str, given: Collection[str] = ()) -> str | None:
    """Build a query's reference SQL as one statement over the input tables, or return None if it has no SQL file.

    Dependencies listed in a `-- uses:` line are prepended as common table expressions. A `{name}` placeholder
    expands to that file's full statement, which reads the tables defined by the enclosing query. Tables
    listed in `given` must be defined by the caller.
    """
    if name not in _sql_files():
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and cte_name not in given:
            body = _sql_files()[cte_name].read_text(encoding="utf-8")
            for dependency in " ".join(_USES_PATTERN.findall(body)).split():
                add_cte(dependency)
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: f"\n{build_standalone_sql(match[1])}\n", body
            )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
