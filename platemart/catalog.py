"""Query discovery and reference SQL lookup.

A query is a public function whose first two parameters are ``spark`` and ``data_dir``. Many have a
``sql/<name>.sql`` file next to their module: an unoptimised DuckDB reference implementation that the tests
compare the query against. In these files, ``$name`` is a placeholder for the subquery in ``name.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = (
    "audits",
    "inspection",
    "learning",
    "matching",
    "plans",
    "reports",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all warehouse queries, keyed by function name."""
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.{module.name}")
        for subpackage in _QUERY_PACKAGES
        for module in pkgutil.iter_modules([str(_PACKAGE / subpackage)])
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def sql_for(name: str) -> str:
    """Load ``<name>.sql`` and expand its subquery placeholders."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str, load_sql: Callable[[str], str] = sql_for) -> str:
    """Replace each ``$name`` placeholder with the corresponding subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", sql)
