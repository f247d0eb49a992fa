"""Look up the predefined queries and their reference SQL statements by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "rosters",
    "ratings",
    "corrections",
    "quality",
    "publishing",
    "seasons",
    "service",
    "models",
)


def queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statement(name: str) -> str | None:
    """Load the named DuckDB statement over the dataset's tables, or ``None`` if there is none.

    Each ``${name}`` placeholder is expanded recursively to the statement of that name.
    """
    for topic in TOPICS:
        sql_file = resources.files(f"{__package__}.{topic}") / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
            )
    return None
