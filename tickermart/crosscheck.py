"""Reference SQL for cross-checking query results with DuckDB.

A query's reference SQL is in `sql/<query name>.sql` next to its module, and reads the snapshot's
tables by name. A `$other` placeholder expands to `other.sql` from that directory or `operators/sql`.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a function in a `queries` module, or None if it has no SQL equivalent."""
    match query.__module__.split("."):
        case ["tickermart", package, "queries"]:
            return load_statement(package, query.__name__)
    return None


def load_statement(package: str, name: str) -> str | None:
    """Load a package's SQL statement by name and recursively expand its placeholders."""
    for search_package in (package, "operators"):
        sql_file = files("tickermart") / search_package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            return template.substitute(
                {
                    ref: load_statement(package, ref)
                    for ref in template.get_identifiers()
                }
            )
    return None
