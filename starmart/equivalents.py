"""Plain SQL equivalents of the queries, for validating their results in DuckDB."""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_equivalent_sql(query: Callable) -> str:
    """Read `sql/<query name>.sql`, relative to the module that defines `query`."""
    sql_dir = Path(inspect.getfile(query)).parent / "sql"
    return (sql_dir / f"{query.__name__}.sql").read_text(encoding="utf-8")
