"""Reference implementations of the named queries in plain DuckDB SQL.

The statements under ``sql/`` use naive self-joins and whole-table windows, so they provide an
independent check of the Spark plans. A ``{{name}}`` placeholder expands to the text of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in (Path(__file__).parent / "sql").rglob("*.sql")
}


def load_query_sql(name: str) -> str:
    """Load and expand a query's SQL, which expects views named after the data folder's tables."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_query_sql(name: str) -> bool:
    """Return whether the query has reference SQL; randomized and approximate queries do not."""
    return name in _SQL_FILES


def expand_sql_template(sql: str) -> str:
    """Recursively expand each ``{{name}}`` placeholder in ``sql``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_query_sql(match[1]), sql)
