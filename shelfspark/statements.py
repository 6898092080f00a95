"""Reference SQL (DuckDB dialect) defining a job's expected output with default parameters.

Each statement is a ``.sql`` file next to its job. The statements favour clarity over
performance, so they serve as an independent check of the Spark code.
A ``{{name}}`` placeholder in a file references the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for the output ``name``."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for the output ``name`` with all references expanded."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
