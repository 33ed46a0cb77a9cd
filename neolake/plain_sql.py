"""Reference implementations of the queries in plain DuckDB SQL over a snapshot's tables.

The statements are in the ``sql`` folder next to each package's queries. They are written to be obviously correct rather
than fast, and the tests compare the queries against them. ``{{name}}`` expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the named SQL statement exists. Estimates and models have none."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{load_plain_sql(match[1])})", sql)
