"""Reference definitions of the jobs, written as DuckDB SQL over views named after the tables.

The SQL files are stored next to the jobs, and the tests compare each job with its definition.
``@name(a, b)`` includes ``name.sql`` as a subquery, replacing ``$1`` with ``a``, ``$2`` with ``b``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def load_sql_definition(name: str, *arguments: str) -> str:
    """Load ``<name>.sql``, substitute its arguments and expand includes recursively."""
    [path] = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    sql = re.sub(
        r"\$(\d)", lambda match: arguments[int(match[1]) - 1], path.read_text()
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1], *match[2].split(', '))})", sql
    )
