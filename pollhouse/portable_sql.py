"""Reference SQL for verifying query results with DuckDB.

Each statement is stored in the ``sql`` directory of its query's package. A ``$name`` placeholder references
another statement by name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def expand_references(statement: str) -> str:
    """Replace each ``$name`` placeholder with the referenced statement as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"(\n{portable_sql(name)})" for name in template.get_identifiers()}
    )


def portable_sql(name: str) -> str:
    """Load the statement called ``name`` with all references expanded."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return expand_references(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is called {name!r}")
