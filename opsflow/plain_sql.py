"""Reference implementations of the jobs in DuckDB SQL.

Each domain stores its statements in its ``sql`` directory. They favour clear correctness over
performance, and the tests compare the Spark jobs against them. A ``{{name}}`` placeholder expands
to the named statement as a subquery. All assume the jobs' default parameters and the UTC time zone.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent / "plans"


def list_statement_names() -> set[str]:
    """Return the names of all stored SQL statements."""
    return {path.stem for path in _PLANS_DIR.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    for path in _PLANS_DIR.glob(f"*/sql/{name}.sql"):
        return expand_sql_template(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_sql_template(template: str) -> str:
    """Replace each ``{{name}}`` in ``template`` with the named statement in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
