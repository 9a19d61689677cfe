"""Reference SQL definitions of the queries.

Each package stores them in its `sql` folder, in DuckDB's dialect. They favour clarity over speed
and serve as an independent test oracle. A `${name}` placeholder inlines another definition
as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return a definition's fully expanded SQL, which reads views named after the input tables."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `${name}` placeholder with that definition in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
