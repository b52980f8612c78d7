"""Reference SQL for the queries, in the DuckDB dialect.

Statements are stored in each package's ``sql`` directory. They favour clarity over scalability,
which makes them an independent check on the Spark jobs. A statement can include another as a
subquery with a ``$name`` placeholder.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return a statement's fully expanded SQL, which queries views named after the input tables."""
    return read_statement(_SQL_FILES[name])


def read_statement(path: Path) -> str:
    """Read a SQL file and inline the statements it references as subqueries."""
    template = Template(path.read_text(encoding="utf-8").strip())
    subqueries = {
        name: f"(\n{statement(name)}\n)" for name in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
