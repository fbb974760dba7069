"""Reference DuckDB queries for the jobs' expected output, used to validate the Spark plans.

Each ``.sql`` file is stored next to the job it describes. A ``${name}`` placeholder expands to the statement in
``name.sql``, so each rule is defined only once.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> list[str]:
    """Return the names that :func:`load_statement` accepts."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the statement ``name`` with placeholders expanded. It queries views named after the source tables."""
    return expand_statements(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
