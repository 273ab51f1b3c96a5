"""Reference DuckDB queries over the input tables, used by the tests to verify job output.

A query can reference other queries as tables by declaring them in a comment: `-- uses: first, second`.
"""

import re
from importlib import resources


def load_query(name: str) -> str:
    """Load the query in `<name>.sql` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        ):
            collect_dependencies(_read_sql_file(name))
            ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})")

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
