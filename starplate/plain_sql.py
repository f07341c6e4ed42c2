"""Reference DuckDB SQL for the queries, written for clarity and used to test their results.

Each statement is in the ``sql`` directory of its query's package. A ``-- uses: a, b`` line declares
dependencies on other statements that it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def names() -> list[str]:
    return list(_SQL_FILES)


def statement(name: str) -> str:
    """Return a self-contained SQL statement over the four feed tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
