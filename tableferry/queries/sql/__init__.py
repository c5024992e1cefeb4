"""DuckDB SQL reference implementations of the reports, used by the tests to verify results.

The queries read each dataset as a view of the same name and favour readability over performance.
A file can declare dependencies on others with a directive like ``-- uses: calls, listed_objects``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load ``<name>.sql`` as a single statement, with its dependencies prepended as CTEs.

    Files are looked up in ``folder`` first, falling back to this package.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
            encoding="utf-8"
        )
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
