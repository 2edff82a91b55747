"""Reference implementations of the queries in DuckDB SQL, not optimised for scale.

A ``-- with other`` or ``-- with other as name`` directive includes ``other.sql`` as a CTE, visible to the
rest of the file and to any files included after it.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- with (\w+)(?: as (\w+))?$", re.MULTILINE)


def load_statement(name: str, *search_dirs: Path) -> str:
    """Load ``<name>.sql`` from ``search_dirs`` or this package, expanding its includes into a single statement."""
    paths = [folder / f"{name}.sql" for folder in (*search_dirs, Path(__file__).parent)]
    sql = next((path for path in paths if path.exists()), paths[-1]).read_text(
        encoding="utf-8"
    )
    ctes = [
        f"{alias or include} AS (\n{load_statement(include, *search_dirs)})"
        for include, alias in _INCLUDE_PATTERN.findall(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
