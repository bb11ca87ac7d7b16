"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

Each definition is a file in the `sql` directory next to the job and queries the input tables by name. A
`-- uses: a, b` header makes other definitions available as CTEs. SQL can't read PDFs, so some definitions
require the caller to provide an additional `pdf_verdicts(s3_key, verdict, pages)` table.
"""

from __future__ import annotations

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, inlining its dependencies as CTEs."""
    sql_files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
