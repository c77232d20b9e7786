"""Build the DuckDB reference SQL that the tests compare the queries against.

Each ``.sql`` file contains one SELECT, which can reference the tables in a data folder and the
result of any other file by name. A ``-- let a = b`` directive substitutes file ``b`` for ``a``
throughout the statement, for example to compute counts over a different corpus.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_ALIAS_PATTERN = re.compile(r"^-- let (\w+) = (\w+)$", re.MULTILINE)


def build_duckdb_sql(name: str, *extra_folders: Path) -> str:
    """Build the statement for ``<name>.sql``, with its dependencies included as CTEs."""
    folders = [Path(__file__).parent, *extra_folders]
    queries = {
        path.stem: path.read_text()
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    queries |= {
        alias: queries[target]
        for alias, target in _TABLE_ALIAS_PATTERN.findall(queries[name])
    }
    cte_names: list[str] = []

    def add_cte(table: str) -> None:
        if table in queries and table not in cte_names:
            for dependency in _TABLE_REFERENCE_PATTERN.findall(queries[table]):
                add_cte(dependency)
            cte_names.append(table)

    add_cte(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{queries[table]})" for table in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
