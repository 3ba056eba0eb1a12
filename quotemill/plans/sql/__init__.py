"""Reference implementations of the plans in plain DuckDB SQL over the source tables.

Each file holds one ``SELECT`` named after its result and may reference other queries by name. The queries
favor clarity over performance; the tests compare each plan's output with its reference query.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all reference queries."""
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    query_names, ctes = names(), {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in query_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
