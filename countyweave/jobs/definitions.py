"""Reference DuckDB SQL that defines each job's expected output with default settings.

The statements in ``sql/`` favor brevity over scalability, and the tests compare job results against
them. A statement can reference the raw tables and other statements by name.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_statements() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_statements())


def definition(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies included as CTEs."""
    statements, ctes = _load_sql_statements(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
