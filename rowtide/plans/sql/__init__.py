"""DuckDB reference queries that compute each job's expected output from the input tables, independently of Spark.

The queries are written for clarity rather than scale. They may reference the relations in the `shared` folder, which
`load_statements` prepends as common table expressions (CTEs).
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_scripts(folder: Traversable) -> dict[str, str]:
    scripts = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that `sql` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in shared_ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(shared_ctes[name], shared_ctes), name]
        )
    )


def load_statements() -> dict[str, str]:
    """Load the SQL statements, keyed by name, with their required CTEs prepended."""
    shared_ctes = _read_scripts(files(__name__) / "shared")
    statements = {}
    for name, sql in sorted(_read_scripts(files(__name__)).items()):
        cte_sql = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{shared_ctes[dep]})"
            for dep in _resolve_dependencies(sql, shared_ctes)
        )
        statements[name] = (
            f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql
        )
    return statements
