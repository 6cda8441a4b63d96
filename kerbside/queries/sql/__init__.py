"""Reference implementations of the queries in DuckDB SQL, over the same sources.

The statements favour readability over scalability, and the tests validate the Spark queries
against them. ``shared`` holds the common table expressions (CTEs) used by multiple statements.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def _read_statements(folder) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_read_statements(_FOLDER))


def get_statement(name: str) -> str:
    """Return the full SQL for a query. Each source must be registered as a view to run it."""
    return prepend_shared_ctes(_FOLDER.joinpath(f"{name}.sql").read_text("utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    shared_ctes = _read_statements(_FOLDER / "shared")
    used_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in used_ctes:
                collect_ctes(shared_ctes[name])
                used_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_ctes(query)
    return (
        f"WITH {', '.join(used_ctes.values())}\nSELECT * FROM (\n{query}\n)"
        if used_ctes
        else query
    )
