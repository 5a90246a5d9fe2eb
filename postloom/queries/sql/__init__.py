"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The SQL is deliberately simple and shares no code with the Spark jobs that are tested against it.
A file can declare dependencies on other files in a line that starts with ``-- uses:``.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build a single statement from ``NAME.sql``, with its transitive dependencies as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_files = {file.stem: file for folder in folders for file in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
