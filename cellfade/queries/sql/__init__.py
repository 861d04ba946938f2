"""Reference SQL for the analyses, run in DuckDB against views named after the input tables.

The queries favour readability over performance and are used to validate the Spark jobs on small datasets.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses: "


def load_sql(name: str) -> str:
    """Load the query in ``{name}.sql`` and prepend its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in statement.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, statement)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
