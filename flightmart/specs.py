"""Reference SQL specs, in DuckDB's dialect, that define the expected query results.

Each package keeps its specs in its ``sql`` folder, one file per result. They share no code with the
Spark jobs, which are tested against them.

A spec declares its dependencies in a header comment: ``-- uses: dim_airline, dim_date``.
``fact_flights of load_staging`` runs the first spec with the second in place of the staging table,
and exposes the result as ``fact_flights_of_load_staging``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for the named result."""
    return name in _SQL_FILES


def spec_sql(name: str) -> str:
    """Build a self-contained query that computes the named result from the input tables."""
    return _with_ctes(name, {})


def _with_ctes(name: str, ctes: dict[str, str]) -> str:
    query = _read_with_dependencies(name, ctes)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _read_with_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return a spec's SQL after recursively adding its dependencies to ``ctes``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    header_match = re.match(r"-- uses: (.+)", sql)
    for declaration in header_match.group(1).split(", ") if header_match else []:
        spec_name, _, staging_source = declaration.partition(" of ")
        dependency = staging_source or spec_name
        if has_spec(dependency) and dependency not in ctes:
            ctes[dependency] = _read_with_dependencies(dependency, ctes)
        if staging_source:
            ctes[f"{spec_name}_of_{staging_source}"] = _with_ctes(
                spec_name, {"stg_flights": f"SELECT * FROM {staging_source}\n"}
            )
    return sql
