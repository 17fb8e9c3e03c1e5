"""Reference implementations of the jobs in plain DuckDB SQL over the input tables, used to test job results.

``<job>.sql`` may start with a ``-- uses: a, b`` header that lists the CTEs it needs from ``shared/``.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def load_statements() -> dict[str, str]:
    """Return the standalone SQL statement for each job that has one, keyed by job name."""
    sql_files = sorted(
        (entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")),
        key=str,
    )
    return {
        entry.name.removesuffix(".sql"): build_standalone_statement(
            entry.read_text("utf-8")
        )
        for entry in sql_files
    }


def build_standalone_statement(sql: str) -> str:
    """Return the statement with the shared CTEs it depends on prepended."""
    ctes = {}
    body = _resolve_dependencies(sql, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> str:
    """Add transitive dependencies to ``ctes`` in topological order and return ``sql`` without its header."""
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.partition("\n")
    for name in map(str.strip, header.removeprefix(_USES_PREFIX).split(",")):
        if name not in ctes:
            ctes[name] = _resolve_dependencies(
                (files(__name__) / "shared" / f"{name}.sql").read_text("utf-8"), ctes
            )
    return body
