"""DuckDB SQL reference implementations of the exact queries, for the default season.

The statements favor readability over speed and share no code with the Spark jobs; the tests compare
the results of both. Each standard table must be registered as a view of the same name.
"""

from importlib.resources import files


def load_statement(query_name: str) -> str:
    """Return the complete SQL statement for the named query."""
    return with_shared_ctes(_read_sql_file(query_name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``shared_terms.sql`` to a statement."""
    return f"{_read_sql_file('shared_terms')}SELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
