"""Load the DuckDB reference SQL that defines each query's expected output.

The reference SQL lives in a ``.sql`` file next to its query. It reads the input tables as views
and may use the CTEs in ``shared_definitions.sql``. The tests compare each query with its reference.
"""

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Return the SQL in ``<package>/<name>.sql`` with the shared CTEs prepended."""
    shared_ctes = _read_sql_file("floorsift", "shared_definitions")
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{_read_sql_file(package, name)})"


def _read_sql_file(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
