"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

import floorsift
from floorsift.crosscheck import load_sql
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

SQL_FILES = sorted(Path(floorsift.__file__).parent.glob("*/*.sql"))


def get_query_for_sql_file(path: Path):
    """Return the query function with the same name and package as the SQL file."""
    modules = (
        import_module(f"floorsift.{path.parent.name}.{module_info.name}")
        for module_info in iter_modules([str(path.parent)])
    )
    return next(
        getattr(module, path.stem) for module in modules if hasattr(module, path.stem)
    )


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, path):
    expected = run_sql(data_dir, load_sql(f"floorsift.{path.parent.name}", path.stem))
    assert_same_rows(get_query_for_sql_file(path)(spark, data_dir), expected)
