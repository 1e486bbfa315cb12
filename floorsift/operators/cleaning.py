"""Row filters, casts and unions. None of them triggers a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StringType

from floorsift.functions.casts import read_float, read_int


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return reduce(lambda acc, name: acc.filter(isnotnull(name)), columns, df)


def cast_columns(
    df: DataFrame, *, floats: Sequence[str] = (), integers: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to float or integer. Malformed values become null and their rows are kept."""
    return df.withColumns(
        {name: read_float(name) for name in floats}
        | {name: read_int(name) for name in integers}
    )


def filter_by_minimum(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Keep rows where ``column >= minimum``. Strings are compared as floats but left unchanged."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return df.filter((read_float(column) if is_string else col(column)) >= minimum)


def have_same_schema(dfs: Sequence[DataFrame]) -> bool:
    """Check that all DataFrames share column names, order and types. True if ``dfs`` is empty."""
    return all(df.dtypes == dfs[0].dtypes for df in dfs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the first one's column names."""
    if not dfs:
        raise ValueError("there are no frames to concatenate")
    return reduce(DataFrame.union, dfs)
