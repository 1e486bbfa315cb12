"""Shorten and restore partition values that are too long for a folder name.

An oversized value is replaced by a prefix plus its hash. Each string partition column gets an extra
column in the data files, which holds the full value if it was shortened and is null otherwise.
All rows therefore share one schema and can be saved in a single write.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    octet_length,
    regexp_count,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from floorsift.names import quoted

# A longer partition value could exceed the 255-byte folder name limit once escaped.
MAX_PARTITION_VALUE_BYTES = 200
FULL_VALUE_SUFFIX = "_in_full"

_ESCAPED_CHARS_PATTERN = r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]"
_HASH_SUFFIX_PATTERN = "~[0-9a-f]{64}$"


def full_value_column(partition_column: str) -> str:
    return partition_column + FULL_VALUE_SUFFIX


def get_storage_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Return ``schema`` plus a full-value column for each string partition column."""
    full_value_cols = map(full_value_column, _get_string_columns(schema, partition_by))
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in full_value_cols)]
    )


def shorten_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shorten oversized partition values. The result matches :func:`get_storage_schema`."""
    for name in _get_string_columns(df.schema, partition_by):
        if full_value_column(name).lower() in map(str.lower, df.columns):
            raise ValueError(
                f"partitioning by {name} needs the name {full_value_column(name)}"
            )
        value = col(quoted(name))
        short_value = concat(left(value, lit(30)), lit("~"), sha2(value, 256))
        df = df.withColumns(
            {
                name: when(_is_too_long(value), short_value).otherwise(value),
                full_value_column(name): when(_is_too_long(value), value),
            }
        )
    return df


def restore_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore the original partition values of a DataFrame read with :func:`get_storage_schema`."""
    for name in _get_string_columns(df.schema, partition_by):
        full_value_col = full_value_column(name)
        df = df.withColumn(name, coalesce(quoted(full_value_col), quoted(name))).drop(
            full_value_col
        )
    return df


def get_shortened_columns(
    columns: Sequence[str], partition_by: Sequence[str]
) -> list[str]:
    """Return the partition columns of a stored table that may contain shortened values."""
    lowercase_names = set(map(str.lower, columns))
    return [
        name
        for name in partition_by
        if full_value_column(name).lower() in lowercase_names
    ]


def build_full_values_query(
    table: str, columns: Sequence[str], partition_by: Sequence[str]
) -> str:
    """Build view SQL that applies :func:`restore_partition_values` to a registered ``table``.

    Regular and shortened partitions are selected separately so that filters on the view still get
    partition pruning on the regular ones, which a plain ``coalesce`` would prevent.
    """
    shortened_cols = get_shortened_columns(columns, partition_by)
    full_value_cols = {full_value_column(name).lower() for name in shortened_cols}
    base_exprs = {
        name: quoted(name) for name in columns if name.lower() not in full_value_cols
    }
    base_query = f"SELECT {', '.join(base_exprs.values())} FROM {table}"
    if not shortened_cols:
        return base_query
    restored_exprs = base_exprs | {
        name: f"coalesce({quoted(full_value_column(name))}, {quoted(name)})"
        for name in shortened_cols
    }
    is_shortened = " OR ".join(
        f"({quoted(n)} RLIKE '{_HASH_SUFFIX_PATTERN}') IS TRUE" for n in shortened_cols
    )
    return (
        f"{base_query} WHERE NOT ({is_shortened}) "
        f"UNION ALL SELECT {', '.join(restored_exprs.values())} FROM {table} WHERE {is_shortened}"
    )


def _get_string_columns(schema: StructType, names: Sequence[str]) -> list[str]:
    lowercase_names = set(map(str.lower, names))
    return [
        f.name
        for f in schema
        if f.name.lower() in lowercase_names and f.dataType == StringType()
    ]


def _is_too_long(value: Column) -> Column:
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(_ESCAPED_CHARS_PATTERN)
    )
    may_exceed_limit = 3 * octet_length(value) > MAX_PARTITION_VALUE_BYTES
    return may_exceed_limit & (escaped_bytes > MAX_PARTITION_VALUE_BYTES)
