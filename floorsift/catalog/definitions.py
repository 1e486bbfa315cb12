"""Create and update external Parquet tables without modifying their data files."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from floorsift.names import quoted
from floorsift.sinks.long_values import (
    FULL_VALUE_SUFFIX,
    build_full_values_query,
    get_shortened_columns,
)
from floorsift.storage import Storage, join

log = logging.getLogger(__name__)

_PARTITIONS_PER_STATEMENT = 100


@dataclass(frozen=True)
class TableDefinition:
    """An external Parquet table. ``columns`` includes the partition columns."""

    database: str
    name: str
    location: str
    columns: tuple[StructField, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        return full_name(self.database, self.name)

    @property
    def exact_name(self) -> str:
        """The full-value view's name if partition values may be shortened, else the table's name."""
        shortened_cols = get_shortened_columns(
            [field.name for field in self.columns], self.partition_by
        )
        return (
            full_name(self.database, self.name + FULL_VALUE_SUFFIX)
            if shortened_cols
            else self.full_name
        )

    def query(self) -> str:
        """Return SQL that selects the table's rows with their original, full partition values."""
        column_names = [field.name for field in self.columns]
        return build_full_values_query(self.full_name, column_names, self.partition_by)


def full_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def parse_type(type_name: str) -> DataType:
    """Parse a type name from a footer or catalog export, falling back to string if unknown."""
    try:
        (column,) = StructType.fromDDL(f"value {type_name}")
        return column.dataType
    except (PySparkException, ValueError):
        log.warning("Registering the unknown type %r as string", type_name)
        return StringType()


def create_database(spark: SparkSession, database: str, output_root: str) -> None:
    """Create a database if it does not exist.

    Its location is an empty folder next to the tables, because dropping a database deletes its
    location.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :folder",
        {"folder": Storage(spark).qualified(join(output_root, "_database"))},
    )


def describe(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, such as ``location`` and ``partition_columns``."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def register_table(
    spark: SparkSession,
    table: TableDefinition,
    redefine: bool = False,
    with_view: bool = True,
) -> None:
    """Create a table, or update an existing one to match ``table`` without dropping columns.

    By default, existing tables are altered in place and never dropped, so their partitioning
    cannot change: a new partition column is added as a data column, a missing one is retained, and
    both cases are logged. With ``redefine``, such an external table is dropped and recreated.

    Tables whose partition values may be shortened also get a ``<name>_in_full`` view.
    """
    storage = Storage(spark)
    storage.make_folder(table.location)
    # Qualify the path, or the catalog would resolve a relative one against the database location.
    table = replace(table, location=storage.qualified(table.location))
    if len(table.partition_by) == len(table.columns):
        log.warning(
            "%s has only partition columns and is left unpartitioned", table.full_name
        )
        table = replace(table, partition_by=())
    if spark.catalog.tableExists(table.full_name):
        table = _update_table(spark, table, redefine)
    else:
        _create(spark, table)
    if table.partition_by:
        spark.catalog.recoverPartitions(table.full_name)
    spark.catalog.refreshTable(table.full_name)
    if with_view and table.exact_name != table.full_name:
        define_view(spark, table.exact_name, table.query())


def define_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view or alter it atomically. Replacing it would briefly leave it unavailable."""
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query}")


def add_partitions(
    spark: SparkSession, table: TableDefinition, partition_locations: Mapping[str, str]
) -> None:
    """Add partitions stored outside the table, given a location per ``name=value/...`` path."""
    partitions = list(partition_locations.items())
    for offset in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
        clauses, params = [], {}
        for i, (folder, location) in enumerate(
            partitions[offset : offset + _PARTITIONS_PER_STATEMENT]
        ):
            partition_values = [
                unquote(segment.partition("=")[2]) for segment in folder.split("/")
            ]
            param_names = [
                f"value_{i}_{depth}" for depth in range(len(partition_values))
            ]
            spec = ", ".join(
                f"{quoted(column)} = :{param}"
                for column, param in zip(table.partition_by, param_names)
            )
            clauses.append(f"PARTITION ({spec}) LOCATION :location_{i}")
            params |= dict(zip(param_names, partition_values)) | {
                f"location_{i}": location
            }
        spark.sql(
            f"ALTER TABLE {table.full_name} ADD IF NOT EXISTS {' '.join(clauses)}",
            params,
        )


def _create(spark: SparkSession, table: TableDefinition) -> None:
    partition_cols_sql = ", ".join(map(quoted, table.partition_by))
    spark.sql(
        f"CREATE TABLE {table.full_name} ({_to_ddl(table.columns)}) USING parquet "
        # Otherwise Spark treats brackets and asterisks in the location as a glob pattern.
        "OPTIONS ('__globPaths__' 'false') "
        + (f"PARTITIONED BY ({partition_cols_sql}) " if partition_cols_sql else "")
        + "LOCATION :folder",
        {"folder": table.location},
    )
    log.info("Registered %s at %s", table.full_name, table.location)


def _update_table(
    spark: SparkSession, table: TableDefinition, redefine: bool
) -> TableDefinition:
    """Apply new columns and type changes, retain missing columns, and return the new definition."""
    registered_fields = {
        field.name.lower(): field for field in spark.table(table.full_name).schema
    }
    discovered_fields = {field.name.lower(): field for field in table.columns}
    for name in registered_fields.keys() - discovered_fields.keys():
        log.warning(
            "Column %s of %s is in none of its files; keeping it", name, table.full_name
        )
    added_fields = [
        field
        for name, field in discovered_fields.items()
        if name not in registered_fields
    ]
    retyped_fields = {
        name: StructField(field.name, discovered_fields[name].dataType)
        for name, field in registered_fields.items()
        if name in discovered_fields
        and field.dataType != discovered_fields[name].dataType
    }
    merged_table = replace(
        table, columns=(*(registered_fields | retyped_fields).values(), *added_fields)
    )

    metadata = describe(spark, table.full_name)
    partition_cols = tuple(metadata.get("partition_columns", ()))
    location_changed = Storage(spark).qualified(metadata["location"]) != table.location
    # After a location change, existing partitions would still point to their old folders.
    needs_recreate = partition_cols != table.partition_by or (
        location_changed and bool(partition_cols)
    )
    if (location_changed or (needs_recreate and redefine)) and metadata[
        "type"
    ] != "EXTERNAL":
        raise ValueError(
            f"{table.full_name} is managed, so its folder belongs to the catalog"
        )
    if needs_recreate and redefine:
        log.warning(
            "Redefining %s, partitioned by %s", table.full_name, table.partition_by
        )
        spark.sql(f"DROP TABLE {table.full_name}")
        _create(spark, merged_table)
        return merged_table
    if needs_recreate:
        message = (
            "%s stays partitioned by %s, but its files in %s are by %s; redefine it"
        )
        log.error(
            message, table.full_name, partition_cols, table.location, table.partition_by
        )
    if location_changed and not partition_cols:
        spark.sql(
            f"ALTER TABLE {table.full_name} SET LOCATION :folder",
            {"folder": table.location},
        )
    if retyped_fields:
        columns = sorted(
            (registered_fields | retyped_fields).values(),
            key=lambda f: f.name in partition_cols,
        )
        _set_columns(spark, table, columns)
    if added_fields:
        spark.sql(
            f"ALTER TABLE {table.full_name} ADD COLUMNS ({_to_ddl(added_fields)})"
        )
    return replace(merged_table, partition_by=partition_cols)


def _set_columns(
    spark: SparkSession, table: TableDefinition, columns: Sequence[StructField]
) -> None:
    # Spark SQL cannot change a column's type in a Parquet table, so use the JVM session catalog.
    jvm_session = spark._jsparkSession
    session_state = jvm_session.sessionState()
    session_state.catalog().alterTableSchema(
        session_state.sqlParser().parseTableIdentifier(table.full_name),
        jvm_session.parseDataType(StructType(list(columns)).json()),
    )


def _to_ddl(columns: Sequence[StructField]) -> str:
    return StructType(list(columns)).toNullable().toDDL()
