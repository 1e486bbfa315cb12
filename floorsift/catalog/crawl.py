"""Crawl an output storage inventory and register its tables in the catalog.

Spark aggregates the inventory to one row per table and column, regardless of the file count. Only
those definitions are collected to the driver, which issues one statement per table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField

from floorsift.catalog.definitions import (
    TableDefinition,
    create_database,
    parse_type,
    register_table,
)
from floorsift.catalog.layout import TABLE_KEY, data_files
from floorsift.names import catalog_name, column_names
from floorsift.sources.tables import read_table
from floorsift.storage import join
from floorsift.workspace import materialize, new_output_path, unique_name

log = logging.getLogger(__name__)

COLUMN = [*TABLE_KEY, "column_name"]


@dataclass(frozen=True)
class Deployments:
    """Storage locations and database names for the deployments in an inventory.

    Tables are stored at ``<storage_root>/<database_name>/output/<table_name>``. ``prefix`` is
    prepended to every database name to isolate a trial crawl from the production catalog.
    """

    storage_root: str
    prefix: str = ""

    @classmethod
    def trial(cls, spark: SparkSession) -> "Deployments":
        """Return isolated deployments with a new storage root and a unique database prefix."""
        return cls(new_output_path(spark, "deployments"), f"{unique_name('trial')}_")

    def database(self, database_name: str) -> str:
        return self.prefix + catalog_name(database_name)

    def output_root(self, database_name: str) -> str:
        return join(self.storage_root, database_name, "output")

    def register(self, spark: SparkSession, columns_df: DataFrame) -> None:
        """Create or update tables from a DataFrame with the ``catalog_columns`` schema.

        Tables with a null ``data_type`` in any column are logged and skipped.
        """
        column_struct = struct("column_no", "column_name", "data_type", "is_partition")
        tables_df = columns_df.groupBy(*TABLE_KEY).agg(
            sort_array(collect_list(column_struct))
        )
        for database, table, columns in tables_df.toLocalIterator():
            create_database(spark, self.database(database), self.output_root(database))
            if conflicts := [
                column.column_name for column in columns if column.data_type is None
            ]:
                log.error(
                    "Skipped %s.%s: its files disagree on %s",
                    database,
                    table,
                    conflicts,
                )
            else:
                register_table(spark, self._definition(database, table, columns))

    def _definition(
        self, database: str, table: str, columns: Sequence[Row]
    ) -> TableDefinition:
        names = column_names([column.column_name for column in columns])
        return TableDefinition(
            self.database(database),
            catalog_name(table),
            join(self.output_root(database), table),
            tuple(
                StructField(name, parse_type(c.data_type))
                for name, c in zip(names, columns)
            ),
            tuple(name for name, column in zip(names, columns) if column.is_partition),
        )


def discover_columns(inventory_df: DataFrame) -> DataFrame:
    """Infer table columns from Parquet footers and ``name=value`` partition folders.

    Returns one row per table and lowercased column name. ``data_type`` is null if the footers have
    conflicting types, and ``conflicted`` is true for every row of that table. A table containing a
    file with no columns also gets a row with a null ``column_name``.
    """
    partition_folders = F.filter("folders", lambda folder: folder.contains("="))
    normalized_footer = transform(
        "footer_columns",
        lambda entry: entry.withField("column_name", lower(entry["column_name"])),
    )
    schemas_df = (
        data_files(inventory_df)
        .withColumn("partitions", transform(partition_folders, _partition_name))
        .groupBy(*TABLE_KEY, "partitions", "footer_columns")
        .agg(count("*").alias("files"))
        .withColumn("footer_columns", normalized_footer)
    )
    all_column_names = array_union("footer_columns.column_name", "partitions")
    matching_entries = F.filter(
        "footer_columns", lambda entry: entry["column_name"] == col("column_name")
    )
    partition_depth = nullif(array_position("partitions", col("column_name")), lit(0))
    is_partition = isnotnull("depth")
    resolved_type = when(col("least_type") == col("greatest_type"), col("least_type"))
    has_type_conflict = isnotnull("column_name") & isnull("data_type")
    return (
        schemas_df.select(
            "*", posexplode_outer(all_column_names).alias("position", "column_name")
        )
        .groupBy(*COLUMN)
        .agg(
            F.sum("files").alias("file_count"),
            F.min("position").alias("position"),
            F.min(partition_depth).alias("depth"),
            F.min(array_min(matching_entries["data_type"])).alias("least_type"),
            F.max(array_max(matching_entries["data_type"])).alias("greatest_type"),
        )
        .select(
            *COLUMN,
            coalesce("depth", "position").alias("column_no"),
            when(is_partition, "string").otherwise(resolved_type).alias("data_type"),
            is_partition.alias("is_partition"),
            "file_count",
        )
        .withColumn(
            "conflicted",
            bool_or(has_type_conflict).over(Window.partitionBy(*TABLE_KEY)),
        )
    )


def crawl(inventory_df: DataFrame, deployments: Deployments) -> DataFrame:
    """Register or update every table without a type conflict; return the discovered columns."""
    discovered_df = materialize(discover_columns(inventory_df))
    deployments.register(
        inventory_df.sparkSession, discovered_df.filter(isnotnull("column_name"))
    )
    return discovered_df


def compare_with_catalog(
    discovered_df: DataFrame, registered_df: DataFrame
) -> DataFrame:
    """Classify each column's schema change relative to the pre-crawl catalog definitions."""
    old_types_df = registered_df.select(*COLUMN, col("data_type").alias("old_type"))
    table_window = Window.partitionBy(*TABLE_KEY)
    was_discovered = isnotnull("file_count")
    was_registered = isnotnull("old_type")
    change_type = (
        when(~bool_or(was_discovered).over(table_window), "table_missing")
        .when(was_discovered & isnull("data_type"), "conflict")
        .when(bool_or("conflicted").over(table_window), "held")
        .when(~bool_or(was_registered).over(table_window), "table_added")
        .when(~was_registered, "added")
        .when(~was_discovered, "missing")
        .when(col("data_type") != col("old_type"), "retyped")
        .otherwise("unchanged")
    )
    uses_discovered_type = col("change").isin("table_added", "added", "retyped")
    new_type = when(uses_discovered_type, col("data_type")).otherwise(col("old_type"))
    return (
        discovered_df.join(old_types_df, COLUMN, "full")
        .withColumn("change", change_type)
        .filter(isnotnull("column_name"))
        .select(*COLUMN, "change", "old_type", new_type.alias("new_type"))
    )


def crawl_output_tables(
    spark: SparkSession, data_dir: str, deployments: Deployments | None = None
) -> DataFrame:
    """Register each output folder as a table and return the discovered columns."""
    inventory_df = read_table(spark, data_dir, "output_files")
    return (
        crawl(inventory_df, deployments or Deployments.trial(spark))
        .filter(isnotnull("column_name"))
        .select(
            *COLUMN,
            "data_type",
            "is_partition",
            "file_count",
            (~col("conflicted")).alias("registered"),
        )
    )


def recrawl_update_catalog(
    spark: SparkSession, data_dir: str, deployments: Deployments | None = None
) -> DataFrame:
    """Restore the exported catalog, update it in place from the files, and report each change.

    Tables and columns that are missing from storage are logged and remain registered.
    """
    deployments = deployments or Deployments.trial(spark)
    registered_df = read_table(spark, data_dir, "catalog_columns")
    deployments.register(spark, registered_df)
    discovered_df = crawl(read_table(spark, data_dir, "output_files"), deployments)
    missing_tables_df = (
        registered_df.join(discovered_df, TABLE_KEY, "left_anti")
        .select(*TABLE_KEY)
        .distinct()
    )
    for table in missing_tables_df.toLocalIterator():
        log.warning("The files of %s.%s have vanished; keeping it", *table)
    return compare_with_catalog(discovered_df, registered_df)


def _partition_name(folder: Column) -> Column:
    return lower(substring_index(folder, "=", 1))
