"""Register a deployment's output folders as tables, inferring their schemas from the files."""

import logging
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField

from floorsift.catalog.definitions import (
    TableDefinition,
    create_database,
    full_name,
    register_table,
)
from floorsift.catalog.releases import is_released
from floorsift.names import catalog_name
from floorsift.storage import Storage, join, escape_globs

log = logging.getLogger(__name__)


def register_folders(
    spark: SparkSession, output_root: str, database: str, redefine: bool = False
) -> dict[str, str]:
    """Register each folder under ``output_root`` as a table and return the table names by folder.

    Existing tables are updated in place. If a folder is missing or has no consistent schema, this
    is logged and its table is left unchanged. Tables are never dropped unless ``redefine`` is set,
    which recreates those whose partitioning has changed. Views and tables that point to a release
    are skipped.
    """
    create_database(spark, database, output_root)
    folders = _visible_folders(Storage(spark), output_root)
    table_rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)", {"name": database}
    ).collect()
    existing_names = {table.tableName for table in table_rows if not table.isTemporary}
    released_names = {
        name for name in existing_names if is_released(spark, full_name(database, name))
    }
    tables_by_folder = {}
    for folder in folders:
        name = catalog_name(folder)
        if name in released_names:
            log.warning(
                "%s.%s does not follow the folder %s; leaving it",
                database,
                name,
                folder,
            )
        elif table := discover_table(spark, database, name, join(output_root, folder)):
            register_table(spark, table, redefine)
            tables_by_folder[folder] = table.full_name
    for name in sorted(
        existing_names - released_names - set(map(catalog_name, folders))
    ):
        log.warning("The files of %s.%s have vanished; keeping it", database, name)
    return tables_by_folder


def discover_table(
    spark: SparkSession, database: str, name: str, location: str
) -> TableDefinition | None:
    """Infer a table definition by merging the schemas of all Parquet files in a folder.

    Returns None if there are no files or their schemas conflict. Partition columns are always
    strings, so values such as ``007`` keep their leading zeros.
    """
    try:
        schema = (
            spark.read.option("mergeSchema", True)
            .parquet(escape_globs(location))
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        log.error("No schema for %s: %s", location, str(error).partition("\n")[0])
        return None
    partition_by = _partition_names(Storage(spark), location)
    columns = [field for field in schema if field.name.lower() not in partition_by]
    columns += [StructField(column, StringType()) for column in partition_by]
    return TableDefinition(database, name, location, tuple(columns), partition_by)


def _visible_folders(storage: Storage, path: str) -> list[str]:
    return [name for name in storage.folders(path) if not name.startswith(("_", "."))]


def _partition_names(storage: Storage, path: str) -> tuple[str, ...]:
    """Return the partition column names from the first ``name=value`` folder path.

    One path is enough because Spark has already validated that all paths are consistent.
    """
    for folder in _visible_folders(storage, path):
        if "=" in folder:
            name = unquote(folder.partition("=")[0]).lower()
            return (name, *_partition_names(storage, join(path, folder)))
    return ()
