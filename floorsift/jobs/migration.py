"""Migrate a table whose files have conflicting column types to one schema, and partition it."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, when
from pyspark.sql.types import StructField, StructType

from floorsift.catalog.definitions import (
    TableDefinition,
    full_name,
    parse_type,
    register_table,
)
from floorsift.functions.casts import is_finite
from floorsift.functions.text import null_if_empty
from floorsift.names import catalog_name
from floorsift.operators.cleaning import cast_columns, union_all
from floorsift.operators.joins import join_nulls_equal
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import AREA_COLUMN, AREA_KNOWN_COLUMN
from floorsift.sinks.long_values import (
    full_value_column,
    get_storage_schema,
    restore_partition_values,
)
from floorsift.sinks.parquet import (
    recover_pending_replacements,
    staged_replacement,
    write_parquet,
)
from floorsift.sources.batches import (
    FILES_PER_BATCH,
    iter_file_batches,
    reader_paths,
    list_table_files,
)
from floorsift.sources.tables import empty_dataframe
from floorsift.workspace import materialize

DISTRICT_COLUMN = "administrative_area"
TARGET_TYPES = {AREA_COLUMN: "float", AREA_KNOWN_COLUMN: "int"}

# Files are grouped for reading by their schema and by whether they are in a district partition.
_LAYOUT_COLUMNS = ["footer_columns", "in_folder"]


def migrate_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rewrite a table of homes with a float area and an integer flag, partitioned by district.

    Each file is read with the schema in its own footer. New files are fully written before they are
    swapped in, and only then is the table redefined. Rerunning completes an interrupted migration
    and leaves the files of a completed one unchanged. A file that is not readable Parquet fails the
    migration before anything is modified. Files are processed in batches of ``batch_files``.

    Returns ``converted_rows`` per district: the number of rows this call found stored as strings.
    """
    recover_pending_replacements(spark, location)
    is_partitioned = col("object_key").startswith(f"{DISTRICT_COLUMN}=")
    files_df = list_table_files(spark, location).withColumn("in_folder", is_partitioned)
    sample_keys = array(F.min("object_key")).alias("keys")
    layout_samples = sorted(
        files_df.groupBy(*_LAYOUT_COLUMNS).agg(sample_keys).collect()
    )
    counts_df = empty_dataframe(
        spark, StructType.fromDDL(f"{DISTRICT_COLUMN} string, converted_rows long")
    )
    if not layout_samples:
        return counts_df
    schema = _read_file_groups(spark, location, layout_samples).schema
    if not all(
        sample.in_folder and _has_target_types(sample) for sample in layout_samples
    ):
        with staged_replacement(spark, location) as staging_path:
            for batch in iter_file_batches(files_df, _LAYOUT_COLUMNS, batch_files):
                rows = _read_file_groups(spark, location, batch)
                aligned_df = empty_dataframe(spark, schema).unionByName(
                    rows, allowMissingColumns=True
                )
                write_parquet(aligned_df, staging_path, [DISTRICT_COLUMN], "append")
                if legacy_groups := [
                    file_group
                    for file_group in batch
                    if not _has_target_types(file_group)
                ]:
                    counts_df = _add_counts(
                        counts_df, _read_file_groups(spark, location, legacy_groups)
                    )
    columns = tuple(get_storage_schema(schema, [DISTRICT_COLUMN]))
    register_table(
        spark,
        TableDefinition(database, name, location, columns, (DISTRICT_COLUMN,)),
        redefine=True,
    )
    return counts_df


def migrate_datasets(
    spark: SparkSession, database: str, locations: Mapping[str, str]
) -> DataFrame:
    """Migrate each dataset's table, and return per-district statistics read from that table."""
    finite_area = when(is_finite(AREA_COLUMN), col(AREA_COLUMN).cast("double"))
    summaries = [
        empty_dataframe(
            spark,
            StructType.fromDDL(
                f"{DATASET_COLUMN} string, {DISTRICT_COLUMN} string, row_count long, converted_rows long, "
                "measured_rows long, finite_rows long, mean_area double"
            ),
        )
    ]
    for dataset, location in locations.items():
        converted_counts_df = migrate_table(
            spark, database, catalog_name(dataset), location
        )
        table_df = spark.table(full_name(database, catalog_name(dataset)))
        district_stats_df = (
            restore_partition_values(table_df, [DISTRICT_COLUMN])
            .groupBy(DISTRICT_COLUMN)
            .agg(
                count("*").alias("row_count"),
                count_if(col(AREA_KNOWN_COLUMN) == 1).alias("measured_rows"),
                count(finite_area).alias("finite_rows"),
                avg(finite_area).alias("mean_area"),
            )
        )
        summary_df = join_nulls_equal(
            district_stats_df, converted_counts_df, [DISTRICT_COLUMN], "left"
        ).fillna(0, "converted_rows")
        summaries.append(
            summary_df.withColumn(DATASET_COLUMN, lit(dataset)).select(
                summaries[0].columns
            )
        )
    return union_all(summaries)


def _add_counts(counts_df: DataFrame, rows: DataFrame) -> DataFrame:
    combined_df = counts_df.union(rows.select(DISTRICT_COLUMN, lit(1)))
    return materialize(
        combined_df.groupBy(DISTRICT_COLUMN).agg(
            F.sum("converted_rows").alias("converted_rows")
        )
    )


def _has_target_types(file_group: Row) -> bool:
    return all(
        TARGET_TYPES.get(name, dtype) == dtype
        for name, dtype in file_group.footer_columns
    )


def _read_file_groups(
    spark: SparkSession, location: str, file_groups: Sequence[Row]
) -> DataFrame:
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union,
        (_read_file_group(spark, location, file_group) for file_group in file_groups),
    )


def _read_file_group(spark: SparkSession, location: str, file_group: Row) -> DataFrame:
    """Read files that share a layout and cast them to the target types.

    An empty district becomes null, as it does in a partition path.
    """
    types = dict(file_group.footer_columns) | (
        {DISTRICT_COLUMN: "string"} if file_group.in_folder else {}
    )
    types.pop(full_value_column(DISTRICT_COLUMN), None)
    schema = StructType(
        [StructField(name, parse_type(dtype)) for name, dtype in types.items()]
    )
    reader = spark.read.schema(get_storage_schema(schema, [DISTRICT_COLUMN])).option(
        "basePath", location
    )
    df = restore_partition_values(
        reader.parquet(*reader_paths(location, [file_group])), [DISTRICT_COLUMN]
    )
    string_columns = [name for name in TARGET_TYPES if types.get(name) == "string"]
    df = cast_columns(
        df,
        floats=[AREA_COLUMN] * (AREA_COLUMN in string_columns),
        integers=[AREA_KNOWN_COLUMN] * (AREA_KNOWN_COLUMN in string_columns),
    )
    casts = {
        name: col(name).cast(target_type)
        for name, target_type in TARGET_TYPES.items()
        if name in types
    }
    return df.withColumns(
        casts | {DISTRICT_COLUMN: null_if_empty(col(DISTRICT_COLUMN))}
    )
