"""Storage layout reports built from the ``output_files`` inventory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    forall,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    row_number,
    size,
    split,
    substr,
    transform,
    when,
)

from floorsift.functions.text import percent_decode
from floorsift.sinks.sizing import DEFAULT_SIZING
from floorsift.sources.tables import read_table

TABLE_KEY = ["database_name", "table_name"]

_DATA_FILE_KEY_PATTERN = r"\Aoutput(?:/[^/_.][^/]*+){2,}\z"
_AREA_PARTITION_PREFIX = "administrative_area="
# Hive's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def data_files(inventory_df: DataFrame) -> DataFrame:
    """Return the Parquet files under ``output/<table>/``, excluding marker and temporary files.

    Adds ``table_name`` and ``folders`` (the path segments between the table and the file name),
    and drops incomplete entries from ``footer_columns``.
    """
    segments = split("object_key", "/")
    complete_entries = F.filter(
        "footer_columns",
        lambda entry: isnotnull(entry["column_name"]) & isnotnull(entry["data_type"]),
    )
    return inventory_df.filter(
        isnotnull("footer_columns") & col("object_key").rlike(_DATA_FILE_KEY_PATTERN)
    ).withColumns(
        {
            "table_name": get(segments, 1),
            "folders": F.slice(segments, 3, size(segments) - 3),
            "footer_columns": complete_entries,
        }
    )


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's partitions with their size statistics, for updating the catalog."""
    is_partitioned = (size("folders") > 0) & forall(
        "folders", lambda name: name.contains("=")
    )
    area_folder = get(
        F.filter("folders", lambda name: name.startswith(_AREA_PARTITION_PREFIX)), 0
    )
    encoded_area = nullif(
        substr(area_folder, lit(len(_AREA_PARTITION_PREFIX) + 1)), lit(_NULL_PARTITION)
    )
    return (
        data_files(read_table(spark, data_dir, "output_files"))
        .filter(is_partitioned)
        .groupBy(*TABLE_KEY, "folders")
        .agg(
            *_totals("row_count", "size_bytes"),
            F.max("written_at").alias("last_written_at"),
        )
        .select(
            *TABLE_KEY,
            array_join("folders", "/").alias("partition_path"),
            percent_decode(encoded_area).alias("administrative_area"),
            "file_count",
            "row_count",
            "size_bytes",
            "last_written_at",
        )
    )


def file_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's distinct file schemas, versioned in order of first appearance."""
    column_signatures = transform(
        "footer_columns",
        lambda entry: concat_ws(":", entry["column_name"], entry["data_type"]),
    )
    version_window = Window.partitionBy(*TABLE_KEY).orderBy(
        "first_written_at", "signature"
    )
    return (
        data_files(read_table(spark, data_dir, "output_files"))
        .groupBy(*TABLE_KEY, array_join(column_signatures, ",").alias("signature"))
        .agg(
            *_totals("row_count"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
        .select(
            *TABLE_KEY,
            "signature",
            row_number().over(version_window).alias("version_no"),
            "file_count",
            "row_count",
            "first_written_at",
            "last_written_at",
        )
    )


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with too many files for their row count, and the files compaction would save."""
    folder = regexp_extract("object_key", r"(?s)\A.*/", 0).alias("folder")
    file_count, *size_aggs = _totals("row_count", "size_bytes")
    return (
        data_files(read_table(spark, data_dir, "output_files"))
        .groupBy("database_name", folder)
        .agg(
            file_count, count_if(col("row_count") == 0).alias("empty_files"), *size_aggs
        )
        .withColumn("planned_files", DEFAULT_SIZING.files_column(col("row_count")))
        .withColumn("files_saved", col("file_count") - col("planned_files"))
        .filter(col("files_saved") > 0)
    )


def storage_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned objects in output storage, with the reason each belongs to no table.

    ``broken_file`` is the most severe: it is stored with a table's data files and fails every
    query that reads it.
    """
    object_key = col("object_key")
    is_parquet = isnotnull("footer_columns")
    is_data_path = object_key.rlike(_DATA_FILE_KEY_PATTERN)
    cause = (
        when(is_data_path, "broken_file")
        .when(object_key.rlike(r"(?:\A|/)_temporary/"), "unfinished_write")
        .when(object_key.rlike(r"(?:\A|/)[_.]"), "marker_or_hidden")
        .otherwise("outside_any_table")
    )
    return (
        read_table(spark, data_dir, "output_files")
        .filter(~(is_data_path & is_parquet))
        .select(
            "output_id",
            "database_name",
            object_key,
            cause.alias("cause"),
            "size_bytes",
            "written_at",
        )
    )


def _totals(*columns: str) -> list[Column]:
    """Build aggregates for the file count and the sums of ``columns``, treating null as 0."""
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in columns)
    return [count("*").alias("file_count"), *sums]
