"""Data profiling reports for the raw columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from floorsift.functions.casts import read_float, read_int
from floorsift.functions.text import normalize_label, is_blank
from floorsift.operators.joins import skew_join
from floorsift.plans.curation import AREA_COLUMN, AREA_KNOWN_COLUMN
from floorsift.sources.tables import RECORD_COLUMNS, read_table
from floorsift.workspace import materialize


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, length range and mode for each record column."""
    value, frequency = col("value"), col("rows")
    frequencies = (
        read_table(spark, data_dir, "property_rows")
        .unpivot([], list(RECORD_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # A zero-count null placeholder gives every column an output row, even for empty input.
    placeholder_rows = spark.range(1, numPartitions=1).select(
        explode(lit(list(RECORD_COLUMNS))), lit(None), lit(0)
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull(value), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_blank(value), frequency).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            F.min(when(isnotnull(value), struct(-frequency, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(isnotnull(value), frequency).otherwise(0)).alias("top_count"),
        )
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw area and flag values that cast to null, with row, file and sender counts."""
    malformed_values = [
        when(isnull(cast_fn(name)), col(name)).alias(name)
        for name, cast_fn in ((AREA_COLUMN, read_float), (AREA_KNOWN_COLUMN, read_int))
    ]
    failures_per_file = materialize(
        read_table(spark, data_dir, "property_rows")
        .select("row_id", "file_id", *malformed_values)
        .unpivot(
            ["row_id", "file_id"],
            [AREA_COLUMN, AREA_KNOWN_COLUMN],
            "column_name",
            "raw_value",
        )
        .filter(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value", "file_id")
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
    )
    senders = read_table(spark, data_dir, "source_files").select("file_id", "sender")
    return (
        skew_join(
            failures_per_file, senders, ["file_id"], spread_by=["row_id"], how="left"
        )
        .groupBy("column_name", "raw_value")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("file_count"),
            count_distinct("sender").alias("sender_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered district names with the official list, suggesting matches for unknown ones."""
    district_column = "administrative_area"
    official_districts = read_table(spark, data_dir, "admin_areas").select(
        district_column, lit(True).alias("listed")
    )
    suggestions = official_districts.groupBy(
        normalize_label(district_column).alias("folded")
    ).agg(F.min(district_column).alias("suggested_area"))
    delivered_districts = (
        read_table(spark, data_dir, "property_rows")
        .groupBy(district_column)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("file_count"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    status = when(isnull("listed"), "unknown").when(
        isnull("row_count"), "never_delivered"
    )
    return (
        delivered_districts.join(official_districts, district_column, "full")
        .withColumn("folded", when(isnull("listed"), normalize_label(district_column)))
        .join(suggestions, "folded", "left")
        .select(
            district_column,
            status.otherwise("delivered").alias("status"),
            "row_count",
            "file_count",
            "last_delivered_at",
            "suggested_area",
        )
        .fillna(0)
    )
