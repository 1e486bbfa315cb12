"""Validate the published datasets and diff them against a full rebuild."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from floorsift.functions.casts import is_finite
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import AREA_COLUMN, AREA_KNOWN_COLUMN, DEFAULT_RULES
from floorsift.plans.current import get_latest_delivered, get_latest_published
from floorsift.sources.tables import read_table


def validate_published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data quality rule, per dataset."""
    row_violations = {
        "area_minimum": col(AREA_COLUMN) < DEFAULT_RULES.minimum_area,
        "area_finite": ~is_finite(AREA_COLUMN),
        "flag_valid": isnull(AREA_KNOWN_COLUMN) | ~col(AREA_KNOWN_COLUMN).isin(0, 1),
        "uprn_present": isnull("uprn"),
    }
    row_count = col("rows")
    rows_with_uprn = when(isnotnull("uprn"), row_count).otherwise(0)
    # The aggregation leaves one row per UPRN and dataset, so duplicates do not inflate this count.
    datasets_per_uprn = count("*").over(Window.partitionBy("uprn"))
    uprn_violation_counts = {
        "uprn_unique": when(row_count > 1, rows_with_uprn).otherwise(0),
        "one_dataset": when(datasets_per_uprn > 1, rows_with_uprn).otherwise(0),
    }
    rule_names = [*row_violations, *uprn_violation_counts]
    return (
        read_table(spark, data_dir, "published_homes")
        .groupBy("uprn", DATASET_COLUMN)
        .agg(
            count("*").alias("rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in row_violations.items()
            ),
        )
        .withColumns(uprn_violation_counts)
        .groupBy(DATASET_COLUMN)
        .agg(
            F.sum(row_count).alias("checked_rows"),
            map_from_arrays(lit(rule_names), array(*map(F.sum, rule_names))).alias(
                "failures"
            ),
        )
        .select(
            DATASET_COLUMN,
            "checked_rows",
            explode("failures").alias("rule_name", "failed_rows"),
        )
        .select(DATASET_COLUMN, "rule_name", "checked_rows", "failed_rows")
        .withColumn("passed", col("failed_rows") == 0)
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties a full rebuild would add, remove, move between datasets or resize."""
    published_df = read_table(spark, data_dir, "published_homes")
    current_df = get_latest_published(
        published_df.select("uprn", DATASET_COLUMN, AREA_COLUMN, "written_at")
    ).select(
        "uprn",
        col(DATASET_COLUMN).alias("old_dataset"),
        col(AREA_COLUMN).alias("old_area"),
    )
    rebuilt_df = get_latest_delivered(
        DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows"))
    ).select(
        "uprn",
        col(DATASET_COLUMN).alias("new_dataset"),
        col(AREA_COLUMN).alias("new_area"),
    )
    change_type = (
        when(isnull("old_dataset"), "added")
        .when(isnull("new_dataset"), "removed")
        .when(col("old_dataset") != col("new_dataset"), "moved")
        .when(col("old_area") != col("new_area"), "resized")
    )
    return (
        current_df.join(rebuilt_df, "uprn", "full")
        .withColumn("change", change_type)
        .filter(isnotnull("change"))
        .select("uprn", "change", "old_dataset", "new_dataset", "old_area", "new_area")
    )
