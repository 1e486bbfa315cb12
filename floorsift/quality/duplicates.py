"""Reports on records that per-file deduplication by exact id merges incorrectly or misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lpad,
    struct,
    trim,
    when,
)

from floorsift.functions.text import is_real_uprn, place
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import AREA_COLUMN, DEFAULT_RULES, cast_record_types
from floorsift.sources.tables import read_table

UPRN_DIGITS = 12


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates within a file, where the output depends on which one is kept."""
    route = coalesce(DEFAULT_RULES.dataset(), lit(""))
    return (
        cast_record_types(
            DEFAULT_RULES.qualifying(read_table(spark, data_dir, "property_rows"))
        )
        .groupBy("uprn", "file_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct("property_type")).alias("type_count"),
            F.min(AREA_COLUMN).alias("min_area"),
            F.max(AREA_COLUMN).alias("max_area"),
            (F.min(route) != F.max(route)).alias("route_differs"),
        )
        .filter((col("type_count") > 1) | (col("min_area") != col("max_area")))
        .select(
            "file_id",
            "uprn",
            "copies",
            "type_count",
            "min_area",
            "max_area",
            "route_differs",
        )
    )


def cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties that are published more than once, including as both flat and house."""
    flat_count, house_count = (
        count_if(col(DATASET_COLUMN) == name) for name in ("flats", "houses")
    )
    return (
        DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows"))
        .filter(isnotnull("uprn"))
        .groupBy("uprn")
        .agg(
            flat_count.alias("flats_rows"),
            house_count.alias("houses_rows"),
            ((flat_count > 0) & (house_count > 0)).alias("in_both"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
            count_distinct(AREA_COLUMN).alias("distinct_areas"),
        )
        .filter(col("flats_rows") + col("houses_rows") > 1)
    )


def find_uprn_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by different addresses within a file, of which only one is published.

    These are key collisions, not duplicates: the id is missing, a placeholder or a neighbour's.
    """
    return (
        DEFAULT_RULES.qualifying(read_table(spark, data_dir, "property_rows"))
        .groupBy("file_id", "uprn")
        .agg(count_distinct(place("address", "postcode")).alias("place_count"))
        .filter(col("place_count") > 1)
        .withColumns(
            {"lost_homes": col("place_count") - 1, "is_real_uprn": is_real_uprn("uprn")}
        )
    )


def uprn_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently formatted ids (e.g. no leading zeros) and count the missed duplicates."""
    file_counts = (
        read_table(spark, data_dir, "property_rows")
        .filter(col("uprn").rlike(rf"\A *+(?=0*+[1-9])\d{{1,{UPRN_DIGITS}}} *+\z"))
        .groupBy("uprn", "file_id")
        .agg(count("*").alias("rows"))
        .withColumn("canonical_uprn", lpad(trim("uprn"), UPRN_DIGITS, "0"))
    )
    # The grouping sets yield a row per variant and a row per file; the next aggregation uses both.
    is_variant_row = isnotnull("uprn")
    variant_row_count = when(is_variant_row, col("rows"))
    extra_variants = when(~is_variant_row, col("entries") - 1)
    return (
        file_counts.groupingSets(
            [["canonical_uprn", "uprn"], ["canonical_uprn", "file_id"]],
            "canonical_uprn",
            "uprn",
            "file_id",
        )
        .agg(F.sum("rows").alias("rows"), count("*").alias("entries"))
        .groupBy("canonical_uprn")
        .agg(
            count("uprn").alias("spelling_count"),
            F.sum(variant_row_count).alias("row_count"),
            F.min(when(is_variant_row, struct(-variant_row_count, "uprn")))[
                "uprn"
            ].alias("commonest_spelling"),
            F.sum(extra_variants).alias("missed_duplicates"),
        )
        .filter(col("spelling_count") > 1)
    )
