"""Suggest corrections for values that cause the job to drop or misroute a record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    struct,
    when,
)

from floorsift.functions.casts import is_finite, read_float
from floorsift.functions.text import normalize_label, normalize_postcode
from floorsift.operators.joins import lookup_join, skew_join
from floorsift.plans.curation import AREA_COLUMN
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

SQUARE_METRES_PER_SQUARE_FOOT = 0.09290304
# Few homes reach this value in square metres, and few fall below it in square feet.
SQUARE_FEET_THRESHOLD = 300
# Fewer oversized areas than this could be real mansions, so the file's unit is left undecided.
MIN_AREAS_FOR_UNIT_INFERENCE = 3

_UNIT_SUFFIX_PATTERN = r"(?i)\A *(\d+(?:\.\d+)?) *(?:m2|m²|sqm) *\z"
# One or two decimal places only: a comma before three digits is more likely a thousands separator.
_DECIMAL_COMMA_PATTERN = r"\A *\d+,\d{1,2} *\z"


def repair_floor_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert areas with a decimal comma, with a unit suffix, or in square feet to square metres.

    The job drops the first two as malformed, and publishes undersized homes for the third. A file
    is inferred to be in square feet if more than three quarters of its valid areas are at least
    ``SQUARE_FEET_THRESHOLD``. If that is only one or two values, its areas are returned as
    ``undecided`` with no repaired value.
    """
    raw_area, area = col(AREA_COLUMN), col("area")
    records = read_table(spark, data_dir, "property_rows").select(
        "row_id", "file_id", AREA_COLUMN
    )
    normalized_area = (
        when(
            raw_area.rlike(_DECIMAL_COMMA_PATTERN),
            replace(raw_area, lit(","), lit(".")),
        )
        .when(
            raw_area.rlike(_UNIT_SUFFIX_PATTERN),
            regexp_extract(raw_area, _UNIT_SUFFIX_PATTERN, 1),
        )
        .otherwise(raw_area)
    )
    is_valid_area = is_finite(area) & (area > 0)
    inferred_units = materialize(
        records.withColumn("area", read_float(normalized_area))
        .groupBy("file_id")
        .agg(
            count_if(is_valid_area).alias("areas"),
            count_if(is_valid_area & (area >= SQUARE_FEET_THRESHOLD)).alias("huge"),
        )
        .filter(col("huge") * 4 > col("areas") * 3)
        .select(
            "file_id",
            (col("huge") >= MIN_AREAS_FOR_UNIT_INFERENCE).alias("in_square_feet"),
        )
    )
    repair_type = (
        when(raw_area.rlike(_UNIT_SUFFIX_PATTERN), "unit_suffix")
        .when(col("in_square_feet"), "square_feet")
        .when(~col("in_square_feet"), "undecided")
        .when(raw_area.rlike(_DECIMAL_COMMA_PATTERN), "decimal_comma")
    )
    conversion_factor = when(
        col("repair") == "square_feet", SQUARE_METRES_PER_SQUARE_FOOT
    ).when(col("repair") != "undecided", 1.0)
    return (
        lookup_join(
            records, inferred_units, ["file_id"], spread_by=["row_id"], how="left"
        )
        .withColumns({"repair": repair_type, "area": read_float(normalized_area)})
        .filter(isnotnull("repair") & is_valid_area)
        .select(
            "row_id",
            "file_id",
            raw_area.alias("raw_area"),
            "repair",
            (area * conversion_factor).cast("float").alias("repaired_area"),
        )
    )


def repair_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official district for records whose district is missing, misspelt or retired.

    Such records would otherwise create spurious partitions. A name that differs from an official
    one only in case or surrounding spaces is corrected; otherwise the most frequent official
    district among records with the same postcode is used.
    """
    district_column = "administrative_area"
    official_districts = read_table(spark, data_dir, "admin_areas")
    name_lookup = official_districts.groupBy(
        normalize_label(district_column).alias("folded")
    ).agg(F.min(district_column).alias("by_name"))
    records = read_table(spark, data_dir, "property_rows").select(
        "row_id", district_column, normalize_postcode("postcode").alias("postcode")
    )
    postcode_counts = materialize(records.groupBy("postcode", district_column).count())
    postcode_lookup = (
        lookup_join(
            postcode_counts,
            official_districts,
            [district_column],
            spread_by=["postcode"],
            how="semi",
        )
        .groupBy("postcode")
        .agg(
            F.min(struct(-col("count"), district_column))[district_column].alias(
                "by_postcode"
            )
        )
    )
    unmatched_names = (
        postcode_counts.select(district_column)
        .distinct()
        .join(official_districts, district_column, "anti")
        .withColumn("folded", normalize_label(district_column))
        .join(name_lookup, "folded", "left")
    )
    unmatched_records = materialize(
        lookup_join(
            records,
            unmatched_names,
            [district_column],
            spread_by=["row_id"],
            nulls_equal=True,
        )
    )
    return skew_join(
        unmatched_records,
        postcode_lookup,
        ["postcode"],
        spread_by=["row_id"],
        how="left",
    ).select(
        "row_id",
        district_column,
        coalesce("by_name", "by_postcode").alias("official_area"),
        when(isnotnull("by_name"), "spelling")
        .when(isnotnull("by_postcode"), "postcode")
        .alias("basis"),
    )
