"""Detect implausible floor areas that pass the size filter, such as values in square feet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, count_if, isnotnull, when

from floorsift.functions.casts import is_finite, read_float
from floorsift.operators.joins import lookup_join
from floorsift.operators.ranks import value_counts, values_at_ranks
from floorsift.plans.curation import AREA_COLUMN, filter_finite_area
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

OUTLIER_SPREAD_MULTIPLIER = 3
# Floor area bucket boundaries, in square metres. An extra final bucket holds invalid values.
BAND_EDGES = (40, 80, 120, 200)


def floor_area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas more than three IQRs outside the quartiles for their district and type."""
    group_keys = ["administrative_area", "property_type"]
    records = read_table(spark, data_dir, "property_rows").select(
        "row_id", *group_keys, AREA_COLUMN
    )
    group_size = col("group_rows")
    quartiles = materialize(
        values_at_ranks(
            value_counts(filter_finite_area(records), group_keys, AREA_COLUMN),
            group_keys,
            {
                "lower_quartile": ceil(group_size / 4),
                "upper_quartile": ceil(group_size * 3 / 4),
            },
        )
    )
    q1 = col("lower_quartile").cast("double")
    q3 = col("upper_quartile").cast("double")
    margin = (q3 - q1) * OUTLIER_SPREAD_MULTIPLIER
    outlier_side = when(col(AREA_COLUMN) > q3 + margin, "high").when(
        col(AREA_COLUMN) < q1 - margin, "low"
    )
    with_quartiles = lookup_join(
        records, quartiles, group_keys, spread_by=["row_id"], nulls_equal=True
    )
    return (
        filter_finite_area(with_quartiles)
        .select(
            "row_id",
            AREA_COLUMN,
            "lower_quartile",
            "upper_quartile",
            outlier_side.alias("side"),
        )
        .filter(isnotnull("side"))
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each file's floor area distribution drifts from the overall one, from 0 to 1.

    ``drift`` is the total variation distance between the two bucketed distributions.
    """
    top_bucket = len(BAND_EDGES)
    invalid_bucket = len(BAND_EDGES) + 1
    bucket_columns = [f"band_{index}" for index in range(invalid_bucket + 1)]
    area_bucket = sum((col("area") >= edge).cast("int") for edge in BAND_EDGES)
    histograms = materialize(
        read_table(spark, data_dir, "property_rows")
        .withColumn("area", read_float(AREA_COLUMN))
        .withColumn(
            "band", when(is_finite("area"), area_bucket).otherwise(invalid_bucket)
        )
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("band") == index).alias(name)
                for index, name in enumerate(bucket_columns)
            ),
        )
    )
    overall_shares = histograms.agg(
        array(*(F.sum(name) / F.sum("row_count") for name in bucket_columns))
    ).scalar()
    shares = [col(name) / col("row_count") for name in bucket_columns]
    abs_diffs = (
        F.abs(share - col("overall")[index]) for index, share in enumerate(shares)
    )
    return histograms.withColumn("overall", overall_shares).select(
        "file_id",
        "row_count",
        shares[invalid_bucket].alias("unusable_share"),
        shares[top_bucket].alias("huge_share"),
        (sum(abs_diffs) / 2).alias("drift"),
    )
