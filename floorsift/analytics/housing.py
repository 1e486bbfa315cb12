"""Housing stock statistics by district and floor area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    grouping,
    least,
    lit,
    when,
)

from floorsift.functions.casts import is_finite
from floorsift.functions.text import is_real_uprn
from floorsift.operators.dedup import top_n_per_key
from floorsift.operators.joins import join_nulls_equal
from floorsift.operators.ranks import value_counts, values_at_ranks
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    DEFAULT_RULES,
    filter_finite_area,
)
from floorsift.plans.current import get_latest_delivered
from floorsift.sources.tables import read_table

DISTRICT_COLUMN = "administrative_area"
# Floor area band width and lower bound of the last, open-ended band, in square metres.
BAND_WIDTH = 20
LAST_BAND_START = 300


def homes_by_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each dataset's published homes at district, region and total level."""
    rollup_cols = [DATASET_COLUMN, "region_name", DISTRICT_COLUMN]
    geo_level = (
        when(grouping("region_name") == 1, "total")
        .when(grouping(DISTRICT_COLUMN) == 1, "region")
        .otherwise("area")
    )
    return (
        read_table(spark, data_dir, "published_homes")
        .join(read_table(spark, data_dir, "admin_areas"), DISTRICT_COLUMN, "left")
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(
            geo_level.alias("geo_level"),
            F.count("*").alias("row_count"),
            count_distinct("uprn").alias("distinct_uprns"),
            avg(when(is_finite(AREA_COLUMN), col(AREA_COLUMN))).alias("mean_area"),
            (count_if(col(AREA_KNOWN_COLUMN) == 1) / F.count("*")).alias(
                "measured_share"
            ),
        )
        .select(
            DATASET_COLUMN,
            "geo_level",
            *rollup_cols[1:],
            "row_count",
            "distinct_uprns",
            "mean_area",
            "measured_share",
        )
    )


def floor_area_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of measured and modelled floor areas for each dataset."""
    basis = when(col(AREA_KNOWN_COLUMN) == 1, "measured").when(
        col(AREA_KNOWN_COLUMN) == 0, "modelled"
    )
    clamped_area = least(greatest(AREA_COLUMN, lit(0)), lit(LAST_BAND_START))
    band_start = (floor(clamped_area / BAND_WIDTH) * BAND_WIDTH).cast("int")
    basis_window = Window.partitionBy(DATASET_COLUMN, "basis")
    total_rows = F.sum("row_count").over(basis_window)
    return (
        read_table(spark, data_dir, "published_homes")
        .filter(is_finite(AREA_COLUMN))
        .groupBy(
            DATASET_COLUMN,
            basis.otherwise("unknown").alias("basis"),
            band_start.alias("band_start"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "share": col("row_count") / total_rows,
                "cumulative_share": F.sum("row_count").over(
                    basis_window.orderBy("band_start")
                )
                / total_rows,
            }
        )
    )


def largest_homes_per_area(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` largest measured homes per dataset and district, deduplicated by UPRN."""
    homes_df = (
        read_table(spark, data_dir, "published_homes")
        .filter(
            (col(AREA_KNOWN_COLUMN) == 1)
            & is_finite(AREA_COLUMN)
            & is_real_uprn("uprn")
        )
        .groupBy(DATASET_COLUMN, DISTRICT_COLUMN, "uprn")
        .agg(F.max(AREA_COLUMN).alias(AREA_COLUMN))
    )
    ranked_df = top_n_per_key(
        homes_df,
        [DATASET_COLUMN, DISTRICT_COLUMN],
        [desc(AREA_COLUMN), "uprn"],
        count,
        "size_rank",
    )
    return ranked_df.select(
        DATASET_COLUMN, DISTRICT_COLUMN, "size_rank", "uprn", AREA_COLUMN
    )


def large_home_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of homes meeting the minimum floor area, and the exact median area.

    Results are grouped by district and property type. Each property is deduplicated to its latest
    record and counted even if the curation job would filter it out.
    """
    group_cols = [DISTRICT_COLUMN, "property_type"]
    records_df = read_table(spark, data_dir, "property_rows").filter(
        is_real_uprn("uprn")
    )
    homes_df = DEFAULT_RULES.route(
        get_latest_delivered(filter_finite_area(records_df))
    ).combined
    area_counts_df = value_counts(homes_df, group_cols, AREA_COLUMN)
    group_size = col("group_rows")
    median_ranks = {"low": ceil(group_size / 2), "high": floor(group_size / 2) + 1}
    median_bounds_df = values_at_ranks(area_counts_df, group_cols, median_ranks)
    large_row_count = when(
        col("value") >= DEFAULT_RULES.minimum_area, col("rows")
    ).otherwise(0)
    large_counts_df = area_counts_df.groupBy(*group_cols).agg(
        F.sum(large_row_count).alias("large_count")
    )
    return join_nulls_equal(median_bounds_df, large_counts_df, group_cols).select(
        *group_cols,
        group_size.alias("home_count"),
        "large_count",
        (col("large_count") / group_size).alias("large_share"),
        ((col("low").cast("double") + col("high")) / 2).alias("median_area"),
    )
