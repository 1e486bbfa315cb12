"""Approximate statistics from mergeable sketches: one scan, shuffle size independent of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from floorsift.plans.curation import AREA_COLUMN, DEFAULT_RULES, filter_finite_area
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

# 2**14 retained hashes: exact up to that many distinct ids, with a 0.8% standard error beyond.
SKETCH_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95)
# A percentile's rank error is at most 1/1000 of the group size.
RANK_ACCURACY = 1000
MIN_FREQUENT_SHARE = 0.005
# With this many counters, the count error is below 0.1% of the total row count.
MAX_TRACKED_IDS = 4096
_MERGE_GROUPS = 256


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct UPRNs per district and overall."""
    # Keep nulls as null: the sketch ignores them, but would count the hash of a null.
    uprn_hash = when(isnotnull("uprn"), xxhash64("uprn"))
    districts_df = materialize(
        read_table(spark, data_dir, "property_rows")
        .groupBy("administrative_area")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(uprn_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    total_df = districts_df.agg(
        lit(None).cast("string").alias("administrative_area"),
        coalesce(F.sum("rows"), lit(0)).alias("rows"),
        theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )
    return (
        districts_df.withColumn("is_total", lit(False))
        .unionByName(total_df.withColumn("is_total", lit(True)))
        .select(
            "is_total",
            "administrative_area",
            col("rows").alias("row_count"),
            theta_sketch_estimate("sketch").alias("approx_uprns"),
        )
    )


def approx_floor_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate floor area percentiles of raw flats and houses per district, to assess the cutoff."""
    group_cols = ["administrative_area", "property_type"]
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        filter_finite_area(
            DEFAULT_RULES.route(read_table(spark, data_dir, "property_rows")).combined
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(AREA_COLUMN, quantiles, RANK_ACCURACY).alias("areas"),
        )
        .select(
            *group_cols, "row_count", posexplode("areas").alias("index", "floor_area")
        )
        .select(
            *group_cols,
            get(lit(list(PERCENTILES)), "index").alias("percentile"),
            "row_count",
            "floor_area",
        )
    )


def find_frequent_uprns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UPRNs on at least 0.5% of rows: placeholder values that deduplication would collapse.

    To avoid false negatives, the reporting threshold is 75% of that share.
    """
    threshold = MIN_FREQUENT_SHARE * 0.75
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_IDS}), {round(2 / threshold)})"
    # Merge in two stages so that no single task receives the sketches of every map task.
    return (
        read_table(spark, data_dir, "property_rows")
        .filter(isnotnull("uprn"))
        .select("uprn", pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(uprn, {MAX_TRACKED_IDS}) AS sketch"),
        )
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("total_rows"), expr(top_k_sql).alias("top"))
        .select(inline("top").alias("uprn", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * threshold)
    )
