"""Build an SCD Type 2 history of each property's type and floor area from repeated deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from floorsift.functions.text import is_real_uprn
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.joins import skew_join
from floorsift.plans.curation import AREA_COLUMN, filter_finite_area
from floorsift.sinks.parquet import store
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize, new_output_path


def build_version_history(records_df: DataFrame) -> DataFrame:
    """Return one row per interval in which a property's type and area were unchanged.

    To limit skew, a property's full history is never sorted in a single task. Changes are detected
    within each day, then the days are aggregated to one row each and linked together.
    """
    valid_df = filter_finite_area(records_df.filter(is_real_uprn("uprn")))
    observations_df = deduplicate_by_key(
        valid_df, ["uprn", "delivered_at"], ["row_id"]
    ).select(
        "uprn",
        "delivered_at",
        col("delivered_at").cast("date").alias("day"),
        struct("property_type", AREA_COLUMN).alias("state"),
    )
    intraday_window = Window.partitionBy("uprn", "day").orderBy("delivered_at")
    has_changed = coalesce(
        col("state") != lag("state").over(intraday_window), lit(False)
    )
    intervals_df = materialize(
        observations_df.withColumn("changed", has_changed)
        .withColumns(
            {
                "changes": count_if("changed").over(intraday_window),
                "next_seen": lead("delivered_at").over(intraday_window),
            }
        )
        .groupBy("uprn", "day", "changes", "state")
        .agg(
            F.min("delivered_at").alias("first_seen"),
            max_by("next_seen", "delivered_at").alias("next_seen"),
            count("*").alias("sightings"),
        )
    )
    return (
        skew_join(
            intervals_df,
            _link_daily_versions(intervals_df),
            ["uprn", "day"],
            spread_by=["changes"],
        )
        .withColumn("version_no", (col("first_version") + col("changes")).cast("int"))
        .groupBy("uprn", "version_no", "state.property_type", f"state.{AREA_COLUMN}")
        .agg(
            F.min("first_seen").alias("valid_from"),
            max_by(coalesce("next_seen", "next_day_start"), "first_seen").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
    )


def property_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`build_version_history` for all properties, then write and return the table."""
    history_df = build_version_history(read_table(spark, data_dir, "property_rows"))
    return store(history_df, output or new_output_path(spark, "history"))


def _link_daily_versions(intervals_df: DataFrame) -> DataFrame:
    """Return the first version number and the next observed day's start, per property and day."""
    daily_window = Window.partitionBy("uprn").orderBy("day")
    matches_previous_day = equal_null("opening", lag("closing").over(daily_window))
    cumulative_versions = F.sum(col("changes") + col("opens_version")).over(
        daily_window
    )
    return (
        intervals_df.groupBy("uprn", "day")
        .agg(
            min_by("state", "changes").alias("opening"),
            max_by("state", "changes").alias("closing"),
            F.max("changes").alias("changes"),
            F.min("first_seen").alias("day_start"),
        )
        .withColumn("opens_version", (~matches_previous_day).cast("int"))
        .select(
            "uprn",
            "day",
            (cumulative_versions - col("changes")).alias("first_version"),
            lead("day_start").over(daily_window).alias("next_day_start"),
        )
    )
