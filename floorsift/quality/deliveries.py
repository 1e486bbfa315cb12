"""Reports on the data quality and timeliness of sender deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    spark_partition_id,
    try_divide,
)

from floorsift.quality.losses import compute_funnel
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize


def build_sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped per sender for errors the sender could fix, to prioritize follow-up.

    Homes below the minimum area are not errors. Files with an unknown sender share one row.
    """
    dropped_counts = {
        "incomplete_rows": col("raw_rows") - col("present_rows"),
        "malformed_rows": col("present_rows") - col("numeric_rows"),
        "duplicate_rows": col("large_rows") - col("unique_rows"),
    }
    total_dropped = sum(map(col, dropped_counts))
    return (
        read_table(spark, data_dir, "source_files")
        .join(
            compute_funnel(read_table(spark, data_dir, "property_rows")),
            "file_id",
            "full",
        )
        .fillna(0)
        .groupBy("sender")
        .agg(
            count("*").alias("file_count"),
            count_if(col("raw_rows") == 0).alias("empty_files"),
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(col("flats_rows") + col("houses_rows")).alias("published_rows"),
            *(F.sum(dropped).alias(name) for name, dropped in dropped_counts.items()),
        )
        .withColumn("fault_share", try_divide(total_dropped, "raw_rows"))
    )


def find_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded after a more recent delivery, with their lag in seconds.

    An incremental load using delivery time as its high-water mark would have missed these files.
    The running maximum is computed within range partitions of the load order, then across them.
    """
    files = materialize(
        read_table(spark, data_dir, "property_rows")
        .groupBy("file_id")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min("delivered_at").alias("delivered_at"),
            count("*").alias("row_count"),
        )
        .repartitionByRange("first_row_id")
        .withColumn("stretch", spark_partition_id())
    )
    # This unpartitioned window only processes one row per range partition, i.e. one per task.
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima = (
        files.groupBy("stretch")
        .agg(F.max("delivered_at").alias("latest"))
        .select("stretch", F.max("latest").over(preceding_window).alias("carried"))
    )
    running_window = Window.partitionBy("stretch").orderBy("first_row_id")
    high_water_mark = greatest(F.max("delivered_at").over(running_window), "carried")
    delay = col("latest_loaded_at") - col("delivered_at")
    return (
        files.join(preceding_maxima, "stretch")
        .withColumn("latest_loaded_at", high_water_mark)
        .filter(col("delivered_at") < col("latest_loaded_at"))
        .withColumn("seconds_late", delay.cast("long"))
        .select(
            "file_id", "row_count", "delivered_at", "latest_loaded_at", "seconds_late"
        )
    )
