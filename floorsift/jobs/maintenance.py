"""Deduplicate and refresh the published datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    trunc,
    when,
)

from floorsift.functions.text import null_if_empty
from floorsift.operators.joins import join_nulls_equal
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import DEFAULT_RULES
from floorsift.sinks.outputs import cached
from floorsift.sinks.parquet import (
    read_parquet,
    replace_folder,
    replace_partitions,
    store,
)
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize, new_output_path

AREA_PARTITION_COLUMNS = [DATASET_COLUMN, "administrative_area"]


def repair_appended_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the published homes without the duplicates appended by retries and reruns.

    Rows are duplicates if they match on every column except ``written_at``.
    """
    published_df = read_table(spark, data_dir, "published_homes")
    deduped_df = published_df.groupBy(*published_df.drop("written_at").columns).agg(
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        count("*").alias("copies"),
        count_distinct("written_at").alias("run_count"),
    )
    # Dataset names are never null, so a null partition value read back must be an empty string.
    return store(
        deduped_df, output or new_output_path(spark, "repaired"), [DATASET_COLUMN]
    ).fillna("", DATASET_COLUMN)


def refresh_latest_month(
    homes_df: DataFrame, path: str, columns: list[str]
) -> DataFrame:
    """Overwrite the district partitions that have rows in the latest month with those rows.

    Returns the overwritten partitions. Each new row's ``written_at`` is its delivery time, which
    makes the refresh idempotent.
    """
    month = trunc(col("written_at").cast("date"), "month")
    with cached(
        homes_df.withColumnRenamed("delivered_at", "written_at").select(*columns)
    ) as df:
        latest_month_df = df.filter(month == lit(df.agg(F.max(month)).first()[0]))
        replace_partitions(latest_month_df, path, AREA_PARTITION_COLUMNS)
        return materialize(_partitions(latest_month_df).distinct())


def overwrite_area_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the published homes partitioned by district, refresh them, and report on each partition."""
    path = output or new_output_path(spark, "published_by_area")
    published_df = read_table(spark, data_dir, "published_homes")
    replace_folder(published_df, path, AREA_PARTITION_COLUMNS)
    counts_before_df = (
        _partitions(published_df)
        .groupBy(*AREA_PARTITION_COLUMNS)
        .agg(count("*").alias("rows_before"))
    )

    homes_df = DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows"))
    overwritten_df = refresh_latest_month(
        homes_df, path, published_df.columns
    ).withColumn("new", lit(True))

    refreshed_df = read_parquet(
        spark, path, published_df.schema, AREA_PARTITION_COLUMNS
    )
    counts_after_df = refreshed_df.groupBy(*AREA_PARTITION_COLUMNS).agg(
        count("*").alias("rows_after")
    )
    comparison_df = join_nulls_equal(
        counts_after_df, counts_before_df, AREA_PARTITION_COLUMNS, "left"
    )
    action = when(isnull("rows_before"), "added").when(col("new"), "replaced")
    return join_nulls_equal(
        comparison_df, overwritten_df, AREA_PARTITION_COLUMNS, "left"
    ).select(
        *AREA_PARTITION_COLUMNS,
        action.otherwise("kept").alias("action"),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
    )


def _partitions(df: DataFrame) -> DataFrame:
    """Select each row's partition values. Empty strings become null, as they do when written."""
    return df.select(
        *(null_if_empty(col(name)).alias(name) for name in AREA_PARTITION_COLUMNS)
    )
