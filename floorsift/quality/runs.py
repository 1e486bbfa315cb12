"""Reconcile each run's file listing, loads and outputs to detect and locate data loss."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from floorsift.operators.joins import lookup_join
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import DEFAULT_RULES
from floorsift.sources.objects import object_kind
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

_EXPECTED_COLUMNS = [f"expected_{name}" for name in DEFAULT_RULES.datasets]
_FOOTER_COLUMNS = [f"footer_{name}" for name in DEFAULT_RULES.datasets]
_COUNT_COLUMNS = [
    *(
        "listed_files",
        "loaded_files",
        "unloaded_files",
        "unlisted_files",
        "loaded_rows",
    ),
    *(*_EXPECTED_COLUMNS, *_FOOTER_COLUMNS, "broken_files"),
]


def reconcile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed with loaded files, and expected with written row counts, for each run.

    Listed CSV files are matched to loads by name and upload time. A run is ``balanced`` if all of
    them match, all output footers are readable, and the footer row counts sum to the expected
    counts. Each file is curated only once here, regardless of how many runs loaded it.
    """
    loads = lookup_join(
        read_table(spark, data_dir, "run_loads"),
        _count_rows_per_file(spark, data_dir),
        ["file_id"],
        spread_by=["run_id"],
        how="left",
    ).withColumn("loaded_files", lit(1))
    listings = read_table(spark, data_dir, "run_listings").withColumn(
        "listed_files", (object_kind() == "csv").cast("int")
    )
    version_counts = (
        listings.unionByName(loads, allowMissingColumns=True)
        .groupBy("run_id", "object_key", "modified_at")
        .agg(
            *map(
                _sum_or_zero,
                ["listed_files", "loaded_files", "loaded_rows", *_EXPECTED_COLUMNS],
            )
        )
        .withColumns(
            {
                "unloaded_files": when(col("loaded_files") == 0, col("listed_files")),
                "unlisted_files": when(col("listed_files") == 0, col("loaded_files")),
            }
        )
    )
    outputs = read_table(spark, data_dir, "run_outputs").select(
        "run_id",
        isnull("row_count").cast("long").alias("broken_files"),
        *(
            when(col(DATASET_COLUMN) == dataset, col("row_count")).alias(name)
            for dataset, name in zip(DEFAULT_RULES.datasets, _FOOTER_COLUMNS)
        ),
    )
    error_count = col("unloaded_files") + col("unlisted_files") + col("broken_files")
    row_count_checks = (
        col(expected) == col(footer)
        for expected, footer in zip(_EXPECTED_COLUMNS, _FOOTER_COLUMNS)
    )
    return (
        version_counts.unionByName(outputs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*map(_sum_or_zero, _COUNT_COLUMNS))
        .withColumn(
            "balanced", reduce(lambda a, b: a & b, row_count_checks, error_count == 0)
        )
    )


def _count_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's listing key (name and time) with its loaded and expected row counts."""
    records = read_table(spark, data_dir, "property_rows")
    loaded_counts = records.groupBy("file_id").agg(count("*").alias("loaded_rows"))
    expected_counts = (
        DEFAULT_RULES.homes(records)
        .groupBy("file_id")
        .agg(
            *(
                count_if(col(DATASET_COLUMN) == dataset).alias(name)
                for dataset, name in zip(DEFAULT_RULES.datasets, _EXPECTED_COLUMNS)
            )
        )
    )
    listing_keys = read_table(spark, data_dir, "source_files").select(
        "file_id",
        col("file_name").alias("object_key"),
        col("delivered_at").alias("modified_at"),
    )
    return materialize(
        loaded_counts.join(expected_counts, "file_id", "left").join(
            listing_keys, "file_id", "full"
        )
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)
