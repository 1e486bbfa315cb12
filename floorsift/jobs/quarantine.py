"""Curate records and quarantine the rejected ones, so that data providers can fix their files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, nullif, when

from floorsift.functions.casts import read_float
from floorsift.operators.joins import skew_join
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    DEFAULT_RULES,
    CurationRules,
    cast_record_types,
)
from floorsift.sinks.outputs import DatasetOutputs, cached
from floorsift.sinks.parquet import store
from floorsift.sources.tables import read_table
from floorsift.workspace import new_output_path


def publish_with_quarantine(
    records: DataFrame, outputs: DatasetOutputs, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Write each record to either one dataset or ``quarantine``; return the quarantined records.

    Quarantined records keep their raw columns and get a ``reason`` column. For duplicates,
    ``kept_row_id`` identifies the retained record, which is the first one loaded with that key.
    """
    dedup_keys = ["uprn", *rules.scope]
    qualifying = rules.qualifying(records)
    duplicate_groups = (
        qualifying.groupBy(*dedup_keys)
        .agg(F.min("row_id").alias("kept_row_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    reason = when(isnotnull("kept_row_id"), "duplicate").when(
        isnull(rules.dataset()), "other_type"
    )
    classified = (
        skew_join(
            qualifying,
            duplicate_groups,
            dedup_keys,
            spread_by=["row_id"],
            how="left",
            nulls_equal=True,
        )
        .withColumn("kept_row_id", nullif("kept_row_id", "row_id"))
        .select(*records.columns, reason.alias("reason"), "kept_row_id")
    )
    # Records that fail the filter are classified row by row, so they need no shuffle.
    filtered_out = records.filter(~rules.qualifies()).withColumn(
        "reason", _filter_reason()
    )
    with cached(classified):
        accepted = classified.filter(isnull("reason")).select(*records.columns)
        outputs.write(rules.route(cast_record_types(accepted)))
        rejected = classified.filter(isnotnull("reason")).unionByName(
            filtered_out, True
        )
        return store(rejected, outputs.location("quarantine"))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish flats and houses, and return each rejected record with its rejection reason."""
    outputs = DatasetOutputs(output or new_output_path(spark, "quarantined"))
    rejected = publish_with_quarantine(
        read_table(spark, data_dir, "property_rows"), outputs
    )
    return rejected.select(
        "row_id", "file_id", "uprn", AREA_COLUMN, "reason", "kept_row_id"
    )


def _filter_reason() -> Column:
    return (
        when(isnull(AREA_KNOWN_COLUMN), "null_flag")
        .when(isnull(AREA_COLUMN), "null_area")
        .when(isnull(read_float(AREA_COLUMN)), "malformed_area")
        .otherwise("too_small")
    )
