"""Quarantine records with too few or too many fields, which a plain load would pad or truncate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from floorsift.sinks.parquet import replace_folder, store
from floorsift.sources import objects
from floorsift.sources.tables import read_table
from floorsift.storage import join
from floorsift.workspace import new_output_path


def ragged_record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ragged records to ``quarantine`` and the rest to ``well_formed``; return the former."""
    output = output or new_output_path(spark, "ragged")
    files = objects.readable_csv_files(read_table(spark, data_dir, "bucket_objects"))
    records = objects.records(files)
    well_formed = records.filter(~objects.is_ragged())
    replace_folder(
        well_formed.select(
            "object_id", "bucket_name", "object_key", "line_no", "header", "fields"
        ),
        join(output, "well_formed"),
    )
    ragged = records.filter(objects.is_ragged()).select(
        "object_id",
        "line_no",
        size("header").alias("expected_fields"),
        size("fields").alias("found_fields"),
        col("line").alias("raw_line"),
    )
    return store(ragged, join(output, "quarantine"))
