"""Curate buckets with schema drift between files, instead of rejecting them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit, max_by, posexplode, size, transform

from floorsift.functions.text import normalize_label
from floorsift.names import column_names
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    REQUIRED_COLUMNS,
    DEFAULT_RULES,
    CurationRules,
)
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import replace_folder
from floorsift.sources import objects
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize, new_output_path

_FILE_KEY = ("object_id", "bucket_name")
_RAW_FIELDS = "_raw_fields"
# Every header name becomes a column. Above this limit, Spark can no longer plan the write.
MAX_COLUMNS = 10_000


class TooManyColumns(ValueError):
    """Raised before any write if usable files have over ``MAX_COLUMNS`` distinct column names."""


def curate_by_column_name(
    bucket_objects: DataFrame,
    outputs: DatasetOutputs,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Curate objects with their columns aligned by trimmed, lower-cased name; return the homes.

    The output schema is the union of the columns of all usable files. Files missing a required
    column are listed in ``set_aside`` along with their missing columns.

    Raises:
        TooManyColumns: If there are more than ``MAX_COLUMNS`` columns, rather than dropping any.
    """
    files = (
        objects.readable_csv_files(bucket_objects)
        .withColumn("header", transform("header", lambda name: normalize_label(name)))
        .withColumn(
            "missing_columns", array_except(lit(list(REQUIRED_COLUMNS)), "header")
        )
    )
    has_required_columns = size("missing_columns") == 0
    headers = materialize(
        files.select(*_FILE_KEY, "object_key", "header", "missing_columns")
    )
    header_names = _collect_column_names(headers.filter(has_required_columns))
    replace_folder(
        headers.filter(~has_required_columns).drop("header"),
        outputs.location("set_aside"),
    )

    column_mapping = dict(
        zip(
            header_names,
            column_names(header_names, (*_FILE_KEY, DATASET_COLUMN, _RAW_FIELDS)),
        )
    )
    passthrough_columns = [
        *_FILE_KEY,
        objects.drop_duplicate_header_fields("fields").alias(_RAW_FIELDS),
    ]
    records = objects.parse_named_records(
        files.filter(has_required_columns), column_mapping, passthrough_columns
    )
    per_file_rules = replace(rules, scope=("object_id",), prefer=(_RAW_FIELDS,))
    datasets = rules.route(per_file_rules.survivors(records).drop(_RAW_FIELDS))
    outputs.write(datasets)
    return outputs.read(datasets)


def curate_drifted_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Curate all buckets by column name, and return the main columns of the homes."""
    outputs = DatasetOutputs(output or new_output_path(spark, "drifted"))
    homes = curate_by_column_name(
        read_table(spark, data_dir, "bucket_objects"), outputs
    )
    optional_columns = ["id", "administrative_area", "built_year", "heating_fuel"]
    null_columns = {
        name: lit(None).cast("string")
        for name in optional_columns
        if name not in homes.columns
    }
    return homes.withColumns(null_columns).select(
        "object_id",
        "uprn",
        "bucket_name",
        DATASET_COLUMN,
        *optional_columns[:2],
        AREA_COLUMN,
        AREA_KNOWN_COLUMN,
        *optional_columns[2:],
    )


def _collect_column_names(files: DataFrame) -> list[str]:
    """Return the distinct header names in ``files``, ordered by their earliest position."""
    name_rows = (
        files.select(posexplode("header").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        widest_file = files.agg(max_by("object_key", size("header"))).first()[0]
        raise TooManyColumns(
            f"the files have over {MAX_COLUMNS} columns; the widest is {widest_file}"
        )
    return [row.name for row in name_rows] or list(REQUIRED_COLUMNS)
