"""Publish loaded records as datasets in different output layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, max_by, struct

from floorsift.catalog.definitions import (
    TableDefinition,
    create_database,
    register_table,
)
from floorsift.functions.text import normalize_label, null_if_empty
from floorsift.names import catalog_name
from floorsift.operators.cleaning import union_all
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import (
    AREA_COLUMN,
    DEFAULT_RULES,
    CurationRules,
    cast_record_types,
)
from floorsift.plans.current import recency_key
from floorsift.sinks.long_values import get_storage_schema
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import store
from floorsift.sources.tables import read_table
from floorsift.workspace import new_output_path, unique_name


def publish(
    records: DataFrame, outputs: DatasetOutputs, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Curate ``records``, write the datasets and read them back."""
    datasets = rules.split(records)
    outputs.write(datasets)
    return outputs.read(datasets)


def publish_tables(
    records: DataFrame,
    outputs: DatasetOutputs,
    database: str,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Like :func:`publish`, but register the datasets as catalog tables and read from those.

    Tables are registered only after all writes succeed. With outputs in ``replace`` mode, an
    interrupted run is safe to retry.
    """
    spark = records.sparkSession
    datasets = rules.split(records)
    outputs.write(datasets)
    create_database(spark, database, outputs.root)
    tables = []
    for dataset in datasets.names:
        location = outputs.location(dataset)
        schema = datasets[dataset].schema
        columns = tuple(get_storage_schema(schema, outputs.partition_by))
        table = TableDefinition(
            database, catalog_name(dataset), location, columns, outputs.partition_by
        )
        register_table(spark, table, redefine=True)
        tables.append(
            spark.table(table.exact_name).withColumn(DATASET_COLUMN, lit(dataset))
        )
    return union_all(tables)


def partition_by_area(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish tables partitioned by administrative area, and summarise each partition.

    This enables partition pruning for queries that filter on the area.
    """
    outputs = DatasetOutputs(
        output or new_output_path(spark, "by_area"),
        partition_by=("administrative_area",),
    )
    records = read_table(spark, data_dir, "property_rows")
    return (
        publish_tables(records, outputs, database or unique_name("by_area"))
        .groupBy(DATASET_COLUMN, "administrative_area")
        .agg(
            count("*").alias("row_count"),
            count_distinct("uprn").alias("distinct_uprns"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def split_by_every_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one dataset per property type, so that no curated record is dropped for its type.

    Labels are trimmed and lower-cased; records without one go to ``unknown``.
    """
    label = coalesce(null_if_empty(normalize_label("property_type")), lit("unknown"))
    curated = DEFAULT_RULES.survivors(read_table(spark, data_dir, "property_rows"))
    return (
        store(
            curated.withColumn(DATASET_COLUMN, label),
            output or new_output_path(spark, "types"),
            [DATASET_COLUMN],
        )
        .groupBy(DATASET_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("uprn").alias("distinct_uprns"),
            count_distinct("property_type").alias("label_count"),
        )
    )


def dedup_across_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate across all files and publish the latest qualifying record for each property."""
    qualifying = DEFAULT_RULES.qualifying(read_table(spark, data_dir, "property_rows"))
    latest = qualifying.groupBy("uprn").agg(
        max_by(struct(*qualifying.columns), recency_key()).alias("record"),
        count("*").alias("qualifying_rows"),
        count_distinct("file_id").alias("file_count"),
    )
    datasets = DEFAULT_RULES.route(
        cast_record_types(latest.select("record.*", "qualifying_rows", "file_count"))
    )
    outputs = DatasetOutputs(output or new_output_path(spark, "unique_homes"))
    outputs.write(datasets)
    return outputs.read(datasets).select(
        "uprn",
        DATASET_COLUMN,
        "row_id",
        "delivered_at",
        AREA_COLUMN,
        "qualifying_rows",
        "file_count",
    )
