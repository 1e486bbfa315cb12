"""Upsert newly curated homes into a table with one current row per property."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import AREA_COLUMN, AREA_KNOWN_COLUMN, DEFAULT_RULES
from floorsift.plans.current import get_latest_delivered, get_latest_published
from floorsift.sinks.parquet import (
    recover_pending_replacements,
    is_complete,
    read_parquet,
    store,
)
from floorsift.sources.tables import read_table
from floorsift.workspace import new_output_path

_DETAIL_COLUMNS = (
    DATASET_COLUMN,
    "address",
    "postcode",
    "administrative_area",
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
)


def upsert_homes(published: DataFrame, homes: DataFrame, path: str) -> DataFrame:
    """Upsert ``homes`` into the table at ``path``, which is initialised from ``published``.

    An incoming row replaces the stored row if it is newer. On a timestamp tie, it does so if the
    stored ``row_id`` is null or higher. Each row keeps its ``row_id`` and the ``action`` that wrote
    it, so the upsert is idempotent. The merged table is fully written before it replaces the
    stored one.
    """
    spark = homes.sparkSession
    current = get_latest_published(published).select(
        "uprn",
        *_DETAIL_COLUMNS,
        col("written_at").alias("as_of"),
        lit(None).cast("long").alias("row_id"),
        lit("kept").alias("action"),
    )
    recover_pending_replacements(spark, path)
    if is_complete(spark, path):
        current = read_parquet(spark, path, current.schema)

    stored = current.select("uprn", struct(*current.columns[1:]).alias("stored"))
    incoming = get_latest_delivered(homes).select(
        "uprn",
        struct(*_DETAIL_COLUMNS, col("delivered_at").alias("as_of"), "row_id").alias(
            "new"
        ),
    )
    new_row = col("new")
    wins_tiebreak = isnull("stored.row_id") | (col("new.row_id") < col("stored.row_id"))
    is_newer = (col("new.as_of") > col("stored.as_of")) | (
        (col("new.as_of") == col("stored.as_of")) & wins_tiebreak
    )
    merged_row = (
        when(isnull("stored"), new_row.withField("action", lit("inserted")))
        .when(is_newer, new_row.withField("action", lit("updated")))
        .otherwise(col("stored"))
    )
    merged = stored.join(incoming, "uprn", "full").select(
        "uprn", merged_row.alias("winner")
    )
    return store(merged.select("uprn", "winner.*"), path)


def upsert_published_homes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all curated records into the published homes; return each row with its action."""
    merged = upsert_homes(
        read_table(spark, data_dir, "published_homes"),
        DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows")),
        output or new_output_path(spark, "current_homes"),
    )
    return merged.select("uprn", DATASET_COLUMN, AREA_COLUMN, "as_of", "action")
