"""Streaming jobs that process loaded property records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from floorsift.catalog.definitions import create_database, full_name
from floorsift.functions.casts import read_float
from floorsift.operators.cleaning import drop_null_rows
from floorsift.operators.dedup import deduplicate_within_batches
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    DEFAULT_RULES,
    cast_record_types,
)
from floorsift.plans.current import recency_key
from floorsift.sinks.increments import DELETED_COLUMN
from floorsift.sinks.parquet import read_parquet
from floorsift.sources.tables import empty_table
from floorsift.storage import join
from floorsift.streaming.job import StreamJob, StreamingUpsertJob


class DeduplicationStream(StreamJob):
    """Append qualifying records, deduplicated by file and ``uprn`` across all batches.

    State never expires: each distinct key occupies one state store row for the job's lifetime.
    """

    def read(self) -> DataFrame:
        schema = cast_record_types(empty_table(self.spark, "property_rows")).schema
        return read_parquet(self.spark, join(self.root, "records"), schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Streaming dropDuplicates has no map-side step, so run a stateless deduplication first
        # to avoid shuffling every row with a placeholder ID to a single task.
        keys = ["file_id", "uprn"]
        deduplicated_df = deduplicate_within_batches(
            DEFAULT_RULES.qualifying(stream), keys
        ).dropDuplicates(keys)
        return (
            cast_record_types(deduplicated_df)
            .writeStream.format("parquet")
            .options(path=join(self.root, "records"), compression="snappy")
        )


@dataclass(frozen=True)
class CurrentHomesStream(StreamingUpsertJob):
    """Maintain a table of current flats and houses, reclassifying or deleting as records arrive.

    The state holds each property's latest record regardless of floor area or type. This prevents
    a late-arriving older record from restoring a deleted home.

    If ``database`` is set, each batch refreshes its ``flats`` and ``houses`` views, which expose
    the current rows to SQL queries.
    """

    database: str | None = None

    source = "property_rows"
    keys = ("uprn",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        value_columns = ["row_id", "delivered_at", AREA_COLUMN, "administrative_area"]
        record = struct(DEFAULT_RULES.dataset().alias(DATASET_COLUMN), *value_columns)
        return (
            drop_null_rows(
                cast_record_types(drop_null_rows(df, ["uprn", AREA_KNOWN_COLUMN])),
                [AREA_COLUMN],
            )
            .groupBy("uprn")
            .agg(max_by(record, recency_key()).alias("newest"))
            .select("uprn", "newest.*")
            .withColumn(
                DELETED_COLUMN,
                isnull(DATASET_COLUMN)
                | (col(AREA_COLUMN) < DEFAULT_RULES.minimum_area),
            )
        )

    def _apply(self, changes_df: DataFrame, batch_id: int) -> None:
        super()._apply(changes_df, batch_id)
        if self.database:
            create_database(self.spark, self.database, self.root)
            snapshot_sql = self._table().sql()
            for name in DEFAULT_RULES.datasets:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {full_name(self.database, name)} AS "
                    f"SELECT * EXCEPT ({DATASET_COLUMN}) FROM ({snapshot_sql}) WHERE {DATASET_COLUMN} = '{name}'"
                )


class DailyIntakeStream(StreamingUpsertJob):
    """Count total rows, qualifying rows and common quality issues per delivery day and district."""

    source = "property_rows"
    keys = ("delivery_day", "administrative_area")

    def aggregate(self, df: DataFrame) -> DataFrame:
        delivery_day = col("delivered_at").cast("date").alias("delivery_day")
        return df.groupBy(delivery_day, "administrative_area").agg(
            count("*").alias("row_count"),
            count_if(DEFAULT_RULES.qualifies()).alias("qualifying_rows"),
            count_if(isnull("uprn")).alias("null_uprn_rows"),
            count_if(isnotnull(AREA_COLUMN) & isnull(read_float(AREA_COLUMN))).alias(
                "malformed_area_rows"
            ),
        )
