"""Shared input readers, checkpointing and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, timestamp_add, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from floorsift.sinks.increments import DELETED_COLUMN, UpsertTable
from floorsift.sinks.parquet import write_parquet
from floorsift.sources.listing import (
    to_bucket_objects,
    fetch_bodies,
    is_hidden_from_spark,
    list_objects,
)
from floorsift.sources.objects import object_kind
from floorsift.sources.tables import SCHEMAS, empty_table
from floorsift.storage import Storage, join, escape_globs

DEFAULT_BATCH_BYTES = 64 * 1024**3
# By default, Spark ignores files more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"
_RELAY_FOLDER = "_relayed"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the input table ``table``."""
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[table])
        .parquet(escape_globs(folder))
    )


def read_bucket_stream(
    spark: SparkSession,
    bucket_name: str,
    location: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the CSV files under ``location`` as ``bucket_objects`` rows.

    Each file is loaded into a single row, regardless of its age or name. Files that Spark's file
    source skips are ingested through :func:`relay_hidden_files`. It is called once here; call it
    on a schedule for long-running jobs.
    """
    relay_path = relay_hidden_files(spark, bucket_name, location)
    files_df = (
        _create_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(escape_globs(location))
    )
    object_key = substr("path", lit(len(Storage(spark).qualified(location)) + 2))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch)
    visible_df = files_df.select(
        object_key.alias("object_key"),
        modified_at.alias("modified_at"),
        col("content").alias("body"),
    ).filter(~is_hidden_from_spark())
    relayed_df = read_table_stream(spark, relay_path, "bucket_objects", batch_bytes)
    return to_bucket_objects(visible_df, bucket_name).union(relayed_df)


def relay_hidden_files(spark: SparkSession, bucket_name: str, location: str) -> str:
    """Copy CSV files that Spark's file source skips to a staging table and return its path.

    Spark skips empty files and names starting with ``_`` or ``.``. Each file is copied only once,
    and the table is stored inside the bucket.
    """
    relay_path = join(location, _RELAY_FOLDER)
    skipped_df = list_objects(spark, location).filter(
        (object_kind() == "csv") & (is_hidden_from_spark() | (col("size_bytes") == 0))
    )
    Storage(spark).make_folder(relay_path)
    relayed_df = spark.read.schema(SCHEMAS["bucket_objects"]).parquet(
        escape_globs(relay_path)
    )
    new_files_df = skipped_df.join(relayed_df, "object_key", "anti")
    if not new_files_df.isEmpty():
        write_parquet(
            to_bucket_objects(fetch_bodies(new_files_df, location), bucket_name),
            relay_path,
            mode="append",
        )
    return relay_path


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoints under ``root``."""

    spark: SparkSession
    root: str

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without a trigger ``interval``, stop once caught up."""
        writer = self._writer(stream).option(
            "checkpointLocation", join(self.root, "_progress")
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results of all batches processed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class StreamingUpsertJob(StreamJob):
    """A streaming aggregation that upserts changed rows into a table after each batch.

    Partial aggregation combines each key's rows before the shuffle, so hot keys do not cause skew.
    """

    source: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate ``source`` rows to one row per key. ``is_deleted`` marks a key for deletion."""

    def read(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.aggregate(stream).writeStream.outputMode("update")
        return writer.foreachBatch(self._apply)

    def _apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self._table().apply(changes_df, batch_id)

    def _table(self) -> UpsertTable:
        schema = (
            self.aggregate(empty_table(self.spark, self.source))
            .drop(DELETED_COLUMN)
            .schema
        )
        return UpsertTable(self.spark, self.root, self.keys, schema)
