"""Streaming jobs that process objects as they land in buckets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    nullif,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from floorsift.operators.cleaning import union_all
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.plans.curation import DEFAULT_RULES
from floorsift.sinks.increments import IncrementalOutputs, IncrementalTable
from floorsift.sources import objects
from floorsift.sources.tables import RECORD_COLUMNS, empty_table
from floorsift.storage import join
from floorsift.streaming.job import StreamJob, StreamingUpsertJob

_BATCH_ID_COLUMN = "batch_id"


class ContinuousCuration(StreamJob):
    """Curate each incoming CSV file and append its flats and houses exactly once.

    Each batch writes to ``<dataset>/batch_id=<n>/``, so a batch replayed after a restart overwrites
    its own partition. Unreadable files and files with an unexpected header go to ``rejected``.
    """

    def read(self) -> DataFrame:
        schema = (
            self._curate(empty_table(self.spark, "bucket_objects"))
            .combined.drop(DATASET_COLUMN)
            .schema
        )
        committed_batch_ids = self._table("rejected").numbers()
        return union_all(
            [
                self._table(name)
                .read(schema, committed_batch_ids)
                .withColumn(DATASET_COLUMN, lit(name))
                for name in DEFAULT_RULES.datasets
            ]
        )

    def rejected(self) -> DataFrame:
        """Return the rejected CSV files with the ``reason`` for each."""
        schema = self._rejections(empty_table(self.spark, "bucket_objects")).schema
        return self._table("rejected").read(schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._write_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = IncrementalOutputs(
            self.root, column=_BATCH_ID_COLUMN, number=batch_id
        )
        outputs.write(self._curate(batch_df))
        # Written last, so it also serves as the batch's commit marker.
        self._table("rejected").write(
            batch_id, self._rejections(batch_df).hint("rebalance")
        )

    def _table(self, name: str) -> IncrementalTable:
        return IncrementalTable(self.spark, join(self.root, name), _BATCH_ID_COLUMN)

    @staticmethod
    def _curate(batch_df: DataFrame) -> RoutedDatasets:
        valid_files_df = objects.decode_csv_files(batch_df).filter(
            col("header") == lit(list(RECORD_COLUMNS))
        )
        column_mapping = dict(zip(RECORD_COLUMNS, RECORD_COLUMNS))
        records_df = objects.parse_named_records(
            valid_files_df, column_mapping, ["object_id", "bucket_name"]
        )
        return replace(
            DEFAULT_RULES, scope=("object_id",), prefer=RECORD_COLUMNS
        ).split(records_df)

    @staticmethod
    def _rejections(batch_df: DataFrame) -> DataFrame:
        reason = nullif("status", lit(objects.LOADED))
        return (
            objects.decode_csv_files(batch_df)
            .filter(~equal_null("header", lit(list(RECORD_COLUMNS))))
            .select(
                "object_id",
                "bucket_name",
                "object_key",
                coalesce(reason, lit("other_header")).alias("reason"),
            )
        )


class HeaderMonitor(StreamingUpsertJob):
    """Count files by bucket and header to flag schema drift before a batch run fails validation."""

    source = "bucket_objects"
    keys = ("bucket_name", "header_names")

    def aggregate(self, df: DataFrame) -> DataFrame:
        return (
            objects.readable_csv_files(df)
            .groupBy("bucket_name", array_join("header", "|").alias("header_names"))
            .agg(
                count("*").alias("file_count"),
                F.min("modified_at").alias("first_modified_at"),
                F.max("modified_at").alias("last_modified_at"),
            )
        )

    def read(self) -> DataFrame:
        """Return the file counts per bucket and header.

        ``is_usual`` flags each bucket's most common header, with ties going to the oldest.
        """
        counts_df = super().read()
        sort_key = struct(-col("file_count"), "first_modified_at", "header_names")
        most_common_df = counts_df.groupBy("bucket_name").agg(
            F.min(sort_key)["header_names"].alias("usual")
        )
        is_most_common = col("header_names") == col("usual")
        return (
            counts_df.join(most_common_df, "bucket_name")
            .withColumn("is_usual", is_most_common)
            .drop("usual")
        )
