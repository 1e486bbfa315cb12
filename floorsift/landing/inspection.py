"""Report on the contents of the landing buckets and how the job would process them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    col,
    count,
    min_by,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from floorsift.functions import csv
from floorsift.operators.joins import lookup_join, skew_join
from floorsift.sources import objects
from floorsift.sources.tables import RECORD_COLUMNS, read_table
from floorsift.workspace import materialize


def object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object with its kind and size. The job reads only those of kind ``csv``."""
    return read_table(spark, data_dir, "bucket_objects").select(
        "object_id",
        "bucket_name",
        "object_key",
        objects.object_kind().alias("kind"),
        octet_length("body").cast("long").alias("size_bytes"),
        "modified_at",
    )


def csv_scan_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable CSV files as strings, with their source ``object_id``."""
    files = objects.readable_csv_files(read_table(spark, data_dir, "bucket_objects"))
    return objects.parse_named_records(
        files, dict(zip(RECORD_COLUMNS, RECORD_COLUMNS)), ["object_id"]
    )


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's load status and whether any file in its bucket loads; log failures."""
    files = materialize(
        objects.decode_csv_files(read_table(spark, data_dir, "bucket_objects")).select(
            "object_id",
            "bucket_name",
            "object_key",
            "status",
            array_size("header").alias("column_count"),
            csv.record_count("text").alias("record_count"),
        )
    )
    objects.log_unreadable(files, col("bucket_name"))
    buckets = files.groupBy("bucket_name").agg(
        bool_or(col("status") == objects.LOADED).alias("bucket_loads")
    )
    return lookup_join(files, buckets, ["bucket_name"], spread_by=["object_id"]).select(
        "object_id",
        "bucket_name",
        "status",
        "column_count",
        "record_count",
        "bucket_loads",
    )


def schema_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each readable file's header with that of its bucket's first file by object key."""
    files = objects.readable_csv_files(read_table(spark, data_dir, "bucket_objects"))
    files = materialize(
        files.select("object_id", "bucket_name", "object_key", "header")
    )
    buckets = files.groupBy("bucket_name").agg(
        F.min(struct("object_key", "object_id", "header")).alias("first"),
        (F.min("header") == F.max("header")).alias("bucket_passes"),
    )
    return lookup_join(files, buckets, ["bucket_name"], spread_by=["object_id"]).select(
        "object_id",
        "bucket_name",
        col("first.object_id").alias("first_object_id"),
        (col("header") == col("first.header")).alias("matches"),
        sort_array(array_except("first.header", "header")).alias("missing_columns"),
        sort_array(array_except("header", "first.header")).alias("extra_columns"),
        "bucket_passes",
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files whose content was already uploaded to the same bucket under another key.

    Deduplication is per file, so their homes would be published twice. Bodies are compared by size
    and SHA-256, and never shuffled.
    """
    content_keys = ["bucket_name", "size_bytes", "digest"]
    uploads = materialize(
        read_table(spark, data_dir, "bucket_objects")
        .withColumn("size_bytes", octet_length("body").cast("long"))
        .filter((objects.object_kind() == "csv") & (col("size_bytes") > 0))
        .withColumn("digest", sha2("body", 256))
        .select("object_id", "modified_at", *content_keys)
    )
    duplicate_groups = (
        uploads.groupBy(*content_keys)
        .agg(
            min_by("object_id", struct("modified_at", "object_id")).alias(
                "original_id"
            ),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return (
        skew_join(uploads, duplicate_groups, content_keys, spread_by=["object_id"])
        .filter(col("object_id") != col("original_id"))
        .select("object_id", "bucket_name", "original_id", "group_size", "size_bytes")
    )
