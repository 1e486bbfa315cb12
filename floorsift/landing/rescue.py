"""Recover CSV files the job skips or misreads due to name, compression, encoding or delimiter."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    concat,
    decode,
    format_string,
    is_valid_utf8,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    substring,
    transform,
    url_encode,
    when,
)

from floorsift.functions import csv
from floorsift.sinks.files import write_files
from floorsift.sources import objects
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize, new_output_path

# The gzip magic bytes and the UTF-16 byte-order marks.
GZIP_SIGNATURE = b"\x1f\x8b"
UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")


def decompress_and_transcode(body: bytes | None) -> tuple[bool, bytes] | None:
    """Decompress gzip and transcode UTF-16 to UTF-8 in Python, as Spark fails on corrupt input.

    Returns ``(was_utf16, data)``, or None if the body is null or corrupt.
    """
    if body is None:
        return None
    try:
        data = gzip.decompress(body) if body.startswith(GZIP_SIGNATURE) else body
        if data.startswith(UTF16_BOMS):
            return True, data.decode("utf-16").encode()
        return False, data
    except (OSError, EOFError, zlib.error, UnicodeError):
        return None


def decode_files(bucket_objects: DataFrame) -> DataFrame:
    """Decode ``.csv`` and ``.csv.gz`` objects (case-insensitive), replacing ``body`` with ``text``.

    Adds ``compressed``, ``encoding``, ``separator`` and ``header``. All but the first are null if
    the object cannot be decoded or has no header.
    """
    signature = substring("body", 1, 2)
    needs_conversion = signature.isin(GZIP_SIGNATURE, *UTF16_BOMS)
    convert_udf = arrow_udf(
        _decompress_and_transcode_batch, "was_utf16 boolean, data binary"
    )
    # Only gzip and UTF-16 bodies are sent to the Python UDF; the rest stay in the JVM.
    converted = (
        bucket_objects.filter(
            lower("object_key").rlike(r"\.csv(?:\.gz)?\z") & isnotnull("body")
        )
        .withColumn("unpacked", convert_udf(when(needs_conversion, col("body"))))
        .withColumn("compressed", signature == lit(GZIP_SIGNATURE))
        .withColumn(
            "body", when(needs_conversion, col("unpacked.data")).otherwise(col("body"))
        )
    )
    is_utf8 = is_valid_utf8(col("body").cast("string"))
    text = when(is_utf8, csv.strip_byte_order_mark(col("body").cast("string")))
    encoding = when(col("unpacked.was_utf16"), "utf-16").when(is_utf8, "utf-8")
    has_header = isnotnull("header")
    semicolon_count, comma_count = (
        regexp_count("header", lit(delimiter)) for delimiter in ";,"
    )
    return (
        converted.withColumn("text", text.otherwise(decode("body", "ISO-8859-1")))
        .withColumn("header", csv.header_line(col("text")))
        .withColumns(
            {
                "text": when(has_header, col("text")),
                "encoding": when(has_header, encoding.otherwise("latin-1")),
                "separator": when(semicolon_count > comma_count, ";").when(
                    has_header, ","
                ),
            }
        )
        .withColumn("header", _split(col("header")))
        .drop("body", "unpacked")
    )


def rescue_skipped_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the format of each CSV-like object, and write a normalised copy where needed.

    Copies are written as comma-separated UTF-8 to ``<output>/<bucket>/<object_id>.csv``. Files that
    the job already reads correctly are not copied, to avoid publishing their homes twice.
    """
    needs_copy = isnotnull("header") & (
        col("compressed")
        | (col("encoding") != "utf-8")
        | (col("separator") != ",")
        | (objects.object_kind() != "csv")
    )
    lines = transform(
        csv.non_blank_lines("text"),
        lambda entry: csv.join_fields(_split(entry["line"])),
    )
    files = materialize(
        decode_files(read_table(spark, data_dir, "bucket_objects")).select(
            "object_id",
            "compressed",
            "encoding",
            "separator",
            array_size("header").alias("column_count"),
            csv.record_count("text").alias("record_count"),
            format_string("%s/%d.csv", _folder_name("bucket_name"), "object_id").alias(
                "path"
            ),
            when(needs_copy, concat(array_join(lines, "\n"), lit("\n")))
            .cast("binary")
            .alias("body"),
        )
    )
    write_files(
        files.filter(isnotnull("body")), output or new_output_path(spark, "rescued")
    )
    return files.drop("path", "body")


def _decompress_and_transcode_batch(bodies: pa.Array) -> pa.Array:
    converted = [decompress_and_transcode(body) for body in bodies.to_pylist()]
    return pa.array(
        converted, pa.struct({"was_utf16": pa.bool_(), "data": pa.binary()})
    )


def _split(line: Column) -> Column:
    semicolon_fields = when(col("separator") == ";", csv.split_fields(line, ";"))
    return semicolon_fields.otherwise(csv.split_fields(line, ","))


def _folder_name(bucket_column: str) -> Column:
    return regexp_replace(url_encode(bucket_column), r"\A\.", "%2E")
