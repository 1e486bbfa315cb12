"""Infer a type for every CSV column, since the job casts only two of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    posexplode,
    when,
)

from floorsift.functions import csv
from floorsift.sources import objects
from floorsift.sources.tables import read_table

MIN_MATCH_PERCENT = 90

# Values with leading zeros are treated as identifiers, since a numeric cast would drop the zeros.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17}+)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values matching each type per bucket and column, and suggest the narrowest type.

    All values are checked, without sampling. A type must match at least 90% of non-empty values.
    """
    files = objects.readable_csv_files(read_table(spark, data_dir, "bucket_objects"))
    # Keep the header line as a row without values, so header-only files still report their columns.
    lines = files.select(
        "bucket_name", "header", posexplode(csv.non_blank_lines("text"))
    )
    fields = when(col("pos") > 0, csv.split_fields(col("col.line"))).otherwise(array())
    cells = objects.drop_duplicate_header_fields(arrays_zip("header", "fields"))
    value = col("fields")
    date = when(_is_full_match(value, _DATE_PATTERN), value.try_cast("date"))
    return (
        lines.withColumn("fields", fields)
        .select("bucket_name", inline(cells))
        .groupBy("bucket_name", col("header").alias("column_name"))
        .agg(
            count_if(value != "").alias("value_count"),
            count_if(_is_full_match(value, _INTEGER_PATTERN)).alias("integer_count"),
            count_if(_is_full_match(value, rf"{_INTEGER_PATTERN}(?:\.\d++)?")).alias(
                "number_count"
            ),
            count(date).alias("date_count"),
        )
        .withColumn(
            "suggested_type",
            when(_meets_match_threshold("integer_count"), "bigint")
            .when(_meets_match_threshold("number_count"), "double")
            .when(_meets_match_threshold("date_count"), "date")
            .otherwise("string"),
        )
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A{pattern}\z")


def _meets_match_threshold(count_column: str) -> Column:
    return (col(count_column) > 0) & (
        col(count_column) * 100 >= col("value_count") * MIN_MATCH_PERCENT
    )
