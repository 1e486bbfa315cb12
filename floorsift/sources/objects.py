"""Parse CSV files stored as DataFrame rows with an ``object_key`` and a binary ``body``.

Each file is parsed using its own header, so files in one DataFrame can have different schemas.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    endswith,
    explode,
    expr,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from floorsift.functions import csv
from floorsift.names import quoted

log = logging.getLogger(__name__)

LOADED = "loaded"
# Maximum number of skipped files to log individually. The status table always includes them all.
MAX_LOGGED_FILES = 10_000


def object_kind(key: Column | str = "object_key") -> Column:
    """Classify a key as ``csv``, ``xlsx`` or ``other`` by its case-sensitive file extension."""
    return (
        when(endswith(key, lit(".csv")), "csv")
        .when(endswith(key, lit(".xlsx")), "xlsx")
        .otherwise("other")
    )


def decode_csv_files(objects_df: DataFrame) -> DataFrame:
    """Return the CSV objects with ``body`` replaced by ``status``, ``header`` and ``text``.

    ``status`` is ``missing``, ``not_utf8``, ``empty`` or ``loaded``. ``header`` and ``text`` are
    null unless the file loaded.
    """
    raw_text = col("body").cast("string")
    text = when(is_valid_utf8(raw_text), csv.strip_byte_order_mark(raw_text))
    return (
        objects_df.filter(object_kind() == "csv")
        # Exploding a one-element array stops the optimizer revalidating the body in every filter.
        .withColumn("text", explode(array(text)))
        .withColumn("header", csv.header_line(col("text")))
        .withColumns(
            {
                "status": when(isnull("body"), "missing")
                .when(isnull("text"), "not_utf8")
                .when(isnull("header"), "empty")
                .otherwise(LOADED),
                "text": when(isnotnull("header"), col("text")),
                "header": csv.split_fields(col("header")),
            }
        )
        .drop("body")
    )


def readable_csv_files(objects_df: DataFrame) -> DataFrame:
    """Return the files that :func:`decode_csv_files` loads successfully."""
    return decode_csv_files(objects_df).filter(col("status") == LOADED).drop("status")


def log_unreadable(files_df: DataFrame, bucket: Column) -> None:
    """Log each file that failed to load, including its ``error`` if that column exists.

    Files beyond ``MAX_LOGGED_FILES`` are logged only as a count.
    """
    reason_col = concat_ws(
        ": ", *(name for name in ("status", "error") if name in files_df.columns)
    )
    unreadable_df = files_df.filter(col("status") != LOADED).select(
        bucket, "object_key", reason_col
    )
    rows = unreadable_df.take(MAX_LOGGED_FILES + 1)
    for bucket_name, key, reason in rows[:MAX_LOGGED_FILES]:
        log.error("Skipped %s in %s: %s", key, bucket_name, reason)
    if len(rows) > MAX_LOGGED_FILES:
        log.error(
            "Skipped %d more files; see their status",
            unreadable_df.count() - MAX_LOGGED_FILES,
        )


def records(files_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per record, with ``line_no``, ``line`` and ``fields``."""
    # Splitting before the explode keeps the optimizer from repeating it in every later filter.
    parsed_records = transform(
        csv.record_lines("text"),
        lambda record: record.withField("fields", csv.split_fields(record["line"])),
    )
    return files_df.select("*", inline(parsed_records)).drop("text")


def parse_named_records(
    files_df: DataFrame,
    column_mapping: Mapping[str, str],
    passthrough_columns: Sequence[Column | str],
) -> DataFrame:
    """Select ``passthrough_columns`` from :func:`records`, followed by the mapped CSV fields.

    ``column_mapping`` maps header names to output columns. A field is null if it is empty, its
    record is too short or its name is missing from the file's header. For duplicate header names,
    the first occurrence is used.
    """
    positions = transform(
        lit(list(column_mapping)), lambda name: array_position("header", name)
    )
    fields = [
        expr(f"nullif(get(fields, positions[{index}] - 1), '') AS {quoted(column)}")
        for index, column in enumerate(column_mapping.values())
    ]
    with_positions_df = files_df.withColumn("positions", positions.cast("array<int>"))
    return records(with_positions_df).select(*passthrough_columns, *fields)


def drop_duplicate_header_fields(values: Column | str) -> Column:
    """Keep the elements of ``values`` at the first occurrence of each header name."""
    return F.filter(
        values,
        lambda _, index: array_position("header", get("header", index)) == index + 1,
    )


def is_ragged() -> Column:
    """Return whether a row from :func:`records` has more or fewer fields than its header."""
    return size("fields") != size("header")
