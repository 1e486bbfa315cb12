"""Parse CSV text whose schema is not known in advance.

Spark's CSV reader requires one schema for all files. These expressions support a different header
per file and preserve what that reader discards: line numbers and field counts.

Lines end in LF or CRLF, and blank lines are skipped. Fields are never trimmed. They may be
enclosed in double quotes, with embedded quotes escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from floorsift.functions.text import is_blank, null_if_empty

BYTE_ORDER_MARK = "\ufeff"

_FIRST_NON_BLANK_LINE_PATTERN = r"(?md)^(?! *+\r?$)(.*?)\r?$"
_FIELD_AFTER_COMMA_PATTERN = r',"?((?<=")(?:[^"]++|"")*+(?="(?![^,]))|(?<=,)[^,]*+)'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def header_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    # Fast path: the header is almost always the first line, so avoid decoding the rest of the text.
    first_line = substring_index(text, "\n", 1)
    search_text = when(first_line.rlike(r"[^ \r]"), first_line).otherwise(text)
    return null_if_empty(regexp_extract(search_text, _FIRST_NON_BLANK_LINE_PATTERN, 1))


def non_blank_lines(text: Column | str) -> Column:
    """Return the header and records as ``array<struct<line_no, line>>``, numbered from 1."""
    numbered_lines = transform(
        _split_lines(text),
        lambda line, index: struct(
            (index + 1).cast("long").alias("line_no"), line.alias("line")
        ),
    )
    return F.filter(numbered_lines, lambda entry: ~is_blank(entry["line"]))


def record_lines(text: Column | str) -> Column:
    """Return the lines from :func:`non_blank_lines`, excluding the header."""
    return F.filter(non_blank_lines(text), lambda _, index: index > 0)


def record_count(text: Column | str) -> Column:
    """Count the records in CSV text, assuming it has a header."""
    lines = F.filter(_split_lines(text), lambda line: ~is_blank(line))
    return array_size(lines).cast("long") - 1


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into unquoted fields. Empty fields, even trailing ones, become empty strings."""
    # A line never contains a line feed, so one can safely replace each separator outside quotes.
    field_pattern = (
        rf'{separator}(?:"((?:[^"]++|"")*+)"(?![^{separator}])|([^{separator}]*+))'
    )
    lf_delimited = regexp_replace(concat(lit(separator), line), field_pattern, "\n$1$2")
    unescaped = replace(substr(lf_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(
        split(line, separator)
    )


def split_record(record: Column) -> Column:
    """Split a record like :func:`split_fields`, allowing line breaks in quoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    fields = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(record.contains("\n"), fields).otherwise(split_fields(record))


def join_fields(fields: Column) -> Column:
    """Serialize ``fields`` as a CSV record that round-trips through :func:`split_record`."""

    def quote_if_needed(field: Column) -> Column:
        quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]|\A +\z'), quoted_field).otherwise(field)

    line = array_join(transform(fields, quote_if_needed), ",")
    return when(line == "", '""').otherwise(line)


def _split_lines(text: Column | str) -> Column:
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")
