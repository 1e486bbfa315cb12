"""Corpus table readers and helpers for adding operator results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    floor,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from floorsift.names import quoted
from floorsift.sources.tables import table_path
from floorsift.storage import escape_globs

# Spark locates a code point by scanning from the start of the string, so split texts into chunks.
_CHUNK_CHARS = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(escape_globs(table_path(data_dir, "documents")))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(escape_globs(table_path(data_dir, "benchmark")))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` to ``documents`` on ``doc_id`` and ``text_hash``.

    ``findings`` must have at most one row per join key. Its columns are null for unmatched
    documents.
    """
    temp_name = unique_column_name(documents, "finding")
    fields = [
        column for column in findings.columns if column not in ("doc_id", "text_hash")
    ]
    finding = col(temp_name)
    join_condition = col("doc_id").eqNullSafe(finding.doc_id) & (
        text_hash() == finding.text_hash
    )
    return (
        documents.join(
            findings.select(F.struct("*").alias(temp_name)), join_condition, "left"
        )
        .withColumns({field: finding[field] for field in fields})
        .drop(temp_name)
    )


def set_aside(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack all columns but ``text`` into an ``others`` struct.

    Packing protects them from being overwritten by intermediate columns.
    """
    other_columns = (quoted(name) for name in documents.columns if name != "text")
    return documents.select("doc_id", "text", F.struct(*other_columns).alias("others"))


def restore_columns(
    df: DataFrame, original_df: DataFrame, text: Column | None = None
) -> DataFrame:
    """Unpack the columns packed by ``set_aside(original_df)``, optionally replacing ``text``.

    Null texts stay null. An integer ``n_chars`` column is recomputed where the text changes.
    """
    new_text = col("text") if text is None else when(col("text").isNotNull(), text)
    columns = {name: col("others")[name] for name in original_df.columns} | {
        "text": col("new_text")
    }
    if (length_type := dict(original_df.dtypes).get("n_chars")) in ("int", "bigint"):
        is_changed = col("new_text") != col("text")
        length = F.length("new_text").cast(length_type)
        columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
    return df.select("others", "text", new_text.alias("new_text")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), func)[0]


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda span: lit(""),
) -> Column:
    """Replace each span of ``text`` with ``replacement(span)``.

    A span has a ``start`` and an exclusive ``end``, in code points. ``spans`` must be sorted by
    start. Overlapping spans are merged and use the replacement of the first. Runs in time linear
    in the length of the text and the number of spans.
    """

    def build_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = floor(start / _CHUNK_CHARS)
            chunks = F.slice(
                inputs.pieces,
                first_chunk + 1,
                floor(end / _CHUNK_CHARS) - first_chunk + 1,
            )
            return substring(
                array_join(chunks, ""), start % _CHUNK_CHARS + 1, end - start
            )

        def build_segment(span: Column, index: Column) -> Column:
            # A span starts a new merged range if all earlier spans have ended by its start.
            previous_end = inputs.ends[index]
            preceding_text = slice_text(previous_end, span.start)
            return when(
                span.start >= previous_end, concat(preceding_text, replacement(span))
            )

        prefix = array_join(transform(inputs.spans, build_segment), "")
        return concat(prefix, substr(text, array_max(inputs.ends) + 1))

    inputs = F.struct(
        spans.alias("spans"),
        sort_array(array_prepend(spans.end, lit(0))).alias("ends"),
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0).alias("pieces"),
    )
    return when(size(spans) > 0, bind_once(inputs, build_text)).otherwise(text)


def filter_by_min_words(documents: DataFrame, min_words: int) -> DataFrame:
    """Keep rows whose text has at least ``min_words`` words, separated by ASCII whitespace."""
    return documents.filter(col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}"))
