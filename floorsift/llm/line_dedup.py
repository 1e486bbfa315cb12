"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
)

from floorsift.llm.corpus import (
    bind_once,
    join_findings,
    restore_columns,
    set_aside,
    text_hash,
    text_or_empty,
)
from floorsift.workspace import materialize

MIN_DOCUMENTS = 3
MIN_CHARS = 20
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def find_repeated_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (0-based line positions) and ``kept_text``.

    Text is split on line feeds, and null or empty text counts as one empty line. Lines are compared
    after trimming ASCII whitespace and ASCII-lowercasing. A line of at least ``min_chars`` that
    occurs under at least ``min_documents`` distinct ids is kept only for the largest id. Rows with
    a null id do not count towards the threshold, but still have such lines removed.
    """
    lines_to_drop = _find_lines_to_drop(documents, min_documents, min_chars)
    lines = split(text_or_empty(), "\n")
    dropped_positions = coalesce("dropped_lines", array().cast("array<int>"))
    return join_findings(documents, lines_to_drop).withColumns(
        {
            "n_lines": size(lines).cast("long"),
            "dropped_lines": dropped_positions,
            "kept_text": bind_once(
                lines, lambda lines: _join_kept_lines(lines, dropped_positions)
            ),
        }
    )


def remove_repeated_lines(documents: DataFrame, **thresholds: int) -> DataFrame:
    """Return ``documents`` without the lines flagged by :func:`find_repeated_lines`.

    Every row is retained, even if all of its lines are removed.
    """
    annotated = find_repeated_lines(set_aside(documents), **thresholds)
    return restore_columns(annotated, documents, col("kept_text"))


def _find_lines_to_drop(
    documents: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return line positions to drop. Shuffles only 128-bit hashes, after map-side aggregation."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    trimmed_line = btrim("line", lit(string.whitespace))
    line_hashes = materialize(
        documents.select("doc_id", text_hash(), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split(lowercase_text, "\n")).alias("position", "line"),
        )
        .filter(length(trimmed_line) >= min_chars)
        .withColumns(
            {
                "hash_high": xxhash64(trimmed_line),
                "hash_low": xxhash64(lit(1), trimmed_line),
            }
        )
        .drop("line")
    )
    # Materialize both sides of the join so Spark can split partitions skewed by a frequent line.
    repeated_lines = materialize(
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(col("holders") >= min_documents)
    )
    return materialize(
        line_hashes.join(repeated_lines, _LINE_HASH_COLUMNS)
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )


def _join_kept_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")
