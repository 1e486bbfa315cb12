"""Input preparation and passage removal shared by the two duplicate passage detectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct, when

from floorsift.llm.corpus import (
    replace_spans,
    join_findings,
    restore_columns,
    set_aside,
    text_hash,
)
from floorsift.llm.words import (
    TokenizedTexts,
    group_into_lists,
    to_struct_array,
    make_text_udf,
)
from floorsift.workspace import materialize

MIN_WORDS = 50
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` from rows with a non-null id and text."""
    return documents.filter(col("doc_id").isNotNull() & col("text").isNotNull()).select(
        col("doc_id").cast("long"), text_hash(), "text"
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove each passage's word range ``[first_word, end_word)`` from ``documents``.

    Passages may overlap. Every row is retained, even if all of its words are removed.
    """
    word_ranges = materialize(
        passages.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set(struct("first_word", "end_word"))).alias("cuts")
        )
    )
    char_spans_udf = make_text_udf(_char_spans, "array<struct<start: long, end: long>>")
    annotated = join_findings(set_aside(documents), word_ranges)
    annotated = annotated.withColumn(
        "spans", char_spans_udf(when(col("cuts").isNotNull(), col("text")), "cuts")
    )
    return restore_columns(
        annotated, documents, replace_spans(col("text"), col("spans"))
    )


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Keep the high 32 bits of word hashes, the form shuffled once word positions are known."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _char_spans(texts: pa.Array, cuts: pa.ListArray) -> pa.Array:
    words = TokenizedTexts(texts)
    doc_indices = np.repeat(
        np.arange(len(texts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    word_starts, word_ends = (
        words.firsts[doc_indices] + field.to_numpy()
        for field in cuts.flatten().flatten()
    )
    char_starts, char_ends = words.char_spans(word_starts, word_ends)
    return group_into_lists(
        to_struct_array(start=char_starts, end=char_ends), doc_indices, len(texts)
    )
