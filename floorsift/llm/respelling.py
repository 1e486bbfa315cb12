"""Normalize spelling by replacing each variant with its group's canonical form (``root``)."""

import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from floorsift.llm.corpus import join_findings, restore_columns, set_aside, text_hash
from floorsift.llm.spelling import LETTERS, extract_words
from floorsift.operators.joins import lookup_join
from floorsift.workspace import materialize, materialize_with_metrics

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(
    documents: DataFrame, groups: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each run of ``letters`` that matches a ``word`` in ``groups`` with its ``root``.

    ``groups`` is the output of :func:`floorsift.llm.spelling.group_spellings`, optionally filtered,
    since a rare word is not necessarily a typo. Uppercase and capitalised words keep their casing.
    If a word has several roots, the first in code-point order is used.

    All rows and columns are preserved, and null and empty texts are unchanged. Runtime is linear in
    text length. Each task holds only the variants in its own texts, however large ``groups`` is.
    """
    variants, metrics = materialize_with_metrics(
        groups.filter("word != root").groupBy("word").agg(F.min("root").alias("root")),
        shortest=greatest(F.min(length("word")), lit(1)),
    )
    texts = documents.select(struct("doc_id", text_hash()).alias("doc_id"), "text")
    words = extract_words(texts, metrics["shortest"], letters)
    changes = materialize(
        lookup_join(words, variants, ["word"], spread_by=["doc_id"])
        .groupBy("doc_id.doc_id", "doc_id.text_hash")
        .agg(collect_set(struct("word", "root")).alias("changes"))
    )

    @arrow_udf("string")
    def rewrite(texts: pa.Array, changes: pa.Array) -> pa.Array:
        normalize_text = partial(_replace_variants, re.compile(f"[{letters}]+"))
        return pa.array(
            map(normalize_text, texts.to_pylist(), changes.to_pylist()), pa.string()
        )

    normalized_df = join_findings(set_aside(documents), changes).withColumn(
        "respelt", rewrite(when(isnotnull("changes"), col("text")), "changes")
    )
    return restore_columns(normalized_df, documents, coalesce("respelt", "text"))


def _replace_variants(
    run: re.Pattern, text: str | None, changes: list[dict] | None
) -> str | None:
    root_by_word = {change["word"]: change["root"] for change in changes or ()}

    def replace_preserving_case(match: re.Match) -> str:
        original = match[0]
        word = match[0].translate(_TO_LOWER)
        if (root := root_by_word.get(word)) is None:
            return original
        n_uppercase = len(root) if original.isupper() else int(original[0].isupper())
        return root[:n_uppercase].translate(_TO_UPPER) + root[n_uppercase:]

    return text and run.sub(replace_preserving_case, text)
