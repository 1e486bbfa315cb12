"""Line-level quality filtering: remove failing lines, then drop documents that lose too much text.

A page with a navigation menu and a cookie notice keeps its prose, while a page that is mostly
navigation is dropped. Everything runs in a single pass over the texts, without a shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from floorsift.llm.corpus import (
    bind_once,
    restore_columns,
    set_aside,
    text_or_empty,
    with_struct_fields,
)
from floorsift.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    hash_ngrams,
    lengths_to_offsets,
    to_struct_array,
    make_text_udf,
    find_window_starts,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
# Phrases that are common in web page boilerplate.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "log in to comment",
    "lorem ipsum",
    "privacy policy",
    "share on facebook",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>/»]\s"
_REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)(?: \1(?!\S)){2,}+"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. The first three apply per document, the rest per line."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    max_symbol_percent: int = 10
    max_stutter_percent: int = 40
    min_words_per_menu_entry: int = 4
    max_notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES

    def failed_rule(self, line: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null. Blank lines always pass."""

        def count_matches(pattern: str) -> Column:
            return regexp_count(line, lit(pattern)).cast("long")

        n_chars = length(line).cast("long")
        n_separators = count_matches(_MENU_SEPARATOR_PATTERN)
        n_uppercase = count_matches(r"\p{Lu}")
        boilerplate_pattern = "|".join(map(re.escape, self.boilerplate)) or "(?!)"
        n_repeated_chars = n_chars - length(
            regexp_replace(line, _REPEATED_WORD_PATTERN, "$1")
        )
        failure_conditions = {
            "navigation": (n_separators >= 2)
            & (
                count_matches(r"[\p{L}\p{N}]+")
                < (n_separators + 1) * self.min_words_per_menu_entry
            ),
            "boilerplate": (n_chars <= self.max_notice_chars)
            & line.rlike(f"(?iu){boilerplate_pattern}"),
            "punctuation": ~line.rlike(_SENTENCE_END_PATTERN),
            "symbols": 100 * count_matches(f"[{SYMBOLS}]")
            > self.max_symbol_percent * n_chars,
            "shouting": (4 * n_uppercase > n_chars)
            & (n_uppercase > 2 * count_matches(r"\p{Ll}") + 4),
            "stutter": 100 * n_repeated_chars > self.max_stutter_percent * n_chars,
        }
        first_failure = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for name, condition in failure_conditions.items():
            first_failure = first_failure.when(condition, name)
        return first_failure


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics computed on the original text are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words covered by an 8-gram that occurs more than once in the text).
    ``base_failed`` is true if the text has too few words, which includes null and empty texts, or
    too many repeated words.

    ``failed_rules`` lists the rules that removed lines; ``n_removed_lines`` and ``n_removed_chars``
    count what was removed. A document is kept unless ``base_failed`` is true or more than
    ``max_lost_percent`` of its characters were removed.
    """
    word_stats_udf = make_text_udf(
        _compute_word_stats,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
    )
    lines = split(text_or_empty(), "\n")
    checked_lines = transform(
        lines,
        lambda line: struct(
            line.alias("text"), rules.failed_rule(line).alias("failed")
        ),
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    n_chars = length(text_or_empty()).cast("long")
    exceeds_removal_limit = (
        100 * col("n_removed_chars") > rules.max_lost_percent * n_chars
    )
    stats_df = with_struct_fields(documents, word_stats_udf("text"))
    return with_struct_fields(
        stats_df, bind_once(checked_lines, _clean_lines)
    ).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with their failing lines removed."""
    assessed_df = assess_quality(set_aside(documents), rules)
    # Use explode: predicate pushdown would make a filter evaluate the line rules again.
    kept_text = explode(when(col("kept"), array("clean_text")))
    return restore_columns(
        assessed_df.withColumn("kept_text", kept_text), documents, col("kept_text")
    )


def _clean_lines(lines: Column) -> Column:
    failed = F.filter(lines, lambda line: line.failed.isNotNull())
    passed = F.filter(lines, lambda line: line.failed.isNull())
    non_blank = F.filter(lines.text, lambda text: text.rlike(r"\S"))
    return struct(
        (size(non_blank) - size(array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        size(failed).cast("long").alias("n_removed_lines"),
        length(array_join(failed.text, "")).cast("long").alias("n_removed_chars"),
        sort_array(array_distinct(failed.failed)).alias("failed_rules"),
        array_join(passed.text, "\n").alias("clean_text"),
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_starts[:-1], dtype=np.int64)

    is_symbol = bytes(chr(byte) in SYMBOLS for byte in range(256))
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_per_text(words.inside & (words.bytes & 0xC0 != 0x80)),
        n_symbols=count_per_text(np.frombuffer(words.data.translate(is_symbol), bool)),
        n_repeat_words=np.diff(
            lengths_to_offsets(_in_repeated_window(words))[words.firsts]
        ),
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    text_ids = words.owners()
    starts = find_window_starts(text_ids, REPEAT_WINDOW_WORDS)
    window_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW_WORDS)[starts]
    window_hashes = window_hashes * HASH_MULTIPLIER + text_ids[starts].astype(np.uint64)
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return covered
