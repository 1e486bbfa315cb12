"""Group spelling variants by mapping each rare word to a much more frequent word one edit away.

The vocabulary is partitioned into blocks, each searched with :mod:`floorsift.llm.position_index`.
Initially a block contains all words of length ``size`` and those one letter longer. It covers the
pairs whose first difference is at a position in ``[low, high)``. Such words match on all letters
outside that range, so an oversized block is split by subdividing its range: each part then groups
the words by more of their letters. Every pair belongs to exactly one block, and pairs are never
enumerated.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from floorsift.llm.groups import map_groups
from floorsift.llm.position_index import PositionIndex
from floorsift.llm.words import lengths_to_offsets
from floorsift.operators.cleaning import union_all
from floorsift.operators.joins import lookup_join
from floorsift.workspace import materialize, materialize_with_metrics

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

_BLOCK_KEYS = ["block_high", "block_low"]
# Blocks that span more positions than this are also split, into at most ``_MAX_PARTS`` parts.
_MAX_POSITIONS = 32
_MAX_PARTS = 16


@dataclass(frozen=True)
class SpellingRules:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_chars`` characters and ``min_count`` occurrences, and its preferred
    form must be at least ``min_ratio`` times as frequent. Blocks with more than ``block_words``
    words are split, which does not affect the result.
    """

    min_chars: int = 7
    min_count: int = 2
    min_ratio: float = 10
    block_words: int = 2048

    def __post_init__(self) -> None:
        if self.min_ratio <= 1 or self.min_chars < 1:
            raise ValueError("min_ratio must exceed 1, and a word needs a letter")


def extract_words(
    documents: DataFrame, min_chars: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_chars`` ``letters``.

    A-Z are lowercased. Null or empty texts produce no rows, and input rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_chars},}}+"), 0)
    is_ascii = octet_length("word") == length("word")
    ascii_lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", when(is_ascii, lower("word")).otherwise(ascii_lowercased)
    )


def group_spellings(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return each sufficiently long and frequent ``word`` with its count ``n`` and preferred form.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point;
    ``n_near`` counts a word's neighbours. The most frequent neighbour, with ties broken by
    code-point order, is the word's ``form`` if its count ``form_n`` is high enough; otherwise both
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Words may have any length and contain any characters. Null words and all other columns are
    ignored, and empty input returns no rows.
    """
    vocabulary = materialize(
        occurrences.groupBy("word")
        .agg(count("*").alias("n"))
        .filter((length("word") >= rules.min_chars) & (col("n") >= rules.min_count))
    )
    block_matches = map_groups(
        _assign_blocks(vocabulary, rules),
        _BLOCK_KEYS,
        _search_blocks,
        "word string, n long, n_near long, form string, form_n long",
        order=[desc("n"), "word"],
    )
    candidate = when(isnotnull("form"), struct(-col("form_n"), "form", "form_n"))
    best_form = when(col("best.form_n") >= rules.min_ratio * col("n"), col("best"))
    words = materialize(
        vocabulary.unionByName(block_matches, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            F.min(candidate).alias("best"),
        )
        .select(
            "word",
            "n",
            "n_near",
            best_form["form"].alias("form"),
            best_form["form_n"].alias("form_n"),
        )
    )
    return words.join(_resolve_roots(words), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _assign_blocks(vocabulary: DataFrame, rules: SpellingRules) -> DataFrame:
    """Return one row per word and block, with the ``core`` substring that may differ in it."""
    size = col("size")
    low = col("low")
    high = col("high")
    range_width = high - low
    suffix_length = greatest(size - high, lit(0))
    key_parts = [size, low, high, left("word", low), right("word", suffix_length)]
    block_key_cols = dict(
        zip(_BLOCK_KEYS, (xxhash64(*key_parts), xxhash64(lit(1), *key_parts)))
    )

    sizes = sequence(greatest(length("word") - 1, lit(rules.min_chars)), length("word"))
    members = vocabulary.withColumn("size", explode(sizes)).withColumns(
        {"low": lit(0), "high": size + 1}
    )
    max_block_words = when(col("reach") > _MAX_POSITIONS, 1).otherwise(
        rules.block_words
    )
    is_oversized = col("count") > max_block_words
    finalized_dfs = []
    while True:
        members = members.withColumns(block_key_cols)
        oversized_blocks, metrics = materialize_with_metrics(
            members.groupBy(*_BLOCK_KEYS, range_width.alias("reach"))
            .count()
            .filter(is_oversized & (col("reach") > 1))
            .select(*_BLOCK_KEYS, lit(True).alias("is_crowded")),
            blocks=count("*"),
        )
        if not metrics["blocks"]:
            break
        flagged = materialize(
            lookup_join(
                members, oversized_blocks, _BLOCK_KEYS, spread_by=["word"], how="left"
            )
        )
        finalized_dfs.append(
            flagged.filter(isnull("is_crowded")).select(members.columns)
        )
        members = _explode_block_parts(flagged.filter("is_crowded"))
    return union_all([*finalized_dfs, members]).select(
        *(*_BLOCK_KEYS, "word", "n"),
        substr("word", low + 1, length("word") - low - suffix_length).alias("core"),
        range_width.alias("reach"),
        (length("word") == size).alias("is_short"),
    )


def _explode_block_parts(members: DataFrame) -> DataFrame:
    """Split each block's position range into parts and return one row per member and part."""
    range_width = (col("high") - col("low")).cast("long")
    num_parts = least(
        greatest(ceil(range_width / _MAX_POSITIONS), lit(2)), lit(_MAX_PARTS)
    )

    def get_boundary(part: Column) -> Column:
        return (col("low") + floor(range_width * part / num_parts)).cast("int")

    low = get_boundary(col("part") - 1).alias("low")
    high = get_boundary(col("part")).alias("high")
    exploded = members.withColumn("part", explode(sequence(lit(1), num_parts)))
    return exploded.select("word", "n", "size", low, high)


def _search_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Find each word's neighbour count and best form within its block.

    Words are sorted by descending count, so the first neighbour is the best form. Pairs of two
    longer words are handled by the blocks of the next size, where both are the shorter length.
    """
    sizes = np.diff(bounds)
    batch = batch.filter(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    bounds = lengths_to_offsets(sizes)
    neighbour_counts, best_neighbours = PositionIndex(batch["core"].to_pylist()).near(
        np.repeat(bounds[:-1], sizes),
        np.repeat(bounds[1:], sizes),
        batch["reach"].to_numpy(),
        batch["is_short"].to_numpy(zero_copy_only=False),
    )
    matched_rows = np.flatnonzero(neighbour_counts)
    words = batch.take(matched_rows)
    forms = batch.take(best_neighbours[matched_rows])
    return pa.record_batch(
        {
            "word": words["word"],
            "n": words["n"],
            "n_near": neighbour_counts[matched_rows],
        }
        | {"form": forms["word"], "form_n": forms["n"]}
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts strictly increase along a chain, so there are no cycles. Each iteration doubles the
    distance covered, so a few iterations reach the end of any chain.
    """
    roots = words.filter(isnotnull("form")).select("word", col("form").alias("root"))
    num_updated = 1
    while num_updated:
        next_hops = roots.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined, metrics = materialize_with_metrics(
            roots.join(next_hops, "root", "left"), moved=count("further")
        )
        roots = joined.select("word", coalesce("further", "root").alias("root"))
        num_updated = metrics["moved"]
    return roots
