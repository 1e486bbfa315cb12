import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit

from floorsift.llm import spelling
from floorsift.llm.position_index import PositionIndex
from floorsift.llm.queries import spelling_variants
from floorsift.llm.respelling import normalize_spelling
from floorsift.llm.spelling import SpellingRules, group_spellings, extract_words
from tests.llm.corpus import documents, lower, edge_case_rows
from tests.llm.plain import is_one_edit_apart, reference_spelling_groups
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import edit_distance


def occurrences(spark, words):
    column = pa.array(words, pa.string())
    return spark.createDataFrame(pa.table(dict.fromkeys(("word", "n", "size"), column)))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab\x00😀", max_size=5), unique=True, min_size=1, max_size=150))
def test_index_finds_exactly_the_words_at_edit_distance_one(words):
    ones = np.ones(len(words), np.int64)
    counts, nearest = PositionIndex(words).near(
        0 * ones, len(words) * ones, 9 * ones, ones > 0
    )
    for word, count, first_neighbour in zip(words, counts, nearest):
        neighbours = [
            i for i, other in enumerate(words) if edit_distance(word, other) == 1
        ]
        assert neighbours == [
            i for i, other in enumerate(words) if is_one_edit_apart(word, other)
        ]
        assert count == len(neighbours) and (
            not neighbours or first_neighbour == neighbours[0]
        )


@pytest.mark.parametrize("block_words", [2048, 3])
def test_spelling_groups_match_brute_force_for_any_block_size(spark, block_words):
    rng = random.Random(2)
    lengths = [rng.randint(1, 7) for _ in range(900)]
    spellings = [
        "".join(rng.choices("aé😀", [5, 3, 1], k=length)) for length in lengths
    ]
    words = [
        word for word in spellings for _ in range(rng.choice([1, 1, 2, 2, 20, 200]))
    ]
    rules = SpellingRules(min_chars=2, block_words=block_words)
    groups_df = group_spellings(occurrences(spark, [*words, None, None, "", ""]), rules)
    assert_same_rows(groups_df, reference_spelling_groups(words, min_chars=2))


def test_forms_tie_breaks_and_roots_match_hand_computed_values(spark):
    counts = {
        "sparate": 2,
        "separate": 20,
        "sperate": 20,
        "separated": 200,
        "separates": 1999,
    }
    counts |= {
        "separatedd": 2000,
        "separatede": 20_000,
        "seprate": 1,
        "spaarte": 2,
        "parate": 500,
    }
    words = [word for word, count in counts.items() for _ in range(count)]
    assert sorted(map(tuple, group_spellings(occurrences(spark, words)).collect())) == [
        ("separate", "separates", "separates", 20, 3, 1999),
        ("separated", "separatede", "separatede", 200, 4, 20_000),
        ("separatedd", "separatede", "separatede", 2000, 2, 20_000),
        ("separatede", None, "separatede", 20_000, 2, None),
        ("separates", None, "separates", 1999, 2, None),
        ("spaarte", None, "spaarte", 2, 0, None),
        ("sparate", "separate", "separates", 2, 2, 20),
        ("sperate", None, "sperate", 20, 1, None),
    ]


def test_block_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    word = format_string("international%04dising", "id").alias("word")
    vocabulary_df = spark.range(10_000).select(word, lit(2).alias("n"))
    blocks_df = spelling._assign_blocks(vocabulary_df, SpellingRules(block_words=150))
    max_block_size, total_rows = (
        blocks_df.groupBy("block_high")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_block_size <= 150 and total_rows <= 12 * 10_000


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "abcdefghij" * 900
    rows = edge_case_rows()[:-1] + [
        (1, "ÉCOLIERS Écoliers écoliers2ÉCOLIERS_écoliers multi×ply multi×ply"),
        *[(2, f"{long_word} {long_word[:4321] + long_word[4322:]}. x{long_word[1:]}")]
        * 2,
        (3, "Straße, Straßen " * 50_000),
    ]
    words = [w for _, text in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text))]
    assert_same_rows(
        group_spellings(extract_words(documents(spark, rows))),
        reference_spelling_groups(words),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_rows(spark, tables, rows):
    assert spelling_variants(spark, tables(rows)).collect() == []


def test_normalization_replaces_variants_with_roots_and_preserves_case(spark):
    # The misspellings are synthetic test data.
    normalized_by_text = {
        "separate " * 200_000: "separate " * 200_000,
        "Seperate, SEPERATE-sparate😀 inseperate": "Separate, SEPARATE-separate😀 inseperate",
        "a sparate\n" * 10_000: "a separate\n" * 10_000,
    }
    _, short_text, _ = normalized_by_text
    rows = [
        *enumerate(normalized_by_text),
        (1, short_text),
        (1, "x"),
        (None, short_text),
        (5, None),
        (6, ""),
    ]
    input_df = documents(spark, rows)
    actual_df = normalize_spelling(input_df, group_spellings(extract_words(input_df)))
    expected_df = documents(
        spark, [(doc_id, normalized_by_text.get(text, text)) for doc_id, text in rows]
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("rows", [[], [(1, "Nothing changes"), (2, None)]])
def test_normalization_is_noop_without_variants(spark, rows):
    groups_df = spark.createDataFrame(
        [("nothing", None), (None, "x")], "word string, root string"
    )
    assert_same_rows(
        normalize_spelling(documents(spark, rows), groups_df),
        collect_rows(documents(spark, rows)),
    )
