"""Tests for the peak disk usage of fuzzy passage search. All texts and edits are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from floorsift import workspace
from floorsift.llm import fuzzy_passages
from floorsift.llm.fuzzy_passages import FuzzyMatchConfig, find_fuzzy_passages
from tests.llm.corpus import documents, generate_text, split_words
from tests.support.compare import assert_same_rows, collect_rows


def test_matching_duplicates_uses_bounded_scratch_space(spark, monkeypatch, tmp_path):
    original_store = workspace._store
    scratch_sizes = []

    def store_spy(df, scope):
        materialized_df = original_store(df, scope)
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return materialized_df

    monkeypatch.setattr(workspace, "shared_folder", lambda _: tmp_path.as_uri())
    monkeypatch.setattr(workspace, "_store", store_spy)
    rows = list(
        enumerate(
            30 * [generate_text(seed, 2000, vocabulary=10**6) for seed in range(5)]
        )
    )
    passages = collect_rows(
        find_fuzzy_passages(
            documents(spark, rows), FuzzyMatchConfig(batch_seeds=20_000)
        )
    )

    spans = {
        (p["doc_id"], p["source_doc_id"], p["first_word"], p["end_word"])
        for p in passages
    }
    assert spans == {(doc_id, doc_id % 5, 0, 2000) for doc_id in range(5, 150)}
    bytes_per_word = max(scratch_sizes) / (150 * 2000)
    assert 0 < bytes_per_word < 5


def test_each_pass_fetches_less_than_twice_corpus_size(spark, monkeypatch):
    rng = random.Random(7)
    sources = [
        split_words(generate_text(seed, 200, vocabulary=10**6)) for seed in range(20)
    ]

    def concat_random_excerpts() -> list[str]:
        source_offsets = [(rng.choice(sources), rng.randrange(140)) for _ in range(5)]
        lengths = [15, 15, 60, 15, 15]
        return [
            word
            for (words, start), n in zip(source_offsets, lengths)
            for word in words[start : start + n]
        ]

    texts = sources + [concat_random_excerpts() for _ in range(200)]
    corpus_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    single_pass_rows = collect_rows(find_fuzzy_passages(corpus_df))
    original_excerpts = fuzzy_passages._excerpts
    words_per_pass = []

    def excerpts_spy(*args):
        excerpts_df = original_excerpts(*args)
        words_per_pass.append(
            excerpts_df.agg(F.sum(octet_length("words"))).first()[0] / 4
        )
        return excerpts_df

    monkeypatch.setattr(fuzzy_passages, "_excerpts", excerpts_spy)
    assert_same_rows(
        find_fuzzy_passages(corpus_df, FuzzyMatchConfig(batch_seeds=2000)),
        single_pass_rows,
    )

    assert {row["doc_id"] for row in single_pass_rows} == set(range(20, 220))
    total_words = sum(map(len, texts))
    assert (
        sum(words_per_pass) > 5 * total_words and max(words_per_pass) < 2 * total_words
    )
