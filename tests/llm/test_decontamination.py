import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorsift.llm.automaton import SuffixAutomaton, scan
from floorsift.llm.decontamination import (
    DecontaminationConfig,
    find_leaks,
    remove_leaks,
)
from floorsift.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    edge_case_rows,
    collect_id_text_pairs,
    generate_text,
)

QUESTION = "which of the ten words in this question comes last of all"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"say {QUESTION}"),
    (3, "Émile, ZOLA"),
    (4, "?!"),
    (5, None),
    (None, "no id"),
]
ROWS = edge_case_rows() + [
    (1, f"Before. {QUESTION.upper().replace(' ', '_')}? After."),
    (2, "which of the ten words in this question comes"),
    (3, "émile zola and Émile\nzola, with no id"),
    (4, QUESTION),
    (5, "Émile no id Zola"),
]


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_leaks(rows, benchmark) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if (ngram := words[start : start + ngram_size]) in ngram_index:
                    matched_positions |= set(range(start, start + ngram_size))
                    item_ids |= ngram_index[ngram] - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(map(str, item_ids)))
        )
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_match(texts, document, max_ngram_size):
    ngram_sizes = [max(1, min(max_ngram_size, len(text))) for text in texts]
    automaton = SuffixAutomaton([text.encode() for text in texts], ngram_sizes).arrays()
    matches = list(scan(automaton, document.encode()))
    assert {(end, item) for end, _, _, item in matches} == {
        (end, item)
        for item, ngram_size in enumerate(ngram_sizes)
        for end in range(ngram_size, len(document) + 1)
        if document[end - ngram_size : end] in texts[item]
    }
    for end, _, longest_match, _ in matches:
        assert longest_match == max(
            n for n in range(end + 1) for t in texts if document[end - n : end] in t
        )


def test_leak_report_matches_reference(spark, tables, sample_rows, sample_dir):
    sample_items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    rows = ROWS + sample_rows
    benchmark = BENCHMARK_ITEMS + [tuple(item.values()) for item in sample_items]
    report = benchmark_leaks(spark, tables(rows, benchmark)).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_leaks(rows, benchmark)
    )


@pytest.mark.parametrize(
    ("benchmark", "per_pass"), [(BENCHMARK_ITEMS, 64), (BENCHMARK_ITEMS, 2), ([], 64)]
)
def test_splitting_benchmark_into_blocks_preserves_results(spark, benchmark, per_pass):
    config = DecontaminationConfig(block_bytes=20, blocks_per_pass=per_pass)
    leaks_df = find_leaks(documents(spark, ROWS), items(spark, benchmark), config)
    assert not any(
        "text" in spark.read.parquet(file).columns for file in leaks_df.inputFiles()
    )
    assert sort_rows(
        leaks_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows(reference_leaks(ROWS, benchmark))


def test_flags_partial_match_that_meets_min_coverage(spark):
    rows = [(1, "so which of the ten words in it"), (2, "so which of the ten words it")]
    leaks_df = find_leaks(
        documents(spark, rows),
        items(spark, BENCHMARK_ITEMS[:1]),
        DecontaminationConfig(min_coverage=0.5),
    )
    assert sort_rows(leaks_df.select("doc_id", "n_hit", "longest_match").collect()) == [
        (1, 6, 6),
        (2, 0, 0),
    ]


def test_removes_leaked_spans_and_preserves_clean_documents(spark):
    suffix = generate_text(1, 30)
    rows = ROWS + [(6, f"😀 {QUESTION} {suffix}")]
    assert collect_id_text_pairs(
        remove_leaks(documents(spark, rows), items(spark, BENCHMARK_ITEMS))
    ) == sort_rows(
        [
            *edge_case_rows(),
            (1, "Before. ? After."),
            ROWS[-4],
            (3, "émile zola and , with "),
            (6, f"😀  {suffix}"),
        ]
    )
