import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import format_string

from floorsift.llm import alignment
from floorsift.llm.alignment import ANCHOR_REWARD, chain_anchors
from floorsift.llm.corpus import replace_spans
from floorsift.llm.fuzzy_passages import FuzzyMatchConfig, find_fuzzy_passages
from floorsift.llm.passages import remove_passages
from floorsift.llm.queries import fuzzy_passages, repeated_passages
from floorsift.llm.suffix_dedup import find_repeated_passages
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    lower,
    edge_case_rows,
    collect_id_text_pairs,
    generate_text,
    split_words,
)
from tests.support.compare import collect_rows


def reference_repeats(rows, width: int) -> set[tuple[int, int]]:
    """Return ``(doc_id, word position)`` for words in n-grams also found under a lower doc_id."""
    first_doc_ids, repeated = {}, set()
    for doc_id, words in sorted(
        (i, split_words(text)) for i, text in rows if i is not None
    ):
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(" ".join(words[start : start + width]), doc_id)
                < doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + width)}
    return repeated


def get_covered_words(passages: list[dict]) -> list[tuple[int, int]]:
    return sorted(
        (p["doc_id"], pos)
        for p in passages
        for pos in range(p["first_word"], p["end_word"])
    )


def edit_distance(a: list[str], b: list[str]) -> int:
    costs = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, other in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (word != other),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("slice_suffixes", [10_000, 3])
def test_suffix_array_repeats_match_reference(spark, slice_suffixes):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 60))))
        for n in range(150)
    ]
    passages_df = find_repeated_passages(
        documents(spark, rows + rows[:5]), 11, 3, slice_suffixes
    )
    assert get_covered_words(collect_rows(passages_df)) == sorted(
        reference_repeats(rows, 11)
    )


@pytest.mark.parametrize("slice_suffixes", [10_000, 3])
def test_source_doc_ids_list_first_document_of_each_ngram(spark, slice_suffixes):
    rng = random.Random(2)
    first_doc_ids = {}
    expected = []
    rows = [(n, " ".join(rng.choices("ab", [4, 1], k=40))) for n in range(120)]
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        for start in range(len(words) - 11):
            source_id = first_doc_ids.setdefault(
                tuple(words[start : start + 12]), doc_id
            )
            if source_id < doc_id:
                extends_last = (
                    expected and expected[-1][0] == doc_id and start <= expected[-1][2]
                )
                _, first, _, source_ids = (
                    expected.pop() if extends_last else (doc_id, start, 0, [])
                )
                expected.append(
                    (doc_id, first, start + 12, sorted({*source_ids, source_id}))
                )
    passages_df = find_repeated_passages(
        documents(spark, rows + rows[:9]), 12, 3, slice_suffixes
    )
    columns = ("doc_id", "first_word", "end_word", "source_doc_ids")
    assert sorted(map(tuple, passages_df.select(*columns).collect())) == expected


def test_replace_spans_matches_reference_and_scales_to_many_spans(spark):
    rng = random.Random(3)
    cases = [
        ("é😀\nword " * 125_000, [(50 * n + 3, 50 * n + 11) for n in range(20_000)]),
        ("", []),
    ]
    for _ in range(200):
        starts = sorted(rng.choices(range(700), k=rng.randint(0, 9)))
        spans = [
            (start, min(start + rng.choice([1, 30, 300]), 700)) for start in starts
        ]
        cases.append(("".join(rng.choices("a\né😀", k=700)), spans))

    def reference_replace(text: str, spans: list[tuple[int, int]]) -> str:
        parts, cursor = [], 0
        for start, end in spans:
            parts += [text[cursor:start], f"<{start}>"] if start >= cursor else []
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    df = spark.createDataFrame(
        cases, "text string, spans array<struct<start: int, end: int>>"
    )
    start_time = time.perf_counter()
    replaced = replace_spans(
        df.text, df.spans, lambda span: format_string("<%d>", span.start)
    )
    assert [text for (text,) in df.select(replaced).collect()] == [
        reference_replace(*case) for case in cases
    ]
    assert time.perf_counter() - start_time < 20


def test_remove_passages_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        collect_id_text_pairs(
            remove_passages(empty_df, find_repeated_passages(empty_df))
        )
        == []
    )


def test_exact_and_fuzzy_matching_cover_exact_repeats_in_sample(
    spark, tables, sample_rows
):
    data_dir = tables(sample_rows + edge_case_rows())
    expected = reference_repeats(sample_rows, 50)
    assert expected and get_covered_words(
        collect_rows(repeated_passages(spark, data_dir))
    ) == sorted(expected)
    assert len(
        expected - set(get_covered_words(collect_rows(fuzzy_passages(spark, data_dir))))
    ) <= 0.005 * len(expected)


@pytest.mark.parametrize("find", [find_repeated_passages, find_fuzzy_passages])
def test_deduplication_keeps_passage_only_in_first_document(spark, find):
    passage = generate_text(1, 50)
    short_text = generate_text(2, 49)
    long_text = edge_case_rows()[-1][1]
    unchanged_rows = edge_case_rows()[:-1] + [
        (1, f"A {passage} B {short_text}"),
        (None, passage),
        (0, long_text),
    ]
    rows = [
        (2, f"{short_text} é\t{passage}\n😀"),
        (3, passage),
        (3, passage),
        (4, long_text),
    ]
    input_df = documents(spark, unchanged_rows + rows)
    assert collect_id_text_pairs(
        remove_passages(input_df, find(input_df))
    ) == sort_rows(
        unchanged_rows + [(2, f"{short_text} é\t\n😀"), (3, ""), (3, ""), (4, "")]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 300), st.integers(0, 300)), min_size=1, max_size=25
    )
)
def test_fenwick_tree_finds_optimal_anchor_chain(anchors):
    anchors, best_scores = (
        sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1])),
        {},
    )
    for x, y in anchors:
        predecessor_scores = (
            score - (x - a) - (y - b)
            for (a, b), score in best_scores.items()
            if a < x and b < y
        )
        best_scores[x, y] = ANCHOR_REWARD + max([0, *predecessor_scores])
    chains = list(chain_anchors(*zip(*anchors)))
    assert sorted(sum(chains, [])) == list(range(len(anchors)))
    chain = [anchors[index] for index in chains[0]]
    assert all(a < x and b < y for (a, b), (x, y) in zip(chain, chain[1:]))
    assert ANCHOR_REWARD * len(chain) - sum(chain[-1]) + sum(chain[0]) == max(
        best_scores.values()
    )


@pytest.mark.parametrize("slice_rows", [4_096, 2])
def test_edited_passages_are_found_and_verified(spark, slice_rows):
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(100 + n, 120)}") for n in range(10)
    ]
    for n in range(10, 50):
        mutated = mutate_text(
            generate_text(100 + n % 10, 120), every=10 + n % 7, seed=n
        )
        rows.append(
            (
                n,
                f"{generate_text(n, 25)} {mutated.replace('w', 'W')} {generate_text(200 + n, 25)}",
            )
        )
    rows += [
        (50, mutate_text(generate_text(100, 120), every=3)),
        (51, " ".join(split_words(generate_text(101, 120))[::-1])),
    ]
    passages = collect_rows(
        find_fuzzy_passages(
            documents(spark, rows), FuzzyMatchConfig(slice_rows=slice_rows)
        )
    )
    words = {doc_id: split_words(lower(text)) for doc_id, text in rows}
    for passage in passages:
        target = words[passage["doc_id"]][passage["first_word"] : passage["end_word"]]
        source = words[passage["source_doc_id"]][
            passage["source_first_word"] : passage["source_end_word"]
        ]
        assert (
            edit_distance(target, source)
            <= passage["edits"]
            <= 0.2 * max(len(target), len(source))
        )
    covered = set(get_covered_words(passages))
    assert {doc_id for doc_id, _ in covered} == set(range(10, 50))
    assert all((n, pos) in covered for n in range(10, 50) for pos in range(35, 130))


def test_finds_passage_despite_earlier_partial_matches(spark):
    words = split_words(generate_text(1, 70))
    rows = [
        (1, " ".join(words[:40])),
        (2, " ".join(words[30:])),
        (3, " ".join(words)),
        (4, " ".join(words)),
    ]
    (passage,) = collect_rows(find_fuzzy_passages(documents(spark, rows)))
    assert (
        passage["doc_id"],
        passage["source_doc_id"],
        passage["end_word"],
        passage["edits"],
    ) == (4, 3, 70, 0)


@pytest.mark.parametrize("slice_rows", [4_096, 2])
def test_finds_passage_despite_partial_matches_before_and_after_source(
    spark, slice_rows
):
    rows, expected = [], set()
    for case_id, length in enumerate([59, 60, 65, 70]):
        words = split_words(generate_text(case_id, length))
        base_id = 100 * case_id
        fragments = [" ".join(words[:44]), " ".join(words[-44:])]
        texts = fragments + [" ".join(words)] + 10 * fragments + [" ".join(words)]
        rows += list(enumerate(texts, base_id))
        expected.add((base_id + len(texts) - 1, base_id + 2, 0, length))
    passages_df = find_fuzzy_passages(
        documents(spark, rows), FuzzyMatchConfig(slice_rows=slice_rows)
    )
    assert expected == {
        (p["doc_id"], p["source_doc_id"], p["first_word"], p["end_word"])
        for p in collect_rows(passages_df)
    }


@given(
    st.lists(st.integers(0, 3), max_size=20), st.lists(st.integers(0, 3), max_size=20)
)
def test_bit_vector_edit_distance_matches_reference(a, b):
    assert alignment.edit_distance(a, b) == edit_distance(a, b)


def test_insertion_deletion_and_substitution_runs_do_not_split_passage(spark):
    # Synthetic passages with deliberate edits: 45-word segments separated by filler words.
    cases = [
        (2, *gaps) for run in range(6, 16) for gaps in ((0, run), (run, 0), (run, run))
    ]
    rows, expected = [], set()
    for case_id, (num_segments, *gaps) in enumerate([*cases, (6, 0, 8)]):
        segments = [generate_text(10 * case_id + i, 45) for i in range(num_segments)]
        for side, gap in enumerate(gaps):
            filler = "".join(f" x{case_id}.{side}.{pos}" for pos in range(gap)) + " "
            rows.append((2 * case_id + side, filler.join(segments)))
        length = len(split_words(rows[-1][1]))
        expected.add((2 * case_id + 1, 0, length, (num_segments - 1) * max(gaps)))
    passages = collect_rows(find_fuzzy_passages(documents(spark, rows)))
    assert {
        (p["doc_id"], p["first_word"], p["end_word"], p["edits"]) for p in passages
    } == expected


def test_finds_short_passages_with_edits_throughout(spark):
    # Synthetic passages with deliberate edits. The last case has an edit rate of exactly 20%.
    cases = [
        (n, range(step - 1, n - 1, step)) for n in (50, 60, 70) for step in (5, 6, 7, 8)
    ]
    cases.append((50, [4, 9, 14, 19, 24, 29, 34, 39, 44, 48]))
    rows, expected = [], set()
    for case_id, (length, edit_positions) in enumerate(cases):
        words = split_words(generate_text(case_id, length))
        mutated = [
            f"x{case_id}.{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        rows.append((case_id, " ".join([generate_text(100 + case_id, 30), *words])))
        rows.append(
            (
                100 + case_id,
                " ".join([generate_text(200 + case_id, 20), *mutated, f"y{case_id}"]),
            )
        )
        expected |= {(100 + case_id, 20 + pos) for pos in range(length)}
    assert (
        set(
            get_covered_words(collect_rows(find_fuzzy_passages(documents(spark, rows))))
        )
        == expected
    )


@pytest.mark.parametrize("slice_rows", [4_096, 2])
def test_finds_edited_or_short_passage_despite_partial_matches(spark, slice_rows):
    # Synthetic passages. The first is deliberately edited to leave no exact 50-word match.
    rows, expected = [], set()
    for case_id, (length, edit_positions) in enumerate(
        [(70, (22, 47)), (50, ()), (54, ()), (58, ())]
    ):
        words, base_id = split_words(generate_text(case_id, length)), 100 * case_id
        mutated = [
            f"x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        fragments = [words[:44], words[-44:]]
        texts = [*fragments, words, *(3 * fragments), mutated]
        rows += [
            (n, " ".join([f"a{n}", *text, f"z{n}"]))
            for n, text in enumerate(texts, base_id)
        ]
        expected.add(
            (base_id + len(texts) - 1, base_id + 2, 1, length + 1, len(edit_positions))
        )
    passages_df = find_fuzzy_passages(
        documents(spark, rows), FuzzyMatchConfig(slice_rows=slice_rows)
    )
    assert expected == {
        (p["doc_id"], p["source_doc_id"], p["first_word"], p["end_word"], p["edits"])
        for p in collect_rows(passages_df)
    }
