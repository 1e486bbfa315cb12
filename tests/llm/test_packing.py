import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floorsift.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_best_fit,
)
from floorsift.llm.queries import sequence_layout
from floorsift.llm.tokens import Encoder
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text
from tests.support.compare import collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "é",
    "'s",
    "'",
    "12",
    "!",
    ".",
    ",",
    "×",
    " ",
    "\u0085",
    "　",
    "中",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack with best-fit decreasing and return the sequences' sorted remaining capacities."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return sorted(remaining_capacities)


def get_remaining_capacities(
    placements: list[tuple[int, int, int]], capacity: int
) -> list[int]:
    """Return the sorted remaining capacities for ``(sequence, offset, length)`` placements.

    The chunks in each sequence must be contiguous.
    """
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    return sorted(capacity - num_tokens for num_tokens in token_counts.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, encoder = tokenizers
    token_ids, offsets = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 20).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=80))
    )
)
def test_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case
    runs = plan_best_fit(Counter(lengths), capacity)
    placements = []
    for position, length in enumerate(sorted(lengths, reverse=True)):
        run = max(run for run in runs if run.start <= position)
        sequence, slot = divmod(position - run.start, run.each)
        placements.append((run.sequence + sequence, run.offset + slot * length, length))
    assert get_remaining_capacities(placements, capacity) == reference_best_fit(
        lengths, capacity
    )


def test_layout_packs_all_chunks_of_all_documents(spark, tables, sample_rows, ids_of):
    input_rows = sample_rows + edge_case_rows()
    expected = []
    for doc_id, text in input_rows:
        token_ids = np.array(ids_of(text), "<u4")
        chunk_ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end].tobytes()),
                )
            )
    rows = collect_rows(sequence_layout(spark, tables(input_rows)))
    assert sort_rows(list(row.values())[:5] for row in rows) == sort_rows(expected)
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in rows]
    assert get_remaining_capacities(placements, 1024) == reference_best_fit(
        [chunk[3] for chunk in expected], 1024
    )


def test_short_documents_round_trip_through_packing(spark, ids_of):
    rows = [(doc_id, generate_text(doc_id, doc_id % 7)) for doc_id in range(60)]
    sequences_df = assemble_sequences(
        pack_chunks(tokenize_and_chunk(documents(spark, rows), capacity=64), 64)
    )
    tokens_by_doc = {}
    for row in collect_rows(sequences_df):
        token_ids = np.frombuffer(row["ids"], "<u4")
        tokens_by_doc |= zip(
            row["doc_ids"],
            (chunk.tolist() for chunk in np.split(token_ids, row["offsets"][1:])),
        )
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in rows}


def test_rejects_chunk_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
