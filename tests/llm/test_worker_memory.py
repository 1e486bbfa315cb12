"""Tests for the number of Python workers on an executor and the memory each one retains."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from floorsift.llm import tokens
from floorsift.llm.decontamination import DecontaminationConfig, remove_leaks
from floorsift.llm.packing import DEFAULT_TOKENIZER, pack_chunks
from tests.llm.corpus import documents, sort_rows, collect_id_text_pairs


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_remove_leaks_uses_one_python_worker_per_task(spark, capsys):
    cleaned_df = remove_leaks(documents(spark, [(1, "a b c")]), benchmark(spark, ["b"]))
    cleaned_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_id_text_pairs(cleaned_df) == [(1, "a  c")]


def test_pack_chunks_uses_one_python_worker_per_task(spark, capsys):
    chunks = [(1, 0, 5), (2, 0, 3), (3, 0, 8)]
    packed_df = pack_chunks(
        spark.createDataFrame(chunks, "doc_id long, piece int, length long"), 8
    )
    packed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    placements = packed_df.select("doc_id", "sequence_id", "offset").collect()
    assert sorted(placements) == [(1, 1, 0), (2, 1, 5), (3, 0, 0)]


@pytest.mark.parametrize(
    "limits",
    [DecontaminationConfig(), DecontaminationConfig(block_bytes=1, blocks_per_pass=1)],
)
def test_cleaned_text_is_rescanned_for_benchmark_items_from_all_passes(spark, limits):
    # Regardless of item order, removing a match from one of the first two texts creates a new
    # match for an item from another pass.
    rows = [
        (1, "x a c d b"),
        (2, "x c a b d"),
        (3, "a b, c d!"),
        (4, None),
        (5, "clean"),
    ]
    rows += [
        (6, "é A b 😀 c d ß"),
        (6, "é A b 😀 c d ß"),
        (6, "a b other"),
        (None, "y c d"),
    ]
    cleaned_df = remove_leaks(
        documents(spark, rows), benchmark(spark, ["a b", "c d"]), limits
    )
    assert collect_id_text_pairs(cleaned_df) == sort_rows(
        [
            (4, None),
            (5, "clean"),
            (6, "é  😀  ß"),
            (6, "é  😀  ß"),
            (6, " other"),
            (None, "y "),
        ]
    )


def test_encoder_memory_is_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 100_000, raising=False)
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = tokens.Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(40):
        # Synthetic text of random CJK ideographs.
        text = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 2_000)))
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert pa.total_allocated_bytes() - baseline_bytes < 200_000
