"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are split. The chunks are then placed longest first, each in
the open sequence with the least free space that still fits it (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024).

Chunks of equal length are interchangeable, so the packing of the whole corpus depends only on the
histogram of chunk lengths. The plan's size scales with the sequence length, not the corpus size,
and each chunk looks up its placement by its row number in length order.
"""

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from floorsift.llm.corpus import unique_column_name, text_or_empty
from floorsift.llm.groups import with_global_row_number, range_lookup
from floorsift.llm.tokens import Encoder
from floorsift.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each text batch is checked against all words seen so far, so larger batches amortize that cost.
_CHUNK_BYTES = 3 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into chunks of at most ``capacity``.

    Returns only ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32 token ids). Only a document's first chunk can be partial. Null or empty
    text yields just ``eos_token_id``. Duplicate rows and rows with a null id are included. The
    tokenizer, read from ``TOKENIZER_DIR`` by default, is serialized with the tasks.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer_json = path.read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for text_batch in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, offsets = encoder.encode(text_batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
            yield _build_chunk_batch(
                text_batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    def tokenize_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_partition(batches)
        # The Python worker outlives the task and would otherwise retain memory the encoder freed.
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_release_memory,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, using best-fit decreasing.

    Ties in ``length`` are broken by ``doc_id`` and ``piece``. The chunks are materialized and
    shuffled, so drop ``ids`` first if only the layout is needed.
    """
    position_col = unique_column_name(chunks, "position")
    run_col = unique_column_name(chunks, "run")
    numbered = with_global_row_number(
        chunks, [desc("length"), "doc_id", "piece"], position_col
    )
    # Invalid lengths are grouped under null, so at most capacity + 1 rows are collected.
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(numbered.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have between 1 and {capacity} tokens"
        )
    runs = plan_best_fit(length_counts, capacity)
    look_up_run = range_lookup(
        **{name: [getattr(run, name) for run in runs] for name in Run._fields}
    )
    matched_run = col(run_col)
    index_in_run = col(position_col) - matched_run.start
    return (
        numbered.withColumn(run_col, look_up_run(position_col))
        .withColumns(
            {
                "sequence_id": matched_run.sequence
                + call_function("div", index_in_run, matched_run.each),
                "offset": matched_run.offset
                + index_in_run % matched_run.each * col("length"),
            }
        )
        .drop(position_col, run_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class Run(NamedTuple):
    """A run of equal-length chunks, from position ``start``, packed into consecutive sequences.

    Starting at id ``sequence``, every sequence takes ``each`` chunks, beginning at ``offset``.
    """

    start: int
    sequence: int
    offset: int
    each: int


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan a best-fit decreasing packing of ``length_counts[length]`` chunks of each length.

    A sequence that receives a chunk remains the best fit for the next chunk of that length until
    no more fit. Sequences with equal free space can therefore be filled in bulk.
    """
    open_sequences = OpenSequences(capacity)
    runs, position, num_sequences = [], 0, 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                num_new = -(-remaining // (capacity // length))
                free_space = capacity
                sequences = range(num_sequences, num_sequences + num_new)
                num_sequences += num_new
            per_sequence = free_space // length
            num_placed = min(remaining, per_sequence * len(sequences))
            runs.append(
                Run(position, sequences.start, capacity - free_space, per_sequence)
            )
            num_filled, remainder = divmod(num_placed, per_sequence)
            num_used = num_filled + (remainder > 0)
            open_sequences.add(
                free_space - per_sequence * length, sequences[:num_filled]
            )
            open_sequences.add(
                free_space - remainder * length, sequences[num_filled:num_used]
            )
            open_sequences.add(free_space, sequences[num_used:])
            position = position + num_placed
            remaining = remaining - num_placed
    return runs


class OpenSequences:
    """Open sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the least free space that fits ``length``, in log time."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(self._greatest[2 * node : 2 * node + 2])


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(token_ids, lengths_to_offsets(ends - starts)),
        }
    )
