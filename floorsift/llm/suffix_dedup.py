"""Find exact duplicate passages across documents using a sparse suffix array.

1. For each window of ``min_words`` words, select its minimiser: the position of the n-gram with
   the smallest hash. Identical windows select the same minimiser, so only suffixes that start at
   a minimiser are indexed.
2. Sort the suffixes in two stages. First, bucket them by their leading n-gram and drop buckets
   that contain only one document. Then load the words of the remaining suffixes and sort by them.
3. Compare adjacent suffixes in sort order to extend matches to the right, then extend them to
   the left one word at a time until they cover a full window.

The result covers exactly the words of the windows that also occur in an earlier document. Skewed
buckets are salted into slices that are sorted separately. Within a slice, the first suffix that
contains a window is that window's *leader*, and the others are its followers. Leaders are compared
across slices to find the earliest source document, which is then propagated to their followers.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from floorsift.llm.groups import map_groups, num_salt_buckets
from floorsift.llm.passages import (
    DOCUMENT_KEY,
    MIN_WORDS,
    select_keyed_texts,
    truncate_hashes,
)
from floorsift.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    to_binary_array,
    flatten_binary_array,
    hash_ngrams,
    find_minimisers,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from floorsift.workspace import materialize

GRAM_WORDS = 12
# Larger buckets are split into slices and sorted in separate tasks. Results are unaffected.
SUFFIXES_PER_SLICE = 1_024

# A match covers the windows that start ``least`` to ``most`` words before a suffix and share a leader.
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, position long, least long, most long, source long, "
    "leader long, windows array<long>"
)


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    gram_words: int = GRAM_WORDS,
    slice_suffixes: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Find spans covered by windows of ``min_words`` words that also occur in a lower ``doc_id``.

    Returns ``doc_id``, ``text_hash``, ``first_word``, ``end_word`` (exclusive), ``n_words`` and
    ``source_doc_ids``, the earliest documents containing the span's windows. Use
    :func:`remove_passages` to remove the spans. Words are split on ASCII whitespace and compared
    exactly. Repeats within the same id are ignored, duplicate rows are reported once, and rows
    with a missing id or text are skipped.
    """
    if not 1 <= gram_words <= min_words:
        raise ValueError("gram_words must be from 1 to min_words")
    window_params = {"gram_words": gram_words, "min_words": min_words}
    texts = select_keyed_texts(documents)
    suffix_starts = materialize(
        texts.mapInArrow(
            partial(_extract_suffix_starts, **window_params),
            "doc_id long, text_hash long, position int, bucket long",
        )
    )
    shared_buckets = materialize(
        suffix_starts.groupBy("bucket")
        .agg(
            count("*").alias("suffixes"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .filter("shared")
        .select(
            "bucket", num_salt_buckets(col("suffixes"), slice_suffixes).alias("slices")
        )
    )
    candidate_positions = materialize(
        suffix_starts.join(shared_buckets, "bucket")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("position", "slices")).alias("wanted"))
    )
    suffixes = texts.join(candidate_positions, DOCUMENT_KEY).mapInArrow(
        partial(_extract_suffixes, **window_params),
        "doc_id long, text_hash long, position int, bucket long, slice int, sliced boolean, "
        "suffix binary, before binary",
    )
    matches = materialize(
        map_groups(
            suffixes,
            ["bucket", "slice"],
            partial(_match_adjacent_suffixes, min_words=min_words),
            _MATCH_SCHEMA,
            order=["suffix"],
        )
    )
    unsliced_matches = matches.filter(isnull("leader")).withColumn(
        "sources", array("source")
    )
    spans = unsliced_matches.unionByName(
        _resolve_cross_slice_matches(matches), allowMissingColumns=True
    ).select(
        *DOCUMENT_KEY,
        (col("position") - col("most")).alias("first_word"),
        (col("position") - col("least") + min_words).alias("end_word"),
        "sources",
    )
    return _merge_overlapping_matches(spans)


def _resolve_cross_slice_matches(matches: DataFrame) -> DataFrame:
    """Restrict matches from sliced buckets to the windows that occur in an earlier document.

    Each window has one leader per slice, and a leader's followers are all in the same slice.
    """
    leader_windows = matches.select(
        "leader", "source", "least", posexplode("windows").alias("n", "window")
    )
    earliest_sources = leader_windows.groupBy("window").agg(
        F.min("source").alias("holder")
    )
    window_source = struct((col("least") + col("n")).alias("left"), "holder")
    sources_by_leader = (
        leader_windows.join(earliest_sources, "window")
        .groupBy("leader")
        .agg(collect_set(window_source).alias("all"))
    )
    windows_in_range = F.filter(
        "all", lambda window: window.left.between(col("least"), col("most"))
    )
    duplicate_windows = F.filter(
        windows_in_range, lambda window: window.holder < col("doc_id")
    )
    return (
        matches.join(sources_by_leader, "leader")
        .select(*DOCUMENT_KEY, "position", duplicate_windows.alias("hits"))
        .filter(size("hits") > 0)
        .withColumns({"least": array_min("hits.left"), "most": array_max("hits.left")})
        .withColumn("sources", array_distinct("hits.holder"))
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document. A document has at most one per word."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    sources = array_distinct(flatten(collect_set("sources")))
    return (
        matches.withColumn(
            "is_new", coalesce(col("first_word") > prev_max_end, lit(True))
        )
        .withColumn("stretch", count_if("is_new").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
            sort_array(sources).alias("source_doc_ids"),
        )
        .drop("stretch")
    )


class _Minimisers:
    """Minimiser positions for a chunk of documents, with the range of windows selecting each."""

    def __init__(self, chunk: pa.RecordBatch, gram_words: int, min_words: int):
        self.chunk = chunk
        self.words = TokenizedTexts(chunk["text"])
        self.hashes, self.owners = self.words.hashes(), self.words.owners()
        self.grams = hash_ngrams(self.hashes, gram_words)
        self.chosen, self.first_windows, self.last_windows = find_minimisers(
            self.grams, self.owners, gram_words, min_words
        )

    def columns(self, word_indices: np.ndarray) -> dict:
        doc_indices = self.owners[word_indices]
        return {
            "doc_id": self.chunk["doc_id"].take(doc_indices),
            "text_hash": self.chunk["text_hash"].take(doc_indices),
            "position": (word_indices - self.words.firsts[doc_indices]).astype(
                np.int32
            ),
            "bucket": self.grams[word_indices].view(np.int64),
        }


def _extract_suffix_starts(
    batches: Iterator[pa.RecordBatch], **window_params: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        minimisers = _Minimisers(chunk, **window_params)
        yield pa.record_batch(minimisers.columns(minimisers.chosen))


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], gram_words: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate suffixes with the left and right context that their windows cover."""
    for chunk in iter_text_chunks(batches):
        minimisers = _Minimisers(chunk, gram_words, min_words)
        positions, num_slices = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        suffix_counts = chunk["wanted"].value_lengths().to_numpy()
        word_indices = (
            np.repeat(minimisers.words.firsts[:-1], suffix_counts) + positions
        )
        minimiser_indices = np.searchsorted(minimisers.chosen, word_indices)
        right_lengths = (
            minimisers.last_windows[minimiser_indices] + min_words - word_indices
        )
        left_lengths = word_indices - minimisers.first_windows[minimiser_indices]
        word_hashes = truncate_hashes(minimisers.hashes)
        doc_ids = (
            chunk["doc_id"].to_numpy().view(np.uint64)[minimisers.owners[word_indices]]
        )
        salt = truncate_hashes(
            (doc_ids * HASH_MULTIPLIER + positions.astype(np.uint64)) * HASH_MULTIPLIER
        )
        yield pa.record_batch(
            minimisers.columns(word_indices)
            | {
                "slice": (salt % num_slices).astype(np.int32),
                "sliced": num_slices > 1,
                "suffix": to_binary_array(
                    word_hashes[concat_ranges(word_indices, right_lengths)],
                    lengths_to_offsets(right_lengths),
                ),
                "before": to_binary_array(
                    word_hashes[-concat_ranges(1 - word_indices, left_lengths)],
                    lengths_to_offsets(left_lengths),
                ),
            }
        )


def _match_adjacent_suffixes(
    batch: pa.RecordBatch, group_offsets: np.ndarray, min_words: int
) -> pa.RecordBatch:
    """Find matches among sorted suffixes. Each match's ``source`` is its leader's document id.

    A window in a sliced bucket may occur in an earlier document in another slice. All such windows
    are therefore emitted with their ``leader`` id, and leader rows also carry the window hashes.
    """
    (right_context, right_lengths), (left_context, left_lengths) = (
        _to_padded_matrix(batch[name], min_words) for name in ("suffix", "before")
    )
    doc_ids, positions, buckets = (
        batch[name].to_numpy() for name in ("doc_id", "position", "bucket")
    )
    is_sliced = batch["sliced"].to_numpy(zero_copy_only=False)
    # Longest common prefix (LCP), in words, of each suffix and the previous one.
    padded_lcp = np.logical_and.accumulate(
        right_context[1:] == right_context[:-1], axis=1
    ).sum(axis=1)
    lcp = np.append(
        0, np.minimum(padded_lcp, np.minimum(right_lengths[1:], right_lengths[:-1]))
    )
    lcp[group_offsets[:-1]] = 0

    doc_order = np.argsort(doc_ids, kind="stable")
    leaders = np.full((len(batch), left_lengths.max() + 1), -1)
    window_hashes = np.zeros(leaders.shape, np.uint64)
    left_hashes = np.zeros(len(batch), np.uint64)
    for left in range(left_lengths.max() + 1):
        # Process the windows that start ``left`` words before their suffix.
        right = min_words - left
        rows = doc_order[((left_lengths >= left) & (right_lengths >= right))[doc_order]]
        run_ids = np.cumsum(lcp < right).astype(np.uint64)
        window_keys = left_hashes[rows] * HASH_MULTIPLIER + run_ids[rows]
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        leaders[rows, left] = rows[first_indices][inverse]
        sliced_leaders = rows[first_indices][is_sliced[rows[first_indices]]]
        hashes = left_hashes[sliced_leaders] * HASH_MULTIPLIER + buckets[
            sliced_leaders
        ].view(np.uint64)
        for word_hashes in right_context[
            sliced_leaders, : right if len(sliced_leaders) else 0
        ].T:
            hashes = hashes * HASH_MULTIPLIER + word_hashes
        window_hashes[sliced_leaders, left] = hashes
        left_hashes = left_hashes * HASH_MULTIPLIER + left_context[:, left]

    rows, min_left = np.nonzero((np.diff(leaders, prepend=-1) != 0) & (leaders >= 0))
    _, max_left = np.nonzero((np.diff(leaders, append=-1) != 0) & (leaders >= 0))
    should_emit = is_sliced[rows] | (doc_ids[leaders[rows, min_left]] < doc_ids[rows])
    rows = rows[should_emit]
    min_left = min_left[should_emit]
    max_left = max_left[should_emit]
    leader_rows = leaders[rows, min_left]
    text_hashes = batch["text_hash"].to_numpy()
    doc_key_hashes = (
        doc_ids.view(np.uint64) * HASH_MULTIPLIER + text_hashes.view(np.uint64)
    ) * HASH_MULTIPLIER
    window_counts = np.where(leader_rows == rows, max_left - min_left + 1, 0)
    hashes = window_hashes.ravel()[
        concat_ranges(rows * window_hashes.shape[1] + min_left, window_counts)
    ].view(np.int64)
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "text_hash": text_hashes[rows],
            "position": positions[rows].astype(np.int64),
            "least": min_left,
            "most": max_left,
            "source": doc_ids[leader_rows],
            "leader": pa.array(
                (doc_key_hashes.view(np.int64) + positions)[leader_rows],
                mask=~is_sliced[rows],
            ),
            "windows": pa.ListArray.from_arrays(
                lengths_to_offsets(window_counts).astype(np.int32), hashes
            ),
        }
    )


def _to_padded_matrix(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hash sequences as a zero-padded matrix, along with their lengths."""
    data, offsets = flatten_binary_array(sequences)
    lengths = np.diff(offsets) // 4
    matrix = np.zeros((len(sequences), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = data.view(np.uint32)
    return matrix, lengths
