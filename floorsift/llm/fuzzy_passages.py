"""Near-duplicate passage detection across documents, using collinear chaining.

1. Every n-gram in the corpus is a seed, and n is small enough that every matching passage contains
   one. Joining each seed to the first document that contains it (:mod:`floorsift.llm.seed_join`)
   yields shared runs of words.
2. Parts of a passage may first occur in documents other than the first one containing all of it.
   So where the runs leave a window unresolved (:mod:`floorsift.llm.shared_runs`), a second join
   uses spaced seeds that span the window. Documents that share only a shorter run, such as a
   boilerplate notice, have no spaced seed in common and are never paired.
3. The runs between two documents are chained in order, with a gap penalty.
4. The words around each chain are fetched from both documents and aligned. A chain is skipped if
   :mod:`floorsift.llm.screening` rejects it, or if it is short and cannot cover any new words.

The number of sources per document grows with the corpus, so the excerpts for all chains can be many
times the corpus size. They are fetched in passes, each of which frees its disk space for the next.

The cost is linear in the corpus word count. Every reported passage is verified by alignment.
A passage that shares no n-gram with a third document is always aligned. One whose parts occur in
earlier documents is missed if its edits break every spaced seed that would identify its source.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from floorsift.llm.alignment import align_chain
from floorsift.llm.groups import map_groups, releasing_shuffles, salt_large_groups
from floorsift.llm.passages import DOCUMENT_KEY, MIN_WORDS
from floorsift.llm.screening import is_candidate_anchor, has_enough_shared_bigrams
from floorsift.llm.seed_join import AddressedWords, SeedJoin, word_hashes
from floorsift.llm.shared_runs import (
    SharedRuns,
    spaced_seed_patterns,
    guaranteed_seed_length,
)
from floorsift.llm.words import (
    HASH_MULTIPLIER,
    to_binary_array,
    flatten_binary_array,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_weight,
)
from floorsift.operators.cleaning import union_all
from floorsift.operators.joins import skew_join
from floorsift.workspace import materialize, materialize_with_metrics, materialize_step

_CHAINS_SCHEMA = (
    "first long, end long, source_first long, source_end long, anchors binary"
)
# Columns on both excerpts of a chain. Sorting by them keeps each pair adjacent, longest chain first.
_CHAIN_COLUMNS = ["region", "rank", "chain", "is_source", "anchors"]
_EXCERPTS_SCHEMA = (
    "region long, rank array<long>, chain long, is_source boolean, anchors binary, "
    "doc_id long, text_hash long, first long, span long, words binary"
)
_PASSAGE_COLUMNS = [
    *(*DOCUMENT_KEY, "first_word", "end_word"),
    *("source_doc_id", "source_first_word", "source_end_word", "edits"),
]
_EXCERPT_WORDS_PER_BATCH = 1 << 20
# Documents are split into regions of this size. One task aligns all chains starting in a region.
_REGION_WORDS = 4096
# Each pass fetches roughly the corpus word count or this many batches, whichever is larger.
_MIN_BATCHES_PER_PASS = 16


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """A passage must reach ``min_words`` and ``min_similarity`` (1 minus edits per word).

    The other settings only affect performance. A document referenced by more than ``slice_rows``
    chains is split across tasks, and each task processes about ``batch_seeds`` seeds at a time.
    """

    min_words: int = MIN_WORDS
    min_similarity: float = 0.8
    slice_rows: int = 512
    batch_seeds: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_words < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a passage needs two words, and a similarity above 0 and at most 1"
            )


def find_fuzzy_passages(
    documents: DataFrame, match: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Find passages that exactly or nearly duplicate text in a document with a lower ``doc_id``.

    Returns ``doc_id``, ``text_hash``, ``first_word`` and ``end_word`` (exclusive), the source's id
    and word range, the word-level ``edits`` between the two and their ``similarity``. A passage may
    be reported for several sources, but not necessarily all; :func:`remove_passages` removes every
    reported passage. Text is split on ASCII whitespace and ASCII-lowercased. Repeats within one id
    are ignored, duplicate rows are reported once, and rows with a null id or text are skipped.
    """
    spark = documents.sparkSession

    def search() -> DataFrame:
        corpus = AddressedWords.of(documents)
        chains = materialize_step(spark, partial(_build_chains_with_ids, corpus, match))
        pass_results = [
            materialize_step(
                spark, partial(_align_passages, corpus, pass_chains, match)
            )
            for pass_chains in _split_into_passes(corpus, chains, match)
        ]
        return union_all(pass_results).distinct()

    with releasing_shuffles(spark):
        passages = materialize_step(spark, search)
    max_length = greatest(
        col("end_word") - col("first_word"),
        col("source_end_word") - col("source_first_word"),
    )
    return passages.withColumn("similarity", 1 - col("edits") / max_length)


def find_shared_runs(corpus: AddressedWords, match: FuzzyMatchConfig) -> DataFrame:
    """Return anchors from both seed joins: ``address``, ``source``, ``length``, ``is_spaced``."""
    width = guaranteed_seed_length(match.min_words, match.min_similarity)
    ngram_join = SeedJoin(
        corpus,
        partial(_ngram_seeds, width),
        width,
        corpus.total_words,
        match.batch_seeds,
    )
    ngram_runs = ngram_join.runs(corpus.table).withColumn("is_spaced", lit(False))

    schema = "origin long, first long, count long, is_open boolean"
    patterns = spaced_seed_patterns(match.min_words, match.min_similarity)
    windows, metrics = materialize_with_metrics(
        _map_runs_by_document(ngram_runs, SharedRuns.windows, schema, corpus, match)
        .groupBy("origin")
        .agg(
            collect_list(struct("first", "count", "is_open")).alias("windows"),
            F.sum(
                col("count") * when(col("is_open"), len(patterns)).otherwise(1)
            ).alias("n"),
        ),
        seeds=F.sum("n"),
    )
    if not metrics["seeds"]:
        return ngram_runs
    spaced_join = SeedJoin(
        corpus, partial(_spaced_seeds, patterns), 2, metrics["seeds"], match.batch_seeds
    )
    # Avoid a broadcast join: the on-disk size of arrays is a poor estimate of their size in memory.
    with_windows = corpus.table.join(windows.hint("merge"), "origin")
    seed_input = materialize(with_windows.select("origin", "words", "windows"))
    spaced_runs = spaced_join.runs(seed_input, seeds_per_word=len(patterns) // 2)
    return ngram_runs.union(spaced_runs.withColumn("is_spaced", lit(True)))


def _ngram_seeds(width: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(rows)
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    ngrams = hash_ngrams(words.astype(np.uint64), width)
    return ngrams[concat_ranges(offsets[:-1], counts)], concat_ranges(
        rows["origin"].to_numpy(), counts
    )


def _spaced_seeds(
    patterns: list[np.ndarray], rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Hash open windows with every seed pattern, and other windows with only the contiguous one."""
    words, offsets = word_hashes(rows)
    window_starts, counts, is_open = (
        field.to_numpy(zero_copy_only=False)
        for field in rows["windows"].flatten().flatten()
    )
    doc_indices = np.repeat(
        np.arange(len(rows)), rows["windows"].value_lengths().to_numpy()
    )
    starts = concat_ranges(offsets[doc_indices] + window_starts, counts)
    doc_ends = np.repeat(offsets[doc_indices + 1], counts)
    addresses = concat_ranges(
        rows["origin"].to_numpy()[doc_indices] + window_starts, counts
    )
    is_open, seeds = np.repeat(is_open, counts), []
    for pattern_index, pattern in enumerate(patterns):
        mask = (starts + pattern[-1] < doc_ends) & (is_open | (pattern_index == 0))
        seed_starts = starts[mask]
        hashes = np.zeros(mask.sum(), np.uint64)
        for word_offset in pattern:
            hashes = hashes * HASH_MULTIPLIER + words[word_offset:][seed_starts]
        seeds.append((hashes, addresses[mask]))
    return tuple(map(np.concatenate, zip(*seeds)))


def _map_runs_by_document(
    runs: DataFrame, func, schema: str, corpus: AddressedWords, match: FuzzyMatchConfig
) -> DataFrame:
    """Apply ``func`` to :class:`SharedRuns` batches. A document has at most a few runs per word."""
    run_params = (corpus.stride, match.min_words, match.min_similarity)
    return map_groups(
        runs.withColumn("document", expr(f"address DIV {corpus.stride}")),
        ["document"],
        lambda batch, _: func(SharedRuns(batch, *run_params)),
        schema,
    )


def _build_chains_with_ids(
    corpus: AddressedWords, match: FuzzyMatchConfig
) -> DataFrame:
    chains = _map_runs_by_document(
        find_shared_runs(corpus, match), _chains, _CHAINS_SCHEMA, corpus, match
    )
    return chains.withColumn("chain", monotonically_increasing_id())


def _chains(runs: SharedRuns) -> pa.RecordBatch:
    """Return each chain's address ranges and its anchors, relative to the start of the chain."""
    chains = list(runs.chains())
    run_indices = np.array(
        [run_index for chain in chains for run_index in chain], np.int64
    )
    offsets = lengths_to_offsets([len(chain) for chain in chains])
    points = np.stack([runs.xs[run_indices], runs.ys[run_indices]], axis=1)
    starts = points[offsets[:-1]]
    ends = np.maximum.reduceat(points + runs.lengths[run_indices, None], offsets[:-1])
    anchors = (points - np.repeat(starts, np.diff(offsets), axis=0)).astype(np.int32)
    return pa.record_batch(
        {"first": starts[:, 0], "end": ends[:, 0]}
        | {"source_first": starts[:, 1], "source_end": ends[:, 1]}
        | {"anchors": to_binary_array(anchors.ravel(), 2 * offsets)}
    )


def _split_into_passes(
    corpus: AddressedWords, chains: DataFrame, match: FuzzyMatchConfig
) -> list[DataFrame]:
    """Add ``region`` and hash the chains by it into buckets whose excerpts fit in one pass."""
    excerpt_words = expr(
        f"`end` - first + source_end - source_first + {4 * _margin_words(match)}"
    )
    total_words = chains.agg(F.sum(excerpt_words)).first()[0] or 0
    words_per_pass = max(corpus.total_words, _MIN_BATCHES_PER_PASS * match.batch_seeds)
    num_passes = math.ceil(total_words / words_per_pass) or 1
    region = expr(f"first - first % {corpus.stride} % {_REGION_WORDS}")
    bucket = pmod(xxhash64("region"), lit(num_passes))
    return [
        chains.withColumn("region", region).filter(bucket == i)
        for i in range(num_passes)
    ]


def _align_passages(
    corpus: AddressedWords, chains: DataFrame, match: FuzzyMatchConfig
) -> DataFrame:
    return map_groups(
        _excerpts(corpus, chains, match),
        ["region"],
        partial(_align_batch, match=match),
        ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS),
        order=["rank", "chain", "is_source"],
    )


def _excerpts(
    corpus: AddressedWords, chains: DataFrame, match: FuzzyMatchConfig
) -> DataFrame:
    """Return two rows per chain: its words in each document, plus a passage-length margin."""
    rank = expr("array(first - `end`, first, source_first, xxhash64(anchors))")
    chains = chains.withColumn("rank", rank)
    targets = chains.withColumn("is_source", lit(False)).select(
        *_CHAIN_COLUMNS, "first", "end"
    )
    sources = chains.withColumns({"is_source": lit(True), "anchors": lit(b"")}).select(
        *_CHAIN_COLUMNS, "source_first", "source_end"
    )
    requests = targets.union(sources).withColumn(
        "origin", expr(f"first - first % {corpus.stride}")
    )
    grouped_requests = materialize(
        salt_large_groups(requests, ["origin"], ["chain"], match.slice_rows)
        .groupBy("origin", "slice")
        .agg(collect_list(struct(*targets.columns)).alias("wanted"))
    )
    words = corpus.table.hint("merge")
    joined = skew_join(
        grouped_requests, words, ["origin"], spread_by=["slice"], hot_rows=4
    )
    return joined.mapInArrow(
        partial(_extract_excerpts, margin=_margin_words(match)), _EXCERPTS_SCHEMA
    )


def _margin_words(match: FuzzyMatchConfig) -> int:
    return math.ceil(match.min_words / match.min_similarity)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], margin: int
) -> Iterator[pa.RecordBatch]:
    """Yield the requested excerpts, with ``first`` as the chain's word offset in its document."""
    for batch in batches:
        words, offsets = word_hashes(batch)
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        origins = batch["origin"].to_numpy()[doc_indices]
        chain_starts = requests["first"].to_numpy() - origins
        chain_ends = requests["end"].to_numpy() - origins
        starts = offsets[doc_indices] + np.maximum(chain_starts - margin, 0)
        counts = (
            np.minimum(
                offsets[doc_indices] + chain_ends + margin, offsets[doc_indices + 1]
            )
            - starts
        )
        for chunk in iter_slices_by_weight(counts, _EXCERPT_WORDS_PER_BATCH):
            excerpts = words[concat_ranges(starts[chunk], counts[chunk])]
            yield pa.record_batch(
                {name: requests[name][chunk] for name in _CHAIN_COLUMNS}
                | {name: batch[name].take(doc_indices[chunk]) for name in DOCUMENT_KEY}
                | {
                    "first": chain_starts[chunk],
                    "span": (chain_ends - chain_starts)[chunk],
                }
                | {
                    "words": to_binary_array(
                        excerpts, lengths_to_offsets(counts[chunk])
                    )
                }
            )


def _align_batch(
    batch: pa.RecordBatch, group_offsets: np.ndarray, match: FuzzyMatchConfig
) -> pa.RecordBatch:
    """Screen and align chains. Each chain's two rows are reshaped to (target, source) columns."""
    words, offsets = word_hashes(batch)
    starts = offsets[:-1].reshape(-1, 2)
    ends = offsets[1:].reshape(-1, 2)
    doc_ids, text_hashes, chain_starts, spans = (
        batch[name].to_numpy().reshape(-1, 2)
        for name in (*DOCUMENT_KEY, "first", "span")
    )
    left_margins = np.minimum(chain_starts, _margin_words(match))
    is_short = spans.max(axis=1) < match.min_words
    anchor_bytes, anchor_offsets = flatten_binary_array(batch["anchors"])
    anchor_offsets = anchor_offsets[::2] // 8
    chain_indices = np.repeat(np.arange(len(doc_ids)), np.diff(anchor_offsets))
    anchors = anchor_bytes.view(np.int32).reshape(-1, 2) + left_margins[chain_indices]

    is_candidate = has_enough_shared_bigrams(
        words, offsets, match.min_words, match.min_similarity
    )
    should_align = is_candidate & ~is_short
    needs_screening = (is_candidate & is_short)[chain_indices]
    chains_to_screen = chain_indices[needs_screening]
    screening_args = (
        starts[chains_to_screen],
        ends[chains_to_screen],
        match.min_words,
        match.min_similarity,
    )
    anchor_positions = anchors[needs_screening] + starts[chains_to_screen]
    should_align[
        chains_to_screen[is_candidate_anchor(words, anchor_positions, *screening_args)]
    ] = True

    passages = []
    chains_to_align = np.flatnonzero(should_align)
    excerpt_starts = chain_starts - left_margins
    excerpt_ranges = list(
        map(range, excerpt_starts[:, 0], (excerpt_starts + ends - starts)[:, 0])
    )
    for group_start, group_end in pairwise(
        np.searchsorted(chains_to_align, group_offsets // 2).tolist()
    ):
        covered = set()
        for chain in chains_to_align[group_start:group_end].tolist():
            if is_short[chain] and covered.issuperset(excerpt_ranges[chain]):
                continue
            excerpts = (
                words[start:stop].tolist()
                for start, stop in zip(starts[chain], ends[chain])
            )
            points, (x, y) = (
                anchors[anchor_offsets[chain] : anchor_offsets[chain + 1]].tolist(),
                excerpt_starts[chain],
            )
            for alignment in align_chain(
                *excerpts, points, match.min_similarity, match.min_words
            ):
                covered.update(
                    range(x + alignment.first, x + alignment.end)[: 2 * _REGION_WORDS]
                )
                passages.append(
                    (
                        doc_ids[chain, 0],
                        text_hashes[chain, 0],
                        x + alignment.first,
                        x + alignment.end,
                        doc_ids[chain, 1],
                    )
                    + (
                        y + alignment.source_first,
                        y + alignment.source_end,
                        alignment.edits,
                    )
                )
    columns = np.array(passages, np.int64).reshape(-1, len(_PASSAGE_COLUMNS)).T
    return pa.record_batch(list(columns), names=_PASSAGE_COLUMNS)
