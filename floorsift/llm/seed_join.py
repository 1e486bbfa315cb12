"""Join every seed in a corpus to its first occurrence.

Each word has an *address* that increases with its document id and its position in the document. All
occurrences of a seed form one group, identified by the minimum address, so the join reduces to an
aggregation: it produces at most one link per occurrence, however many documents share a seed.

There are about as many seeds as words, too many for one row each, so they are shuffled as packed
arrays:

1. Each chunk of documents sends its first occurrence of each seed to that seed's bucket and links
   its other occurrences to that one. A hot seed therefore reaches its bucket only once per chunk.
2. Each bucket returns a link to every chunk whose occurrence is not the globally first one.
3. Each chunk propagates those links to its other occurrences and stores its links compressed.

These steps run in rounds, each covering a subset of the seeds. After the last round, each chunk
merges adjacent links into runs. The links do not depend on how the work is partitioned into chunks,
buckets and rounds.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from floorsift.llm.groups import ROW_BITS, map_groups
from floorsift.llm.passages import DOCUMENT_KEY, select_keyed_texts, truncate_hashes
from floorsift.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    to_binary_array,
    flatten_binary_array,
    iter_slices_by_weight,
    iter_text_chunks,
)
from floorsift.operators.cleaning import union_all
from floorsift.workspace import materialize, materialize_with_metrics, materialize_step

# Returns the seed hashes and addresses for a batch of ``AddressedWords.table`` rows.
Seeder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_OCCURRENCE_DTYPE = np.dtype([("hash", np.uint64), ("address", np.int64)])
_LINK_DTYPE = np.dtype(
    [("seed", np.uint32), ("address", np.int64), ("source", np.int64)]
)
_MESSAGES_SCHEMA = (
    "bucket long, chunk long, first_seed long, occurrences binary, links binary"
)
_RESOLVED_LINKS_SCHEMA = "chunk long, count long, links binary"
# Each round processes about one seed per this many corpus words, to bound its shuffle file size.
_WORDS_PER_ROUND_SEED = 4
# A word is hashed once per text batch that contains it, so larger batches save work.
_TEXT_BYTES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class AddressedWords:
    """A materialized ``table`` of ``doc_id``, ``text_hash``, ``origin`` and hashed ``words``.

    Word ``x`` of a document has the address ``origin + x``. Origins are multiples of ``stride``.
    """

    table: DataFrame
    stride: int
    total_words: int

    @classmethod
    def of(cls, documents: DataFrame) -> "AddressedWords":
        """Build the table from the distinct rows with an id and a text, lowercasing A-Z."""
        hashed = (
            select_keyed_texts(documents)
            .repartitionByRange(*DOCUMENT_KEY)
            .dropDuplicates(DOCUMENT_KEY)
            .sortWithinPartitions(*DOCUMENT_KEY)
            .mapInArrow(_hash_words, "doc_id long, text_hash long, words binary")
        )
        partition_id = shiftright("number", ROW_BITS)
        row_index = col("number") % (1 << ROW_BITS)
        word_count = expr("octet_length(words) DIV 4")
        materialized, metrics = materialize_with_metrics(
            hashed.withColumn("number", monotonically_increasing_id()),
            **{
                "part": F.max(partition_id),
                "row": F.max(row_index),
                "words": F.max(word_count),
                "sum": F.sum(word_count),
            },
        )
        num_partitions, max_rows, stride = (
            (metrics[name] or 0) + 1 for name in ("part", "row", "words")
        )
        if num_partitions * max_rows * stride >= 2**63:
            raise ValueError(
                "the documents times the words of the longest exceed 63 bits"
            )
        table = materialized.withColumn(
            "origin", (partition_id * max_rows + row_index) * stride
        ).drop("number")
        return cls(table, stride, metrics["sum"] or 0)


def word_hashes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``words`` hashes and the row offsets, including the final end offset."""
    data, offsets = flatten_binary_array(rows["words"])
    return data.view(np.uint32), offsets // 4


@dataclass(frozen=True)
class SeedJoin:
    """A join over about ``expected`` seeds, each starting with ``width`` consecutive words.

    Each task processes about ``batch_seeds`` seeds at a time.
    """

    corpus: AddressedWords
    seeder: Seeder
    width: int
    expected: int
    batch_seeds: int

    def runs(self, rows: DataFrame, seeds_per_word: int = 1) -> DataFrame:
        """Return materialized runs, where ``length`` words at ``address`` match those at ``source``.

        The source is in an earlier document, the first one that contains the run's seeds.
        """
        spark = rows.sparkSession
        seeds_per_round = max(
            self.corpus.total_words / _WORDS_PER_ROUND_SEED, 4 * self.batch_seeds
        )
        num_rounds = math.ceil(self.expected / seeds_per_round) or 1
        parallelism = spark.sparkContext.defaultParallelism
        num_buckets = max(
            math.ceil(self.expected / num_rounds / self.batch_seeds), 2 * parallelism
        )
        emit_messages = partial(
            _emit_seed_messages,
            self.seeder,
            self.batch_seeds // seeds_per_word,
            num_rounds,
            num_buckets,
        )
        resolve_links = partial(_resolve_links, stride=self.corpus.stride)
        merge_links = partial(_merge_links, width=self.width)

        def compute_round_links(number: int) -> DataFrame:
            messages = rows.mapInArrow(partial(emit_messages, number), _MESSAGES_SCHEMA)
            matches = map_groups(
                messages, ["bucket"], _match_seeds, "chunk long, links binary"
            )
            return materialize(
                map_groups(matches, ["chunk"], resolve_links, _RESOLVED_LINKS_SCHEMA)
            )

        def build_runs() -> DataFrame:
            all_links = union_all(
                [compute_round_links(number) for number in range(num_rounds)]
            )
            chunks = all_links.groupBy("chunk").agg(
                collect_list(struct("count", "links"))
            )
            return chunks.drop("chunk").mapInArrow(
                merge_links, "address long, source long, length long"
            )

        return materialize_step(spark, build_runs)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH):
        words = TokenizedTexts(chunk["text"], lower=True)
        hashes = to_binary_array(truncate_hashes(words.hashes()), words.firsts)
        yield chunk.select(DOCUMENT_KEY).append_column("words", hashes)


def _group_by_hash(hashes: np.ndarray, addresses: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, their minimum addresses and each occurrence's group id."""
    # Sorting values is much faster than argsort, so pack each index into the low bits of its hash.
    # Only hashes with equal high bits can end up out of order, which a stable sort fixes quickly.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    order = order[np.argsort(hashes[order], kind="stable")]
    sorted_hashes = hashes[order]
    group_ids = np.empty(len(order), np.int64)
    is_group_start = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[
        : len(order)
    ]
    group_ids[order] = np.cumsum(is_group_start) - 1
    starts = np.flatnonzero(is_group_start)
    return (
        sorted_hashes[starts],
        np.minimum.reduceat(addresses[order], starts),
        group_ids,
    )


def _emit_seed_messages(
    seeder: Seeder,
    words_per_chunk: int,
    num_rounds: int,
    num_buckets: int,
    number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the messages for round ``number``. Rounds and their buckets are hash ranges."""
    bucket_width = np.uint64((2**64 - 1) // (num_rounds * num_buckets) + 1)
    for batch in batches:
        weights = pc.binary_length(batch["words"]).to_numpy() // 4 + 1
        for chunk in map(
            batch.__getitem__, iter_slices_by_weight(weights, words_per_chunk)
        ):
            hashes, addresses = seeder(chunk)
            hashes = hashes * HASH_MULTIPLIER
            round_indices = np.flatnonzero(
                hashes // bucket_width // np.uint64(num_buckets) == number
            )
            addresses = addresses[round_indices]
            distinct_hashes, min_addresses, group_ids = _group_by_hash(
                hashes[round_indices], addresses
            )
            bucket_ids, starts = np.unique(
                (distinct_hashes // bucket_width).astype(np.int64), return_index=True
            )
            bounds = np.append(starts, len(distinct_hashes))

            duplicates = np.flatnonzero(addresses != min_addresses[group_ids])
            links = _to_record_array(
                _LINK_DTYPE,
                group_ids[duplicates],
                addresses[duplicates],
                min_addresses[group_ids[duplicates]],
            )
            # Buckets only forward chunk-local links, so split them evenly to avoid hot-seed skew.
            link_bounds = np.linspace(0, len(links), len(bounds)).astype(np.int64)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "chunk": pa.repeat(chunk["origin"][0], len(bucket_ids)),
                    "first_seed": starts,
                    "occurrences": to_binary_array(
                        _to_record_array(
                            _OCCURRENCE_DTYPE, distinct_hashes, min_addresses
                        ),
                        bounds,
                    ),
                    "links": to_binary_array(links, link_bounds),
                }
            )


def _match_seeds(messages: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Return each chunk's local links together with its links to other chunks."""
    cross_chunk_links = []
    for start, end in pairwise(bounds.tolist()):
        data, offsets = flatten_binary_array(messages["occurrences"][start:end])
        occurrences = data.view(_OCCURRENCE_DTYPE)
        offsets = offsets // _OCCURRENCE_DTYPE.itemsize
        _, min_addresses, group_ids = _group_by_hash(
            occurrences["hash"], occurrences["address"]
        )
        duplicates = np.flatnonzero(occurrences["address"] != min_addresses[group_ids])
        link_bounds = np.searchsorted(duplicates, offsets)
        seed_offsets = messages["first_seed"][start:end].to_numpy() - offsets[:-1]
        seeds = duplicates + np.repeat(seed_offsets, np.diff(link_bounds))
        links = _to_record_array(
            _LINK_DTYPE,
            seeds,
            occurrences["address"][duplicates],
            min_addresses[group_ids[duplicates]],
        )
        cross_chunk_links.append(to_binary_array(links, link_bounds))
    links = pc.binary_join_element_wise(
        messages["links"], pa.concat_arrays(cross_chunk_links), b""
    )
    rows = pa.record_batch({"chunk": messages["chunk"], "links": links})
    return rows.filter(pc.greater(pc.binary_length(links), 0))


def _resolve_links(
    rows: pa.RecordBatch, bounds: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Resolve one round's links per chunk and compress those that point to an earlier document."""
    counts, compressed = [], []
    for start, end in pairwise(bounds.tolist()):
        links = flatten_binary_array(rows["links"][start:end])[0].view(_LINK_DTYPE)
        seeds = links["seed"].astype(np.int64)
        addresses = links["address"]
        min_sources = np.full(seeds.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_sources, seeds, np.ascontiguousarray(links["source"]))
        sources = min_sources[seeds]
        is_cross_document = sources // stride < addresses // stride
        counts.append(int(is_cross_document.sum()))
        compressed.append(
            _compress_links(addresses[is_cross_document], sources[is_cross_document])
        )
    chunks = rows["chunk"].take(bounds[:-1])
    return pa.record_batch({"chunk": chunks, "count": counts, "links": compressed})


def _compress_links(addresses: np.ndarray, sources: np.ndarray) -> bytes:
    """Compress links as address and diagonal deltas, which are small within a copied passage."""
    order = np.argsort(addresses)
    deltas = np.diff([addresses[order], (addresses - sources)[order]], prepend=0)
    # Grouping bytes of equal significance (byte shuffling) improves compression.
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_links(count: int, links: bytes) -> np.ndarray:
    """Decode ``count`` links into an array with two rows: addresses and sources."""
    data = np.frombuffer(pa.decompress(links, 16 * count, "zstd"), np.uint8)
    deltas = data.reshape(8, 2 * count).T.ravel().view(np.int64).reshape(2, count)
    addresses, diagonals = np.cumsum(deltas, axis=1)
    return np.stack([addresses, addresses - diagonals])


def _merge_links(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge links into runs. Each input row lists one chunk's compressed links per round."""
    for batch in batches:
        for links_by_round in batch.column(0):
            links = np.hstack(
                [_decompress_links(**entry) for entry in links_by_round.as_py()]
            )
            runs = merge_runs(*links, width)
            yield pa.record_batch(list(runs), names=["address", "source", "length"])


def merge_runs(addresses: np.ndarray, sources: np.ndarray, width: int) -> np.ndarray:
    """Merge links of ``width`` words that overlap or are adjacent on the same diagonal.

    Returns an array with three rows: addresses, sources and lengths.
    """
    order = np.lexsort((addresses, addresses - sources))
    addresses = addresses[order]
    sources = sources[order]
    continues_run = (np.diff(addresses - sources) == 0) & (np.diff(addresses) <= width)
    starts = np.flatnonzero(np.append(True, ~continues_run)[: len(order)])
    lengths = np.maximum.reduceat(addresses, starts) + width - addresses[starts]
    return np.stack([addresses[starts], sources[starts], lengths])


def _to_record_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype=dtype)
