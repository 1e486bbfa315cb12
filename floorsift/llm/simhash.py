"""SimHash near-duplicate detection using the anchor points of a covering code.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d // 2`` bits in one
of their halves. The anchors for a half are the codewords of the length-31 Hamming code, extended by
a free bit. That gives 2^27 anchors, and every half is within one bit of exactly one of them, its
*home* anchor. A fingerprint is replicated to every anchor within that covering radius plus
``d // 2``, so it reaches the home anchor of each nearby fingerprint, where the two are compared
(Afrati et al., "Fuzzy Joins Using MapReduce", 2012). Covering the halves separately takes about 34
copies of each fingerprint for ``d = 3``; one code over all 64 bits would take about ten thousand.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
)

from floorsift.llm.corpus import restore_columns, set_aside, text_hash
from floorsift.llm.groups import map_groups, salt_large_groups
from floorsift.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_weight,
    make_text_udf,
)
from floorsift.operators.components import connected_components, union_find
from floorsift.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Anchors with more fingerprints than this are split into tiles and compared in separate tasks.
FINGERPRINTS_PER_TILE = 2_048

_HALF_FINGERPRINT_BITS = 32
_COVERING_RADIUS = 1
_COMPARISON_BATCH_SIZE = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words is a
    single shingle, and a null or blank text has fingerprint zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` per row.

    Fingerprints within ``max_distance`` bits are linked. ``group`` is the minimum fingerprint in
    the connected component, and ``component_id`` is its minimum ``doc_id``. Rows with a null id are
    linked like any other; a group with only such rows has a null ``component_id``. Exact duplicates
    collapse to a single fingerprint in the first shuffle.
    """
    fingerprinted = materialize(
        documents.select(
            "doc_id",
            text_hash(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = build_fingerprint_edges(
        distinct.select("fingerprint"), max_distance, tile_fingerprints
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(components, "fingerprint"))
    min_ids = materialize(
        linked.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    )
    # Joining materialized tables lets Spark split skewed groups.
    linked_ids = linked.drop("least_id").join(min_ids, "component")
    labels = materialize(
        distinct.join(linked_ids, "fingerprint", "left").select(
            "fingerprint",
            coalesce("component", "fingerprint").alias("group"),
            coalesce("linked_id", "least_id").alias("component_id"),
        )
    )
    return fingerprinted.join(labels, "fingerprint").select(
        *fingerprinted.columns, "group", "component_id"
    )


def remove_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`find_near_duplicate_groups` group.

    If several rows share that id, only one is kept. A row with a null id is kept only if every id
    in its group is null. Unrelated texts that share an id are in different groups and are all kept.
    """
    groups = find_near_duplicate_groups(documents, **options)
    candidates = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    document_key = concat_ws(":", "doc_id", "text_hash")
    representatives = materialize(
        candidates.groupBy("group").agg(F.min(document_key).alias("document"))
    )
    # Duplicate rows are pruned before the only shuffle of the texts, which the join reuses.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(to_json("others"))
    )
    keyed = (
        set_aside(documents)
        .withColumn("text_hash", text_hash())
        .withColumn("document", document_key)
    )
    deduplicated = keyed.withColumn("nth", row_number).filter(col("nth") == 1)
    return restore_columns(deduplicated.join(representatives, "document"), documents)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges that connect fingerprints within ``max_distance`` bits.

    Each task emits only a spanning forest of its matching pairs, not the pairs themselves. The
    connected components are the same.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "max_distance must be from 0 to 5; beyond that the copies get too many"
        )
    anchored = fingerprints.select(
        "fingerprint", inline(_anchor_codewords(max_distance // 2))
    )
    salted = salt_large_groups(anchored, ["anchor"], ["fingerprint"], tile_fingerprints)
    # Each pair of slices of a hot anchor is compared in its own tile.
    other_slice = col("other")
    tile_id = least("slice", other_slice).cast("long") * col("slices") + greatest(
        "slice", other_slice
    )
    tiles = salted.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    return map_groups(
        tiles.select("anchor", tile_id.alias("tile"), "fingerprint", "at_home"),
        ["anchor", "tile"],
        partial(_compare_tile_fingerprints, max_distance=max_distance),
        "node long, neighbour long",
    )


def _anchor_codewords(threshold: int) -> Column:
    """Return the anchors within the covering radius plus ``threshold`` of either fingerprint half.

    The syndrome of a half is the XOR of the positions of its set bits, and anchors are the halves
    with a zero syndrome. The bits to flip are therefore those whose positions XOR to the syndrome.
    """
    masks_by_syndrome = [[] for _ in range(_HALF_FINGERPRINT_BITS)]
    for num_flips in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_HALF_FINGERPRINT_BITS), num_flips):
            masks_by_syndrome[reduce(xor, bits, 0)].append(
                sum(1 << bit for bit in bits)
            )
    sql_rows = (", ".join(f"{mask}L" for mask in row) for row in masks_by_syndrome)
    syndrome_table = expr(
        "array({})".format(", ".join(f"array({row})" for row in sql_rows))
    )
    # One parity-check mask per syndrome digit, selecting the bit positions with that digit set.
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_FINGERPRINT_BITS) if bit >> digit & 1)
        for digit in range(5)
    ]

    def get_half_anchors(half_index: int) -> Column:
        half = shiftrightunsigned(
            "fingerprint", half_index * _HALF_FINGERPRINT_BITS
        ).bitwiseAND(0xFFFFFFFF)
        parities = (bit_count(half.bitwiseAND(mask)) % 2 for mask in parity_masks)
        syndrome = sum(parity * (1 << digit) for digit, parity in enumerate(parities))
        return transform(
            syndrome_table[syndrome],
            lambda mask, i: struct(
                (half.bitwiseXOR(mask) * 2 + half_index).alias("anchor"),
                (i == 0).alias("at_home"),
            ),
        )

    return concat(get_half_anchors(0), get_half_anchors(1))


def _compare_tile_fingerprints(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each fingerprint at its home anchor with every fingerprint in the same tile."""
    fingerprints = batch["fingerprint"].to_numpy()
    tile_sizes = np.diff(bounds)
    home_rows = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    tiles = np.searchsorted(bounds, home_rows, "right") - 1
    row_indices = roots = np.arange(len(fingerprints))
    for chunk in iter_slices_by_weight(tile_sizes[tiles], _COMPARISON_BATCH_SIZE):
        pair_counts = tile_sizes[tiles[chunk]]
        pairs = np.stack(
            [
                np.repeat(home_rows[chunk], pair_counts),
                concat_ranges(bounds[tiles[chunk]], pair_counts),
            ]
        )
        distances = np.bitwise_count(
            (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
        )
        roots = union_find(roots, pairs[:, distances <= max_distance])
    is_non_root = roots != row_indices
    return pa.record_batch(
        {
            "node": fingerprints[is_non_root],
            "neighbour": fingerprints[roots[is_non_root]],
        }
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    # Normalize to one space after every word, so each shingle is a slice of a single buffer.
    buffer = words.bytes.copy()
    buffer[words.ends] = ord(" ")
    keep_mask = words.inside.copy()
    keep_mask[words.ends] = True
    normalized = buffer[keep_mask].tobytes()
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.firsts[:-1], shingle_counts)
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        normalized.__getitem__,
        map(slice, word_offsets[first_words].tolist(), ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )

    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    bounds = lengths_to_offsets(shingle_counts).tolist()
    votes = np.stack(
        [bits[a:b].sum(axis=0, dtype=np.int32) for a, b in zip(bounds, bounds[1:])]
    )
    majority = np.packbits(
        2 * votes > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())
