"""Jaccard set similarity self-join that avoids comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    size,
    when,
    xxhash64,
    zip_with,
)

from floorsift.operators.crowds import (
    MIN_CLUSTER_SETS,
    MAX_DISTANCE,
    DenseClusters,
    find_dense_clusters,
)
from floorsift.operators.joins import PAIRING_HOT_KEY_ROWS, skew_join
from floorsift.workspace import materialize

# Prevents rounding errors from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-9
# A pair is pruned if its MinHash estimate is more than this margin below the threshold. By
# Hoeffding's bound, the false negative probability for a similar pair is less than 1 in 10^7.
SKETCH_HASHES, SKETCH_MARGIN = 128, 0.255

_PAIR_COLUMNS = ["a", "b", "size_a", "size_b"]
_BITMAP_WORD_KEYS = ["word", "level"]


def find_similar_sets(
    members: DataFrame, threshold: float, crowd_sets: int = MIN_CLUSTER_SETS
) -> DataFrame:
    """Find the pairs of sets in ``members(set_id, item)`` with similarity of at least ``threshold``.

    Five steps keep the cost roughly proportional to the input size plus the output size:

    1. Identical sets are deduplicated to one representative.
    2. A dense cluster of ``crowd_sets`` or more near-duplicates is represented by its core. Member
       pairs are derived from their small diffs to the core (:mod:`floorsift.operators.crowds`).
    3. Items that tend to co-occur are packed into bitmap words, so that the remaining sets are
       compared 64 items at a time.
    4. Sets are joined only on their rarest items (prefix filtering, Chaudhuri et al., 2006), so
       a very frequent item does not pair up all the sets that contain it.
    5. A MinHash sketch prunes unlikely candidates before their exact overlap is computed.

    Returns ``(set_a, set_b, similarity)`` with ``set_a < set_b``. The ids must be integers.
    """
    threshold -= _TOLERANCE
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(_group_identical_sets(_summarize_sets(members)))
    representatives = sets.filter(col("set_id") == col("representative"))
    # Skip clustering at low thresholds, where members could be similar despite disjoint cores.
    clusters = threshold > 2 * MAX_DISTANCE and find_dense_clusters(
        members, representatives, crowd_sets
    )
    if clusters:
        overlaps = _find_pairs_via_cores(clusters, threshold)
    else:
        overlaps = _compute_overlaps(
            materialize(_pack_bitmaps(members)), representatives, threshold
        )
    scored_pairs = overlaps.select(
        "a", "b", _jaccard(col("shared")).alias("similarity")
    )
    identical_pairs = representatives.filter(col("copies") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    pairs = scored_pairs.filter(col("similarity") >= threshold).union(identical_pairs)
    return _expand_representative_pairs(materialize(pairs), sets)


def _compute_overlaps(
    bitmaps: DataFrame, sets: DataFrame, threshold: float, seeks: Column | None = None
) -> DataFrame:
    """Return the similar pairs of ``sets`` with their intersection size as ``shared``.

    If the ``seeks`` predicate is given, at least one set in each pair must satisfy it.
    """
    sets = sets.withColumn("seeks", lit(True) if seeks is None else seeks)
    words = materialize(_with_rare_level(bitmaps, sets, threshold))
    candidates = _filter_by_sketch(
        materialize(_find_candidate_pairs(words, threshold)), sets, threshold
    )
    overlaps = _count_shared_items(materialize(candidates), words)
    return overlaps.filter(_jaccard(col("shared")) >= threshold)


def _find_pairs_via_cores(clusters: DenseClusters, threshold: float) -> DataFrame:
    """Return all similar pairs, plus some just below the threshold, with their ``shared`` count.

    Jaccard distance obeys the triangle inequality, so the threshold for matching cores is relaxed
    by twice the cluster radius.
    """
    members = clusters.cores.withColumnRenamed("core", "set_id")
    cores = materialize(
        _summarize_sets(members).join(clusters.roster.drop("size"), "set_id")
    )
    bitmaps = materialize(_pack_bitmaps(members))
    in_cluster = col("in_crowd")
    core_pairs = _compute_overlaps(
        bitmaps, cores, threshold - 2 * clusters.radius, seeks=in_cluster
    )
    self_pairs = cores.filter(in_cluster).select("set_id", "set_id", "size")
    cluster_pairs = clusters.member_pairs(
        core_pairs.select("a", "b", "shared").union(self_pairs)
    )
    return _compute_overlaps(bitmaps, cores.filter(~in_cluster), threshold).union(
        cluster_pairs
    )


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, MinHash ``sketch`` and 128-bit hash (``high`` and ``low``)."""
    hash_halves = (
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    )
    minhash_sql = ", ".join(
        f"min(hash(item_hash, {seed}))" for seed in range(SKETCH_HASHES)
    )
    return materialize(
        members.withColumn("item_hash", xxhash64("item"))
        .groupBy("set_id")
        .agg(
            *hash_halves,
            count("*").alias("size"),
            expr(f"array({minhash_sql}) AS sketch"),
        )
    )


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Group sets by content hash, returning ``(set_id, size, sketch, representative, copies)``."""
    content_keys = ["high", "low", "size"]
    groups = summaries.groupBy(*content_keys).agg(
        F.min("set_id").alias("representative"), count("*").alias("copies")
    )
    return skew_join(summaries, groups, content_keys, spread_by=["set_id"]).drop(
        "high", "low"
    )


def _pack_bitmaps(members: DataFrame) -> DataFrame:
    """Pack the items that occur in more than one set into ``(set_id, word, level, bits)``.

    An item's ``level`` is the floor of log2 of the number of sets that contain it.
    """
    sort_columns = ["level", "first_set", "last_set", "item"]
    positions = materialize(
        members.groupBy("item")
        .agg(
            floor(log2(count("*"))).alias("level"),
            F.min("set_id").alias("first_set"),
            F.max("set_id").alias("last_set"),
        )
        .filter(col("first_set") != col("last_set"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("item", "level", monotonically_increasing_id().alias("position"))
    )
    return (
        skew_join(members, positions, ["item"], spread_by=["set_id"])
        .groupBy("set_id", shiftright("position", 6).alias("word"), "level")
        .agg(expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
    )


def _with_rare_level(
    words: DataFrame, representatives: DataFrame, threshold: float
) -> DataFrame:
    """Add each representative's ``size``, ``rare_level`` and ``common`` count to its bitmap words.

    ``rare_level`` is the prefix cutoff: the ``common`` items above it are too few to reach the
    threshold on their own. Sets with too few shared items in total are dropped. Each window
    partition has at most 64 rows, one per level.
    """
    level_desc_window = Window.partitionBy("set_id").orderBy(desc("level"))
    reaches_threshold = col("items_from_here") >= col("size") * threshold
    prefix_cutoffs = (
        words.groupBy("set_id", "level")
        .agg(F.sum(bit_count("bits")).alias("items"))
        .join(representatives.select("set_id", "size", "seeks"), "set_id")
        .withColumn("items_from_here", F.sum("items").over(level_desc_window))
        .groupBy("set_id", "size", "seeks")
        .agg(
            F.max(when(reaches_threshold, col("level"))).alias("rare_level"),
            F.max(when(reaches_threshold, 0).otherwise(col("items_from_here"))).alias(
                "common"
            ),
        )
        .filter(isnotnull("rare_level"))
    )
    return skew_join(words, prefix_cutoffs, ["set_id"], spread_by=_BITMAP_WORD_KEYS)


def _find_candidate_pairs(words: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that could reach the threshold, with their overlap up to ``counted_level``."""
    prefix_words = words.filter(col("level") <= col("rare_level"))
    probe_words = _side(prefix_words.filter("seeks").drop("seeks"), "a")
    index_words = _side(prefix_words, "b")
    matches = skew_join(
        probe_words,
        index_words,
        _BITMAP_WORD_KEYS,
        spread_by=["a"],
        hot_rows=PAIRING_HOT_KEY_ROWS,
    )
    is_canonical_pair = (col("a") < col("b")) | ~col("seeks")
    min_size = least("size_a", "size_b")
    max_size = greatest("size_a", "size_b")
    return (
        matches.filter(is_canonical_pair & (min_size >= max_size * threshold))
        .filter(_shared_bit_count() > 0)
        .groupBy(
            *_PAIR_COLUMNS,
            least("rare_level_a", "rare_level_b").alias("counted_level"),
            greatest("common_a", "common_b").alias("uncounted"),
        )
        .agg(F.sum(_shared_bit_count()).alias("shared"))
        .filter(
            _jaccard(least(col("shared") + col("uncounted"), min_size)) >= threshold
        )
    )


def _filter_by_sketch(
    candidates: DataFrame, representatives: DataFrame, threshold: float
) -> DataFrame:
    """Prune candidates by MinHash estimate. The inputs are materialized, so hot keys get split."""
    with_sketches = candidates
    for side in "ab":
        sketches = representatives.select("set_id", "sketch").toDF(
            side, f"sketch_{side}"
        )
        with_sketches = with_sketches.join(sketches, side)
    hash_matches = F.filter(
        zip_with("sketch_a", "sketch_b", lambda a, b: a == b), lambda is_equal: is_equal
    )
    min_matches = (threshold - SKETCH_MARGIN) * SKETCH_HASHES
    return with_sketches.filter(size(hash_matches) >= min_matches).select(
        *candidates.columns
    )


def _count_shared_items(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Complete each pair's ``shared`` count by adding the overlap above its ``counted_level``."""
    words_a, words_b = (
        _side(words, side).select(side, *_BITMAP_WORD_KEYS, f"bits_{side}")
        for side in "ab"
    )
    pending_pairs = candidates.filter(col("uncounted") > 0).drop("shared")
    probe_words = skew_join(words_a, pending_pairs, ["a"], spread_by=_BITMAP_WORD_KEYS)
    probe_words = materialize(probe_words.filter(col("level") > col("counted_level")))
    suffix_counts = skew_join(
        probe_words, words_b, ["b", *_BITMAP_WORD_KEYS], spread_by=["a"]
    ).select(*_PAIR_COLUMNS, _shared_bit_count())
    partial_counts = candidates.select(*_PAIR_COLUMNS, "shared").union(suffix_counts)
    return partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    for side in "ab":
        members = sets.select("representative", "set_id").toDF(side, f"set_{side}")
        pairs = skew_join(
            members,
            pairs,
            [side],
            spread_by=[f"set_{side}"],
            hot_rows=PAIRING_HOT_KEY_ROWS,
        )
    return pairs.filter((col("a") != col("b")) | (col("set_a") < col("set_b"))).select(
        least("set_a", "set_b").alias("set_a"),
        greatest("set_a", "set_b").alias("set_b"),
        "similarity",
    )


def _side(words: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{name}_{side}" for name in ("bits", "size", "rare_level", "common")
    }
    return words.withColumnsRenamed({"set_id": side} | renames)


def _shared_bit_count() -> Column:
    return bit_count(col("bits_a").bitwiseAND(col("bits_b")))


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("size_a") + col("size_b") - intersection_size)
