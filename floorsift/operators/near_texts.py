"""Find every pair of texts within edit distance 2 without an all-pairs comparison."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    exists,
    expr,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from floorsift.operators.joins import skew_join
from floorsift.workspace import materialize

MAX_EDIT_DISTANCE = 2
MAX_DIRECT_CANDIDATES = 64
# With three segments, one is always unedited, which needs few signatures and splits most groups.
# Eight segments need many more signatures, but reduce the text left to compare to a quarter.
FIRST_SEGMENTS, LATER_SEGMENTS = 3, 8
SIGNATURES_PER_TASK = 2_000_000

# All length changes that two edits can cause in a pair of segments.
_SEGMENT_SHIFTS = [
    (first, second)
    for first, second in product(
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2
    )
    if abs(first) + abs(second) <= MAX_EDIT_DISTANCE
]


def fuzzy_match_texts(
    queries: DataFrame, references: DataFrame, few: int = MAX_DIRECT_CANDIDATES
) -> DataFrame:
    """Match ``queries(block, text)`` to ``references(block, text)`` within edit distance 2.

    ``block`` is the blocking key: only texts in the same block are paired. A query is compared
    directly with a group of at most ``few`` reference texts. Larger groups are split recursively by
    signature, without losing matches, until each is small or its texts agree in all but two
    characters.

    Returns ``(block, text, known_text, edits)``.
    """
    initial_cols = [
        xxhash64("block").alias("group"),
        "block",
        "text",
        col("text").alias("rest"),
    ]
    return (
        _find_candidate_pairs(
            queries.select(initial_cols),
            references.select(initial_cols),
            few,
            FIRST_SEGMENTS,
        )
        .withColumn("edits", levenshtein("text", "known_text", MAX_EDIT_DISTANCE))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _find_candidate_pairs(
    queries: DataFrame, references: DataFrame, few: int, num_segments: int
) -> DataFrame:
    """Generate candidate pairs within each ``group``, whose texts differ only in ``rest``."""
    needs_split = (count("*") > few) & (F.max(length("rest")) > MAX_EDIT_DISTANCE)
    lengths = collect_set(length("rest")).alias("known_lengths")
    group_stats = references.groupBy("group").agg(needs_split.alias("crowded"), lengths)
    length_filter = exists(
        "known_lengths", lambda n: F.abs(n - length("rest")) <= MAX_EDIT_DISTANCE
    )
    queries = materialize(
        skew_join(queries, group_stats, ["group"], spread_by=["text"]).filter(
            length_filter
        )
    )
    query_groups = queries.select("group", "crowded").distinct()
    references = materialize(
        skew_join(references, query_groups, ["group"], spread_by=["text"])
    )

    pairs = skew_join(
        queries.filter(~col("crowded")).select("group", "block", "text"),
        references.filter(~col("crowded")).select(
            "group", "block", col("text").alias("known_text")
        ),
        ["group", "block"],
        spread_by=["text"],
    ).drop("group")
    queries = queries.filter("crowded")
    references = references.filter("crowded")
    if queries.isEmpty():
        return pairs
    has_matching_length = array_contains("known_lengths", col("known_length"))
    queries = _generate_signatures(
        queries, _SEGMENT_SHIFTS, num_segments, has_matching_length
    )
    references = _generate_signatures(references, [(0, 0)], num_segments, lit(True))
    return pairs.unionByName(
        _find_candidate_pairs(queries, references, few, LATER_SEGMENTS)
    )


def _generate_signatures(
    texts: DataFrame,
    shifts: list[tuple[int, int]],
    num_segments: int,
    condition: Column,
) -> DataFrame:
    """Emit one row per signature: a hash of ``rest`` minus two segments, the new ``rest``.

    A reference text is split into equal segments. Two edits affect at most two of them, so a
    matching query is identical everywhere else. The edit positions and the resulting shifts of
    later segments are unknown, so a query emits every variant that satisfies ``condition``.
    """
    variants = [
        str((i, j, first, second))
        for (i, j), (first, second) in product(
            combinations(range(num_segments), 2), shifts
        )
        # For adjacent segments, only the sum of their shifts matters.
        if j > i + 1 or second == 0
    ]

    def segment_start(segment: str) -> Column:
        return expr(f"int(({segment}) * known_length div {num_segments})")

    shift_i = col("shift_i")
    shift_j = col("shift_j")
    last_cut = segment_start("j + 1") + shift_i + shift_j
    is_adjacent = col("j") == col("i") + 1
    cut_points = {
        "cut_1": segment_start("i"),
        "cut_2": when(is_adjacent, last_cut).otherwise(
            segment_start("i + 1") + shift_i
        ),
        "cut_3": when(is_adjacent, last_cut).otherwise(segment_start("j") + shift_i),
        "cut_4": last_cut,
    }
    return (
        texts.repartition(
            texts.count() * len(variants) // SIGNATURES_PER_TASK + 1, "text"
        )
        .selectExpr(
            "*", f"inline(array({', '.join(variants)})) AS (i, j, shift_i, shift_j)"
        )
        .withColumn("known_length", length("rest") - shift_i - shift_j)
        .filter(condition)
        .withColumns(cut_points)
        .filter("known_length >= 0 AND cut_1 <= cut_2 AND cut_3 <= cut_4")
        .selectExpr(
            "xxhash64(group, known_length, i, j, left(rest, cut_1),"
            " substr(rest, cut_2 + 1, cut_3 - cut_2), substr(rest, cut_4 + 1)) AS group",
            "block",
            "text",
            "substr(rest, cut_1 + 1, cut_2 - cut_1) || substr(rest, cut_3 + 1, cut_4 - cut_3)"
            " AS rest",
        )
        # Prevent a broadcast: the optimizer's size estimate ignores the exploded signature rows.
        .hint("merge")
    )
