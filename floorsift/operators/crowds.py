"""Delta-encode dense clusters of near-duplicate sets against one *core* set per cluster.

The core contains the items found in a majority of members. The intersection size of two sets is
that of their cores, adjusted by their deltas. A cluster's items are therefore compared once rather
than once per pair, and all counts remain exact. An unclustered set is its own core.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from floorsift.operators.components import connected_components
from floorsift.operators.joins import PAIRING_HOT_KEY_ROWS, skew_join
from floorsift.workspace import materialize, materialize_with_metrics

# Below this many near-duplicates, direct pairwise comparison is faster.
MIN_CLUSTER_SETS = 2048
# Maximum Jaccard distance between a cluster member and its core.
MAX_DISTANCE = 0.1
_HASHES_PER_BAND = 8
_CORE_PAIR_COLUMNS = ["a", "b"]


@dataclass(frozen=True)
class DenseClusters:
    """Sets encoded as deltas from their cores. A core's ID is the smallest ID of its members.

    Attributes:
        roster: each ``set_id`` with its ``size``, ``core`` and cluster membership flag ``in_crowd``.
        cores: one row per ``item`` of each ``core``.
        changes: each ``item`` that a set adds to (``sign`` 1) or removes from (-1) its core.
        radius: the maximum Jaccard distance between a set and its core.
    """

    roster: DataFrame
    cores: DataFrame
    changes: DataFrame
    radius: float

    def member_pairs(self, core_pairs: DataFrame) -> DataFrame:
        """Expand core pairs ``(a, b, shared)`` into set pairs ``(a, b, size_a, size_b, shared)``.

        A core paired with itself yields each pair of its members once.
        """
        core_pairs = materialize(core_pairs)
        (sets_a, deltas_a), (sets_b, deltas_b) = (
            self._side(core_pairs, side, other_side)
            for side, other_side in ("ab", "ba")
        )

        def join_sides(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
            joined = skew_join(
                left, right, keys, spread_by=["set_a"], hot_rows=PAIRING_HOT_KEY_ROWS
            )
            return joined.filter((col("a") != col("b")) | (col("set_a") < col("set_b")))

        pair_cols = ["set_a AS a", "set_b AS b", "size_a", "size_b"]
        base_overlap = join_sides(sets_a, sets_b, _CORE_PAIR_COLUMNS).selectExpr(
            *pair_cols, "part_a + part_b AS shared"
        )
        delta_overlap = join_sides(
            deltas_a, deltas_b, [*_CORE_PAIR_COLUMNS, "item"]
        ).selectExpr(*pair_cols, "sign_a * sign_b")
        return (
            base_overlap.union(delta_overlap)
            .groupBy(*base_overlap.columns[:-1])
            .agg(F.sum("shared").alias("shared"))
        )

    def _side(
        self, core_pairs: DataFrame, side: str, other_side: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return one side's sets, with their partial overlap, and their deltas for each core pair.

        The partial overlap (``part_<side>``) is the signed count of a set's deltas that appear in
        the other core. Side ``a`` also includes the overlap between the two cores.
        """

        def join_core_pairs(df: DataFrame) -> DataFrame:
            df = df.withColumnRenamed("core", side)
            return skew_join(df, core_pairs, [side], spread_by=["set_id"])

        deltas = materialize(join_core_pairs(self.changes))
        keys = [*_CORE_PAIR_COLUMNS, "set_id", "size"]
        other_cores = self.cores.withColumnRenamed("core", other_side)
        matched_deltas = skew_join(
            deltas, other_cores, [other_side, "item"], spread_by=["set_id"], how="semi"
        )
        core_overlap = col("shared") if side == "a" else lit(0)
        sets = materialize(
            matched_deltas.select(*keys, "sign")
            .union(join_core_pairs(self.roster).select(*keys, core_overlap))
            .groupBy(*keys)
            .agg(F.sum("sign").alias(f"part_{side}"))
        )
        renames = {
            "set_id": f"set_{side}",
            "size": f"size_{side}",
            "sign": f"sign_{side}",
        }
        return sets.withColumnsRenamed(renames), deltas.drop(
            "shared"
        ).withColumnsRenamed(renames)


def find_dense_clusters(
    set_items: DataFrame, sets: DataFrame, min_cluster_size: int = MIN_CLUSTER_SETS
) -> DenseClusters | None:
    """Find dense clusters in ``sets(set_id, size, sketch)``, whose items are in ``set_items``.

    Sets become candidates when at least ``min_cluster_size`` of them share a MinHash LSH band. A
    candidate too far from the core stays unclustered. No pairwise comparisons are made here.
    Returns None if there are no clusters.
    """
    candidates = _find_cluster_candidates(sets, min_cluster_size)
    if candidates is None:
        return None
    candidate_items = materialize(
        skew_join(set_items, candidates, ["set_id"], spread_by=["item"])
    )
    thresholds = candidates.groupBy("group").agg((count("*") / 2).alias("quorum"))
    item_counts = materialize(candidate_items.groupBy("group", "item").count())
    majority_items = materialize(
        skew_join(item_counts, thresholds, ["group"], spread_by=["item"])
        .filter(col("count") > col("quorum"))
        .select("group", "item")
    )
    # Each majority item is in most members, so this has under twice the rows of ``candidate_items``.
    expected_items = skew_join(
        candidates,
        majority_items,
        ["group"],
        spread_by=["set_id"],
        hot_rows=PAIRING_HOT_KEY_ROWS,
    )
    deltas = materialize(
        candidate_items.select("set_id", "item", lit(1).alias("sign"))
        .union(expected_items.select("set_id", "item", lit(-1)))
        .groupBy("set_id", "item")
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    membership, radius = _build_cluster_membership(sets, candidates, deltas)
    if radius is None:
        return None
    representatives = membership.filter(col("set_id") == col("core"))
    cluster_cores = skew_join(
        majority_items,
        representatives.filter("in_crowd"),
        ["group"],
        spread_by=["item"],
    )
    singleton_cores = skew_join(
        set_items,
        representatives.filter("NOT in_crowd"),
        ["set_id"],
        spread_by=["item"],
    )
    deltas = skew_join(
        deltas, membership.filter("in_crowd"), ["set_id"], spread_by=["item"]
    )
    return DenseClusters(
        membership.drop("group"),
        materialize(
            cluster_cores.select("core", "item").union(
                singleton_cores.select("core", "item")
            )
        ),
        materialize(deltas.select("core", "set_id", "size", "item", "sign")),
        radius,
    )


def _find_cluster_candidates(
    sets: DataFrame, min_cluster_size: int
) -> DataFrame | None:
    """Return ``(set_id, group)`` for sets in large LSH buckets, merging buckets that share a set."""
    band_starts = sequence(lit(1), size("sketch"), lit(_HASHES_PER_BAND))
    band_hashes = transform(
        band_starts,
        lambda start: xxhash64(start, F.slice("sketch", start, _HASHES_PER_BAND)),
    )
    bands = sets.select(col("set_id").alias("node"), explode(band_hashes).alias("band"))
    large_buckets, metrics = materialize_with_metrics(
        bands.groupBy("band")
        .agg(F.min("node").alias("neighbour"), count("*").alias("sets"))
        .filter(col("sets") >= min_cluster_size),
        bands=count("*"),
    )
    if not metrics["bands"]:
        return None
    edges = skew_join(bands, large_buckets, ["band"], spread_by=["node"])
    return connected_components(edges).toDF("set_id", "group")


def _build_cluster_membership(
    sets: DataFrame, candidates: DataFrame, deltas: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the membership table, with each clustered set's ``group``, and the radius, if any."""
    delta_counts = deltas.groupBy("set_id").agg(
        count("*").alias("changed"), count_if(col("sign") < 0).alias("lacking")
    )
    distance = coalesce(col("changed") / (col("size") + col("lacking")), lit(0.0))
    sizes = sets.select("set_id", "size")
    candidate_stats = candidates.join(sizes, "set_id").join(
        delta_counts, "set_id", "left"
    )
    members, metrics = materialize_with_metrics(
        candidate_stats.filter(distance <= MAX_DISTANCE), radius=F.max(distance)
    )
    core_ids = members.groupBy("group").agg(F.min("set_id").alias("core"))
    assignments = skew_join(
        members.select("set_id", "group"), core_ids, ["group"], spread_by=["set_id"]
    )
    membership = sizes.join(assignments, "set_id", "left").withColumns(
        {"core": coalesce("core", "set_id"), "in_crowd": isnotnull("group")}
    )
    return materialize(membership), metrics["radius"]
