"""Compare distributed operators with brute-force results, using low limits to cover every branch."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, col, lit, repeat, spark_partition_id

from floorsift.operators import components, joins
from floorsift.operators.components import connected_components
from floorsift.operators.crowds import find_dense_clusters
from floorsift.operators.joins import join_nulls_equal, lookup_join, skew_join
from floorsift.operators.near_texts import fuzzy_match_texts
from floorsift.operators.ranks import value_counts, values_at_ranks
from floorsift.operators.similar_sets import find_similar_sets
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_equal", [False, True])
def test_skew_join_matches_regular_join(spark, how, nulls_equal):
    keys = ["hot"] * 200 + [None] * 100 + ["unmatched"] * 50 + ["cold", "alone"]
    skewed_df = make_df(spark, zip(keys, itertools.count()), "key", "id")
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("x", 5)],
        "key",
        "value",
    )
    reference_join = join_nulls_equal if nulls_equal else type(skewed_df).join
    result_df = skew_join(
        skewed_df,
        lookup_df,
        ["key"],
        spread_by=["id"],
        how=how,
        nulls_equal=nulls_equal,
        hot_rows=10,
    )
    assert_same_rows(
        result_df, collect_rows(reference_join(skewed_df, lookup_df, ["key"], how))
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(200_000).withColumn("key", lit(7))
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and 0 < max(partition_sizes) < 100_000


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    wide_lookup_df = session.range(5).withColumn("text", repeat(lit("x"), 10_000))
    joined_df = lookup_join(session.range(9), wide_lookup_df, ["id"], spread_by=["id"])
    joined_df.explain()
    assert f"{strategy}Join" in capsys.readouterr().out and joined_df.count() == 5


def test_ranks_are_exact_across_full_float_range(spark):
    rng = random.Random(3)
    extremes = [0.0, 1e-45, -1e-45, 3e38, -3e38, 1.0, 1.0000001, 1.0000002]
    groups = {
        "spread": [sign * 10 ** rng.uniform(-40, 38) for sign in [-1, 1] * 250]
        + extremes,
        "close": [100 + rng.random() / 100 for _ in range(501)],
        None: [5.0] * 7 + [6.0],
        "single": [-2.5],
    }
    groups = {
        name: sorted(map(float, np.float32(values))) for name, values in groups.items()
    }
    df = make_df(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "name",
        "v",
    )
    group_size = col("group_rows")
    result_df = values_at_ranks(
        value_counts(df.withColumn("v", col("v").cast("float")), ["name"], "v"),
        ["name"],
        {"least": lit(1), "middle": ceil(group_size / 2), "greatest": group_size},
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        name: (len(v), v[0], v[(len(v) - 1) // 2], v[-1]) for name, v in groups.items()
    }


@pytest.mark.parametrize("edges_per_task", [120, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(-100, 100), 200)
    edges = list(itertools.pairwise(shuffled_nodes)) + list(
        itertools.pairwise(range(200, 300))
    )
    edges += [(999, leaf) for leaf in range(400, 550)]
    edges += [
        (rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(100)
    ]
    edges = [(a, b) for a, b in edges if a != b]
    labels_df = connected_components(
        make_df(spark, [*edges, (5000, 5000), (5001, None)], "node", "neighbour"),
        edges_per_task,
    )
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        labels_df, [{"node": n, "component": c} for n, c in expected.items()]
    )


def test_slowly_contracting_graph_respects_edges_per_task(spark, monkeypatch):
    mean_task_sizes = []
    original_merge = components._merge_within_tasks

    def merge_spy(edges_df, num_tasks):
        mean_task_sizes.append(edges_df.count() / num_tasks)
        return original_merge(edges_df, num_tasks)

    monkeypatch.setattr(components, "_merge_within_tasks", merge_spy)
    edges = list(itertools.pairwise(range(12)))
    labels_df = connected_components(
        make_df(spark, edges, "node", "neighbour"), edges_per_task=1
    )
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        labels_df, [{"node": n, "component": c} for n, c in expected.items()]
    )
    assert max(mean_task_sizes) <= 1


@pytest.mark.parametrize("few", [12, 1000])
def test_fuzzy_match_texts_finds_exactly_the_pairs_within_two_edits(spark, few):
    rng = random.Random(11)

    def apply_random_edit(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", "a", "é", "😀"])
            + text[index + rng.randrange(2) :]
        )

    def generate_variants(block, base, count):
        variants = set()
        for _ in range(count):
            text = base
            for _ in range(rng.randrange(4)):
                text = apply_random_edit(text)
            variants.add((block, text))
        return variants

    bases = [
        ("x", "a"),
        ("x", "aébaé"),
        ("x", "flat 1 oak road"),
        ("y", "a long aaaa lane " * 3),
    ]
    queries, known_texts = (
        sorted(
            set().union(*(generate_variants(block, base, 15) for block, base in bases))
        )
        for _ in range(2)
    )
    # Texts that differ only in one short substring share a signature and must be split again.
    known_texts += [
        ("z", f"{'x' * 12}{a}{b}{c}{'y' * 17}")
        for a in "abc"
        for b in "abc"
        for c in "abcd"
    ]
    queries += sorted(generate_variants("z", f"{'x' * 12}abe{'y' * 17}", 20))
    expected = [
        {"block": block, "text": text, "known_text": known_text, "edits": edits}
        for (block, text), (known_block, known_text) in itertools.product(
            queries, known_texts
        )
        if block == known_block
        and (edits := plain.edit_distance(text, known_text)) <= 2
    ]
    input_dfs = (
        make_df(spark, rows, "block", "text") for rows in (queries, known_texts)
    )
    assert_same_rows(fuzzy_match_texts(*input_dfs, few=few), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_find_similar_sets_is_exact_with_duplicates_and_a_frequent_item(
    spark, threshold
):
    rng = random.Random(13)
    sets = [{0, *rng.sample(range(1, 14), rng.randint(0, 9))} for _ in range(60)]
    sets += [{0, 100 + i} for i in range(300)] + [set(range(50, 60))] * 4
    sets += [set(range(50, 56)), set(range(50, 55))]
    sets += [
        set(rng.sample(range(1000, 1200), rng.randint(90, 200))) for _ in range(30)
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        {"set_a": a, "set_b": b, "similarity": similarity}
        for (a, items_a), (b, items_b) in itertools.combinations(enumerate(sets), 2)
        if (similarity := len(items_a & items_b) / len(items_a | items_b)) >= threshold
    ]
    assert_same_rows(
        find_similar_sets(make_df(spark, members * 2, "set_id", "item"), threshold),
        expected,
    )


def generate_near_duplicates(
    rng: random.Random, items: range, num_copies: int, max_changes: int
) -> list[set[int]]:
    return [
        set(items) ^ set(rng.sample(range(200), rng.randint(0, max_changes)))
        for _ in range(num_copies)
    ]


def test_find_similar_sets_is_exact_within_across_and_outside_dense_clusters(spark):
    rng = random.Random(17)
    # The first two cluster cores just miss the similarity threshold, but some member pairs meet it.
    sets = generate_near_duplicates(rng, range(100), 40, 9) + generate_near_duplicates(
        rng, range(26, 126), 40, 14
    )
    sets += generate_near_duplicates(
        rng, range(500, 560), 30, 3
    ) + generate_near_duplicates(rng, range(60), 4, 5)
    sets += [set(range(900, 910)), set(range(901, 911)), {0}]
    rng.shuffle(sets)
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        {"set_a": a, "set_b": b, "similarity": similarity}
        for (a, items_a), (b, items_b) in itertools.combinations(enumerate(sets), 2)
        if (similarity := len(items_a & items_b) / len(items_a | items_b)) >= 0.6
    ]
    result_df = find_similar_sets(
        make_df(spark, members, "set_id", "item"), 0.6, crowd_sets=8
    )
    assert_same_rows(result_df, expected)


def test_dense_cluster_stores_shared_items_once_and_excludes_outlier(spark):
    sets = [set(range(50)) ^ {i, 100 + i} for i in range(20)] + [set(range(30))]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    summaries = [(set_id, len(items), [7] * 8) for set_id, items in enumerate(sets)]
    candidates_df = make_df(spark, summaries, "set_id", "size", "sketch")
    clusters = find_dense_clusters(
        make_df(spark, members, "set_id", "item"), candidates_df, 8
    )
    expected_cores = [(0, item) for item in range(50)] + [
        (20, item) for item in range(30)
    ]
    assert sorted(clusters.cores.collect()) == expected_cores
    assert clusters.changes.count() == 40 and clusters.radius == 2 / 51
