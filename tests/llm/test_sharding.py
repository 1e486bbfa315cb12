import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from floorsift.llm.queries import shard_layout
from floorsift.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import documents, sort_rows, edge_case_rows, collect_id_text_pairs
from tests.support.compare import collect_rows


def keys(spark, count: int):
    return spark.range(count).select(col("id").alias("doc_id"))


def assert_no_gaps(rows: list[dict]) -> Counter:
    loads = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


@pytest.mark.parametrize(
    "ring", [Ring(8), Ring(5, virtual_nodes=2), Ring(5, 2, slack=0.1)]
)
def test_clockwise_probing_skips_only_full_shards(spark, ring):
    rows = collect_rows(
        assign_shards(keys(spark, 1003), ring).withColumn("place", xxhash64("doc_id"))
    )
    loads = assert_no_gaps(rows)
    capacities = ring.capacities(1003)
    points = ring.points()
    assert len(rows) == 1003 and all(
        loads[shard] <= capacities[shard] for shard in loads
    )
    for row in rows:
        start = bisect_left(points, (row["place"], 0))
        probe_order = [shard for _, shard in points[start:] + points[:start]]
        assert row["home_shard"] == probe_order[0]
        skipped_shards = probe_order[: probe_order.index(row["shard"])]
        assert all(loads[shard] == capacities[shard] for shard in skipped_shards)


def test_adding_shard_causes_near_minimal_key_reassignment(spark):
    before, after = (
        dict(
            assign_shards(keys(spark, 9000), Ring(num_shards))
            .select("doc_id", "shard")
            .collect()
        )
        for num_shards in (8, 9)
    )
    assert 1000 <= sum(before[key] != after[key] for key in before) < 1500


def test_skewed_key_does_not_exceed_shard_capacity(spark):
    skewed_df = keys(spark, 800).withColumn(
        "doc_id", when(col("doc_id") < 100, col("doc_id"))
    )
    assert set(
        assert_no_gaps(collect_rows(assign_shards(skewed_df, Ring(8)))).values()
    ) == {100}


def test_sharding_preserves_edge_case_rows_and_writes_in_slot_order(spark, tmp_path):
    input_df = documents(spark, edge_case_rows())
    assigned_df = assign_shards(input_df, Ring(3))
    assert collect_id_text_pairs(
        assigned_df.drop("shard", "slot", "home_shard")
    ) == sort_rows(edge_case_rows())
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(3):
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == [0, 1, 2, 3]


def test_layout_reports_size_and_checksum_of_each_document(spark, tables):
    rows = collect_rows(shard_layout(spark, tables(edge_case_rows())))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    assert sort_rows(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert set(assert_no_gaps(rows).values()) == {1, 2}
