import random
from itertools import combinations

import pytest
import xxhash

from floorsift.llm.queries import near_duplicates
from floorsift.llm.simhash import build_fingerprint_edges, remove_near_duplicates
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    lower,
    edge_case_rows,
    collect_id_text_pairs,
    generate_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_hamming_groups(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


@pytest.mark.parametrize(
    ("distance", "tile"), [(0, 2048), (3, 2048), (3, 4), (5, 2048)]
)
def test_fingerprint_connected_components_match_brute_force(spark, distance, tile):
    rng, fingerprints = random.Random(distance), set()
    for cluster_id in range(300):
        centre = rng.getrandbits(64)
        for _ in range(1 if cluster_id > 3 else 40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints |= {centre - 2**63, (centre ^ flip_mask) - 2**63}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, tile).collect()
    assert reference_components(fingerprints, edges) == reference_hamming_groups(
        fingerprints, distance
    )


def test_near_duplicate_report_matches_brute_force(spark, tables, sample_rows):
    rows = (
        sample_rows
        + edge_case_rows()
        + [(500, "ONE"), (501, "two  Words"), (502, "a b c a b c d")]
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_hamming_groups([value for _, value in fingerprints], 3)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if i is not None and other in groups[value]
            ),
            default=None,
        )

    assert sort_rows(near_duplicates(spark, tables(rows)).collect()) == sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 4000)
    duplicates = [
        (5, text),
        (3, mutate_text(text, 3000)),
        (7, text.replace("w", "W")),
        (None, text),
        (3, text),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = remove_near_duplicates(
        documents(session, edge_case_rows() + duplicates)
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one shuffle for each side of the join"
    actual = collect_id_text_pairs(deduplicated_df)
    (representative,) = [row for row in actual if row in duplicates]
    blank_rows = [(9002, ""), (9003, " \t\r\n\x0b\x0c"), (None, None)]
    assert representative[0] == 3 and actual == sort_rows(
        {*edge_case_rows(), representative} - {*blank_rows}
    )
