"""Tests for record clustering and file grouping against a Python connected-components reference."""

from collections import Counter

from floorsift.identity.clusters import link_property_identities
from floorsift.identity.files import overlapping_file_groups
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def group_members_by_key(
    records: list[dict], key_fn, id_column: str
) -> list[list[int]]:
    """Return ``id_column`` values grouped by ``key_fn``, skipping records without a key."""
    groups = plain.group_by(filter(key_fn, records), key_fn)
    return [[record[id_column] for record in group] for group in groups.values()]


def real_uprn(record: dict) -> str | None:
    return record["uprn"] if plain.is_real(record["uprn"]) else None


def test_records_are_clustered_by_shared_uprn_or_location(spark, data_dir):
    records = read_rows(data_dir, "property_rows")
    linked_row_ids = group_members_by_key(
        records, real_uprn, "row_id"
    ) + group_members_by_key(records, plain.place, "row_id")
    clusters = plain.components(
        (record["row_id"] for record in records), linked_row_ids
    )
    cluster_sizes = Counter(clusters.values())
    assert_same_rows(
        link_property_identities(spark, data_dir),
        [
            {
                "row_id": row_id,
                "cluster_id": cluster_id,
                "cluster_rows": cluster_sizes[cluster_id],
            }
            for row_id, cluster_id in clusters.items()
        ],
    )


def test_files_are_grouped_by_shared_uprn(spark, data_dir):
    records = read_rows(data_dir, "property_rows")
    file_ids = {row["file_id"] for row in records + read_rows(data_dir, "source_files")}
    groups = plain.components(
        file_ids, group_members_by_key(records, real_uprn, "file_id")
    )
    file_counts = Counter(groups.values())
    row_counts = Counter(groups[r["file_id"]] for r in records)
    assert_same_rows(
        overlapping_file_groups(spark, data_dir),
        [
            {
                "file_id": file_id,
                "group_id": group_id,
                "group_files": file_counts[group_id],
                "group_rows": row_counts[group_id],
            }
            for file_id, group_id in groups.items()
        ],
    )
