"""Test which deliveries count as published and that the rest are backfilled exactly once."""

import pyarrow.parquet as pq
import pytest

from floorsift.jobs.backfill import Backfill, backfill_lost_outputs
from floorsift.storage import Storage
from tests.support.stops import SimulatedCrash, snapshot_parquet_files
from tests.support.tables import make_input_df, record, write_tables

# Each file has two flats (one duplicated) and a house.
RECORDS = [
    record(10 * file_id + index, uprn, file_id=file_id, property_type=property_type)
    for file_id in range(1, 7)
    for index, (uprn, property_type) in enumerate(
        zip("1123", ["flat", "flat", "flat", "house"])
    )
]
LOADS = {1: [1, 2], 2: [2, 99], 3: [2], 4: [3], 5: [4], 6: [5]}
FOOTER_ROW_COUNTS = {
    1: {"flats": [3, 1], "houses": [1]},
    2: {"flats": [2], "houses": [1]},
    3: {"houses": [1]},
    4: {"flats": [2, None], "houses": [1, 1]},
    5: {"flats": [1], "houses": [2]},
    7: {"flats": [2]},
}


def test_backfills_deliveries_not_verified_as_published(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        property_rows=RECORDS,
        run_loads=[
            {"run_id": run_id, "file_id": n}
            for run_id, file_ids in LOADS.items()
            for n in file_ids
        ],
        run_outputs=[
            {
                "run_id": run_id,
                "dataset": dataset,
                "object_key": f"{dataset}/{part}",
                "row_count": row_count,
            }
            for run_id, counts_by_dataset in FOOTER_ROW_COUNTS.items()
            for dataset, counts in counts_by_dataset.items()
            for part, row_count in enumerate(counts)
        ],
    )
    report_df = backfill_lost_outputs(spark, data_dir, str(tmp_path / "backfill"))
    assert sorted(map(tuple, report_df.collect())) == [
        (1, "flats", "published", 1, 0),
        (1, "houses", "unproven", None, 1),
        (2, "flats", "published", 1, 0),
        (2, "houses", "published", 2, 0),
        *(
            (
                file_id,
                dataset,
                "never_loaded" if file_id == 6 else "unproven",
                None,
                row_count,
            )
            for file_id in (3, 4, 5, 6)
            for dataset, row_count in (("flats", 2), ("houses", 1))
        ),
    ]
    flats = pq.read_table(tmp_path / "backfill" / "flats")
    assert sorted(flats["row_id"].to_pylist()) == [30, 32, 40, 42, 50, 52, 60, 62]
    assert (
        str(flats["total_floor_area"].type) == "float" and "notes" in flats.column_names
    )


@pytest.mark.parametrize("unfinished", [1, 2])
def test_backfill_resumes_after_crash_and_adds_only_new_rows(
    spark, tmp_path, stop_at, unfinished
):
    def make_targets_df(*file_ids: int):
        return spark.sql(
            "SELECT * FROM explode(:ids) AS a(file_id), VALUES 'flats', 'houses' AS b(dataset)",
            {"ids": list(file_ids)},
        )

    records_df = make_input_df(spark, "property_rows", RECORDS)
    backfill = Backfill(spark, str(tmp_path))
    stop_at(Storage, "touch", unfinished)
    with pytest.raises(SimulatedCrash):
        backfill.fill(records_df, make_targets_df(1))
    assert backfill.fill(records_df, make_targets_df(1, 2)) == 5 - unfinished
    snapshot = snapshot_parquet_files(tmp_path)
    assert (
        backfill.fill(records_df, make_targets_df(2, 1, 1)) == 0
        and snapshot_parquet_files(tmp_path) == snapshot
    )
    homes = backfill.homes(records_df).collect()
    assert sorted(home.row_id for home in homes) == [10, 12, 13, 20, 22, 23]
    assert sorted(pq.read_table(tmp_path / "houses")["row_id"].to_pylist()) == [13, 23]
