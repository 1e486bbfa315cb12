"""Test the main job and the CLI against local folders of synthetic CSV files."""

import logging
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from floorsift import cli
from floorsift.jobs.bucket import (
    BucketValidationError,
    curate_and_register,
    curate_bucket,
    curate_validated_bucket,
)
from floorsift.sinks.outputs import DatasetOutputs, DatasetWriteError
from floorsift.sources import listing as listing_source
from floorsift.sources.bucket import CsvBucket
from floorsift.sources.listing import fetch_bodies, list_objects, read_objects
from floorsift.sources.objects import object_kind
from floorsift.sources.parts import CsvReadOptions
from floorsift.sources.tables import RECORD_COLUMNS
from floorsift.workspace import unique_name
from tests.support import plain
from tests.support.awkward import generate_edge_case_tables
from tests.support.buckets import (
    HEADER,
    SAMPLE_HOMES_CSV,
    make_bucket,
    collect_statuses,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_listing_includes_all_objects(spark, tmp_path):
    files = {"a.csv": "x", "_b.csv": "", ".c/d.xlsx": "xx", "e/f/g/[h] 1%+é.CSV": "xxx"}
    files |= {f"many/{i}.txt": "x" for i in range(1100)}
    listing_df = list_objects(spark, make_bucket(tmp_path / "a bucket", files))
    rows = listing_df.select("object_key", "size_bytes", object_kind()).collect()
    assert {key: size for key, size, _ in rows} == {
        key: len(text) for key, text in files.items()
    }
    assert {key: kind for key, _, kind in rows if kind != "other"} == {
        "a.csv": "csv",
        "_b.csv": "csv",
        ".c/d.xlsx": "xlsx",
    }


def test_missing_bucket_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_objects(spark, str(tmp_path / "absent"))
    assert list_objects(spark, str(tmp_path / "absent"), missing_ok=True).isEmpty()


def test_objects_are_fetched_byte_for_byte(spark, tmp_path):
    files = {"a.csv.gz": b"\x1f\x8b not really", "x/_empty": b""}
    objects_df = read_objects(spark, "main", make_bucket(tmp_path, files))
    assert {row["object_key"]: row["body"] for row in collect_rows(objects_df)} == files


@pytest.mark.parametrize(
    "reading", [CsvReadOptions(part_bytes=9001, block_bytes=997), CsvReadOptions()]
)
def test_bucket_load_matches_python_reference(spark, tmp_path, caplog, reading):
    objects = [
        obj
        for obj in generate_edge_case_tables()["bucket_objects"]
        if obj["bucket_name"] == "main"
        and obj["body"] is not None
        and not obj["object_key"].startswith("a.csv/")
    ]
    files = {obj["object_key"]: obj["body"] for obj in objects}
    bucket = CsvBucket(spark, make_bucket(tmp_path / "landing [1] é", files), reading)
    expected = [
        {"source_file": obj["object_key"]}
        | plain.select_columns(record, *RECORD_COLUMNS)
        for obj, parsed in plain.parse_readable_objects(objects)
        for record in parsed.records()
    ]
    load_result = bucket.load()
    assert_same_rows(load_result.rows(), expected)

    statuses = {
        key: plain.load(body)[0] for key, body in files.items() if key.endswith(".csv")
    }
    assert (
        collect_statuses(load_result.files.table)
        == collect_statuses(bucket.check().table)
        == statuses
    )
    caplog.clear()
    with caplog.at_level(logging.ERROR, "floorsift"):
        bucket.log_skipped(load_result.files.table)
    assert len(caplog.records) == sum(
        status != "loaded" for status in statuses.values()
    )


def test_loads_only_files_unchanged_since_validation(spark, tmp_path, caplog):
    file_names = ("kept.csv", "touched.csv", "grown.csv", "gone.csv", "_gone.csv")
    bucket = CsvBucket(
        spark, make_bucket(tmp_path, dict.fromkeys(file_names, SAMPLE_HOMES_CSV))
    )
    assert bucket.check().loaded == 5
    original_mtime = (tmp_path / "grown.csv").stat().st_mtime_ns
    make_bucket(
        tmp_path,
        dict.fromkeys(
            ("old.csv", "same_time.csv", "grown.csv"), SAMPLE_HOMES_CSV + "\n"
        ),
    )
    mtimes = {
        "old.csv": 0,
        "same_time.csv": original_mtime,
        "grown.csv": original_mtime,
    }
    for name, mtime in (mtimes | {"touched.csv": original_mtime + 10**6}).items():
        os.utime(tmp_path / name, ns=(mtime, mtime))
    for name in ("gone.csv", "_gone.csv"):
        (tmp_path / name).unlink()

    with caplog.at_level(logging.ERROR, "floorsift"):
        run = curate_validated_bucket(bucket, keep_source=True)
    assert [row["source_file"] for row in collect_rows(run.homes())] == ["kept.csv"] * 2
    assert run.file_count == 1 and len(caplog.records) == 6
    assert collect_statuses(run.files) == {
        "kept.csv": "loaded",
        **dict.fromkeys(("touched.csv", "grown.csv"), "changed"),
        **dict.fromkeys(("gone.csv", "_gone.csv"), "vanished"),
        **dict.fromkeys(("old.csv", "same_time.csv"), "unlisted"),
    }


def test_writes_no_output_when_all_files_change_after_validation(spark, tmp_path):
    bucket = CsvBucket(spark, make_bucket(tmp_path, {"a.csv": SAMPLE_HOMES_CSV}))
    assert bucket.check().loaded == 1
    make_bucket(tmp_path, {"a.csv": HEADER})
    with pytest.raises(BucketValidationError) as exc_info:
        curate_validated_bucket(bucket)
    assert collect_statuses(exc_info.value.files) == {"a.csv": "changed"}
    assert not (tmp_path / "output").exists()


def test_files_under_one_prefix_are_listed_and_fetched_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing_source, "FOLDERS_PER_TASK", 2)
    files = {
        f"incoming/2025/{day}/deep/{n}.csv": "x" for day in range(12) for n in range(3)
    }
    location = make_bucket(tmp_path, files)
    listing_df = list_objects(spark, location)
    assert listing_df.select(input_file_name()).distinct().count() > 2
    fetched_rows = (
        fetch_bodies(listing_df, location)
        .select("object_key", spark_partition_id())
        .collect()
    )
    assert sorted(key for key, _ in fetched_rows) == sorted(files)
    assert len({partition_id for _, partition_id in fetched_rows}) > 2


def test_deduplicates_across_splits_of_one_file(spark, tmp_path):
    lines = (f"{i % 50},flat,{999 - i},1,x\n" for i in range(900))
    location = make_bucket(tmp_path, {"big.csv": HEADER + "".join(lines)})
    run = curate_bucket(spark, location, reading=CsvReadOptions(part_bytes=4096))
    assert sorted(row["total_floor_area"] for row in collect_rows(run.homes())) == list(
        range(100, 150)
    )


def test_writes_snappy_parquet_with_all_columns_and_is_idempotent(spark, tmp_path):
    location = make_bucket(
        tmp_path,
        {"a.csv": SAMPLE_HOMES_CSV, "b/c.csv": SAMPLE_HOMES_CSV, "d.CSV": "other"},
    )
    for _ in range(2):
        run = curate_bucket(spark, location, "nightly")
    assert run.file_count == 2 and [write.planned_rows for write in run.writes] == [
        2,
        2,
    ]
    (parquet_file,) = (tmp_path / "output" / "flats").glob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"
    expected_row = dict(zip(HEADER.strip().split(","), ["012", "flat", 90.0, 1, "007"]))
    assert pq.read_table(parquet_file).to_pylist() == [expected_row, expected_row]


@pytest.mark.parametrize(
    ("state", "files"),
    [
        ("no_files", {}),
        ("no_files", {"a.csv": b"\xff", "b.csv": "", "c.xlsx": SAMPLE_HOMES_CSV}),
        (
            "schema_mismatch",
            {
                "a.csv": SAMPLE_HOMES_CSV,
                "b.csv": ",".join(HEADER[:-1].split(",")[::-1]),
            },
        ),
        ("missing_columns", {"a.csv": "desk,mailbox\n1,2\n"}),
    ],
)
def test_invalid_bucket_is_neither_written_nor_registered(
    spark, tmp_path, state, files
):
    database = unique_name("rejected")
    with pytest.raises(BucketValidationError) as exc_info:
        curate_and_register(spark, make_bucket(tmp_path, files), database)
    assert exc_info.value.state == state
    assert not (tmp_path / "output").exists() and not spark.catalog.databaseExists(
        database
    )


def test_write_failure_continues_with_next_dataset_but_skips_registration(
    spark, tmp_path
):
    location = make_bucket(
        tmp_path, {"a.csv": SAMPLE_HOMES_CSV, "output/flats": "a file in the way"}
    )
    database = unique_name("failed")
    outputs = DatasetOutputs(f"{location}/output", mode="append")
    with pytest.raises(DatasetWriteError) as exc_info:
        curate_and_register(spark, location, database, outputs=outputs)
    assert [bool(result.error) for result in exc_info.value.results] == [True, False]
    assert pq.read_table(tmp_path / "output" / "houses").num_rows == 1
    assert not spark.catalog.databaseExists(database)


def test_cli_runs_job_and_registers_partitioned_tables(spark, tmp_path):
    location = make_bucket(tmp_path, {"a.csv": SAMPLE_HOMES_CSV})
    database = unique_name("cli")
    options = [
        "--database",
        database,
        "--partition-by",
        "district",
        "--minimum-area",
        "40",
    ]
    assert cli.main(["run", location, *options]) == 0
    flats_df = spark.sql(f"SELECT uprn FROM {database}.flats WHERE district = '007'")
    assert sorted(uprn for (uprn,) in flats_df.collect()) == ["012", "14"]
    assert spark.table(f"{database}.houses").first()["district"] == "a/b"
    assert cli.main(["run", str(tmp_path / "absent")]) == 1


def test_cli_creates_snapshot_and_report(spark, tmp_path):
    location = make_bucket(
        tmp_path / "bucket", {"a.csv": SAMPLE_HOMES_CSV, "b.csv": SAMPLE_HOMES_CSV}
    )
    tables_dir = tmp_path / "tables"
    report_dir = tmp_path / "report"
    snapshot_args = [
        "bucket_objects",
        "main",
        location,
        str(tables_dir / "bucket_objects.parquet"),
    ]
    assert cli.main(["snapshot", *snapshot_args]) == 0
    report_args = [
        "landing.inspection.duplicate_uploads",
        str(tables_dir),
        "--save",
        str(report_dir),
    ]
    assert cli.main(["report", *report_args]) == 0
    assert pq.read_table(report_dir)["group_size"].to_pylist() == [2]
