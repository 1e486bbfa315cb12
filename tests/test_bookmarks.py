"""Test incremental bucket curation with bookmarks, using synthetic files."""

import shutil
from dataclasses import replace

import pytest

from floorsift import cli
from floorsift.jobs.bookmarks import BookmarkedBucket, TableNameConflictError
from floorsift.jobs.bucket import BucketValidationError, curate_bucket
from floorsift.sinks.increments import IncrementalTable
from floorsift.sources.parts import CsvReadOptions
from floorsift.sources.retry import RetryPolicy
from floorsift.workspace import unique_name
from tests.support.buckets import (
    HEADER,
    SAMPLE_HOMES_CSV,
    make_bucket,
    collect_statuses,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import SimulatedCrash, snapshot_parquet_files


def flats(*uprns: int, area: int = 90) -> str:
    return HEADER + "".join(f"{uprn},flat,{area},1,x\n" for uprn in uprns)


def collect_uprns(homes_df) -> list[int]:
    return sorted(int(uprn) for (uprn,) in homes_df.select("uprn").collect())


@pytest.fixture
def bucket(tmp_path):
    make_bucket(tmp_path / "bucket", {})
    return tmp_path / "bucket"


@pytest.fixture
def job(spark, bucket, tmp_path) -> BookmarkedBucket:
    return BookmarkedBucket(
        spark, str(bucket), str(tmp_path / "out"), CsvReadOptions(retry=RetryPolicy(1))
    )


def test_reads_only_new_modified_and_previously_failed_files(spark, job, bucket, watch):
    files = {
        "a.csv": SAMPLE_HOMES_CSV,
        "resent.csv": flats(1, 2),
        "unlucky.csv": flats(3),
    }
    watch(make_bucket(bucket, files | {"bad.csv": b"\xff"}), unlucky=(0, 99))
    assert job.catch_up() == 1 and collect_uprns(job.homes()) == [1, 2, 12, 13]
    assert collect_statuses(job.files())["unlucky.csv"] == "io_error"

    folder = watch(
        make_bucket(bucket, {"resent.csv": flats(2, 4, 5), "_in/new.csv": flats(2)})
    )
    assert (job.catch_up(), job.catch_up()) == (2, None)
    assert [name for name, _ in sorted(folder.reads())] == [
        "new.csv",
        "resent.csv",
        "unlucky.csv",
    ]
    full_run = curate_bucket(spark, str(bucket), keep_source=True)
    assert_same_rows(job.homes(), collect_rows(full_run.homes()))
    assert collect_statuses(job.files()) == collect_statuses(full_run.files)
    assert collect_uprns(job.homes(as_of=1)) == [1, 2, 12, 13]


def test_retains_rows_when_source_file_is_deleted_or_corrupted(job, bucket):
    make_bucket(bucket, {"a.csv": flats(1), "b.csv": flats(2)})
    job.catch_up()
    (bucket / "a.csv").unlink()
    make_bucket(bucket, {"b.csv": b"\xff"})
    assert job.catch_up() == 2 and collect_uprns(job.homes()) == [1, 2]
    assert collect_statuses(job.files()) == {"a.csv": "loaded", "b.csv": "not_utf8"}
    make_bucket(bucket, {"b.csv": HEADER})
    assert job.catch_up() == 3 and collect_uprns(job.homes()) == [1]


def test_rejects_mismatched_header_until_fixed(job, bucket):
    make_bucket(bucket, {"a.csv": flats(1)})
    job.catch_up()
    make_bucket(bucket, {"b.csv": flats(2).replace("district", "region")})
    with pytest.raises(BucketValidationError, match="another header"):
        job.catch_up()
    make_bucket(bucket, {"b.csv": flats(2)})
    assert job.catch_up() == 2 and collect_uprns(job.homes()) == [1, 2]


def test_changed_curation_settings_reprocess_all_files(job, bucket):
    make_bucket(bucket, {"a.csv": flats(1), "b.csv": flats(2, area=70)})
    job.catch_up()
    assert (
        replace(
            job, minimum_area=80.0, reading=CsvReadOptions(part_bytes=50)
        ).catch_up()
        is None
    )
    assert replace(job, minimum_area=60).catch_up() == 2 and collect_uprns(
        job.homes()
    ) == [1, 2]


@pytest.mark.parametrize(
    ("then", "expected"), [(flats(4, 5, 6), [4, 5, 6]), (b"\xff", [1])]
)
def test_crash_before_bookmark_commit_exposes_no_new_rows(
    job, bucket, stop_at, then, expected
):
    make_bucket(bucket, {"a.csv": flats(1)})
    job.catch_up()
    make_bucket(bucket, {"a.csv": flats(2, 3)})
    stop_at(IncrementalTable, "write", 1)
    with pytest.raises(SimulatedCrash):
        job.catch_up()
    assert collect_uprns(job.homes()) == [1]
    make_bucket(bucket, {"a.csv": then})
    assert job.catch_up() == 2 and collect_uprns(job.homes()) == expected


def test_views_update_and_roll_back_without_moving_files(spark, job, bucket, tmp_path):
    database = unique_name("stock")
    make_bucket(bucket, {"a.csv": flats(1, 2, 3), "b.csv": flats(4)})
    job.catch_up()
    view = job.register(database)["flats"]
    initial_snapshot = snapshot_parquet_files(tmp_path)
    make_bucket(bucket, {"a.csv": flats(5), "b.csv": b"\xff"})
    job.catch_up()
    assert collect_uprns(spark.table(view)) == [1, 2, 3, 4]
    assert collect_uprns(spark.table(job.register(database)["flats"])) == [4, 5]

    assert job.consolidate(min_records=0, min_share=0.25) is None
    assert (job.consolidate(), job.consolidate(), job.catch_up()) == (3, None, None)
    assert collect_statuses(job.files()) == {"a.csv": "loaded", "b.csv": "not_utf8"}
    assert collect_uprns(spark.table(job.register(database, as_of=1)["flats"])) == [
        1,
        2,
        3,
        4,
    ]
    assert initial_snapshot.items() <= snapshot_parquet_files(tmp_path).items()

    assert job.expired_folders(keep=2) == [] and len(job.expired_folders()) == 4
    for folder in job.expired_folders():
        shutil.rmtree(folder)
    with pytest.raises(FileNotFoundError):
        job.register(database, as_of=1)
    assert (
        collect_uprns(spark.table(job.register(database)["flats"]))
        == collect_uprns(job.homes())
        == [4, 5]
    )


def test_preserves_full_run_tables_when_path_contains_brackets(spark, tmp_path):
    database = unique_name("stock")
    location = make_bucket(tmp_path / "in [1]", {"a.csv": flats(1)})
    assert cli.main(["run", location, "--database", database]) == 0
    job = BookmarkedBucket(spark, location, f"{location}/output")
    job.catch_up()
    with pytest.raises(TableNameConflictError):
        job.register(database)
    assert (
        collect_uprns(spark.table(f"{database}.flats"))
        == collect_uprns(job.homes())
        == [1]
    )


def test_empty_bucket_creates_no_run_or_table(job):
    assert (job.catch_up(), job.consolidate(), job.register("unused")) == (
        None,
        None,
        {},
    )
    assert job.homes().collect() == job.files().collect() == job.expired_folders() == []


def test_cli_preserves_columns_with_conflicting_names(spark, bucket):
    database = unique_name("stock")
    header = f"run_no,Dataset,a.b,object_key,{HEADER}"
    for name in ("a", "b"):
        location = make_bucket(
            bucket, {f"{name}.csv": f"{header}{name},c,d,e,1,house,90,1,x\n"}
        )
        assert (
            cli.main(["catch-up", location, "--database", database, "--consolidate"])
            == 0
        )
    assert sorted(row[:5] for row in spark.table(f"{database}.houses").collect()) == [
        (f"{name}.csv", name, "c", "d", "e") for name in ("a", "b")
    ]
