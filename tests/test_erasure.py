"""Tests that erasure changes only affected files, removes all copies of a row, and is resumable."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorsift.catalog.releases import ReleaseStore
from floorsift.jobs.bucket import curate_and_release, curate_bucket
from floorsift.jobs.erasure import Erasure
from floorsift.workspace import unique_name
from tests.support.buckets import HEADER, make_bucket

FILES = {
    "day=1/mixed.parquet": ["12", "012", "12 ", None, "000", "34", "34", "12"],
    "day=1/untouched.parquet": ["56", None],
    "day=a b%2F+/all erased.parquet": ["12", "78"],
    "day=a b%2F+/also mixed.parquet": ["78", "90"],
}
REMAINING_UPRNS = sorted(
    ["012", "12 ", None, "000", "34", "34", "56", None, "90"], key=repr
)


@pytest.fixture
def store(tmp_path):
    for key, uprns in FILES.items():
        (tmp_path / key).parent.mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"uprn": uprns, "note": list(map(repr, uprns))}), tmp_path / key
        )
    return tmp_path


def prepare(
    spark, root_dir, uprns=("12", "12", "78", "000", None, " 34", "99")
) -> list[str]:
    requests_df = spark.createDataFrame([(uprn,) for uprn in uprns], "uprn string")
    return sorted(
        key for (key,) in Erasure(spark, str(root_dir)).prepare(requests_df).collect()
    )


def run_erasure(spark, root_dir, object_keys) -> None:
    for key in object_keys:
        (root_dir / key).unlink()
    Erasure(spark, str(root_dir)).finish()


def snapshot_files(root_dir) -> dict:
    return {path: path.read_bytes() for path in root_dir.rglob("*") if path.is_file()}


def read_all_uprns(root_dir) -> list:
    rows = [
        row
        for path in snapshot_files(root_dir)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert all(row["note"] == repr(row["uprn"]) for row in rows)
    return sorted((row["uprn"] for row in rows), key=repr)


def test_erasure_changes_only_affected_files_and_is_idempotent(spark, store):
    files_before = snapshot_files(store)
    object_keys = prepare(spark, store)
    assert object_keys == sorted(key for key in FILES if "untouched" not in key)
    assert files_before.items() <= snapshot_files(store).items()
    run_erasure(spark, store, object_keys)
    files_after = snapshot_files(store)
    assert [path.name for path, _ in files_before.items() & files_after.items()] == [
        "untouched.parquet"
    ]
    assert read_all_uprns(store) == REMAINING_UPRNS
    assert spark.read.parquet(str(store)).count() == len(REMAINING_UPRNS)
    assert prepare(spark, store) == [] and snapshot_files(store) == files_after


def test_interrupted_erasure_resumes_with_additional_requests(spark, store):
    first_key, *_ = prepare(spark, store)
    (store / first_key).unlink()
    run_erasure(spark, store, prepare(spark, store, ["12", "78", "90"]))
    assert read_all_uprns(store) == [uprn for uprn in REMAINING_UPRNS if uprn != "90"]
    assert spark.read.parquet(str(store)).count() == len(REMAINING_UPRNS) - 1


def test_erasure_covers_replaced_outputs_releases_and_temporary_files(spark, tmp_path):
    location = make_bucket(
        tmp_path, {"a.csv": f"{HEADER}4711471,flat,90,1,x\n56,flat,90,1,x\n"}
    )
    for _ in range(2):
        curate_bucket(spark, location)
    curate_and_release(
        ReleaseStore(spark, f"{location}/output", unique_name("erased")), location
    )
    # Simulate a truncated Parquet file left by a killed task.
    output_dir = tmp_path / "output"
    make_bucket(output_dir, {"flats/_temporary/0/part-0.parquet": b"PAR1 4711471"})

    object_keys = prepare(spark, output_dir, ["4711471"])
    assert [key.split("/")[0] for key in object_keys] == [
        "_releases",
        "_replaced",
        "flats",
        "flats",
    ]
    run_erasure(spark, output_dir, object_keys)
    assert not any(
        b"4711471" in content for content in snapshot_files(output_dir).values()
    )
    tables = [pq.ParquetFile(path).read() for path in output_dir.rglob("*.parquet")]
    assert [uprn for table in tables for uprn in table["uprn"].to_pylist()] == [
        "56"
    ] * 3
