"""Tests for streaming jobs covering stops, restarts, late data and micro-batch replays."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from floorsift.sinks.increments import IncrementalTable, UpsertTable
from floorsift.sources.tables import RECORD_COLUMNS
from floorsift.streaming.job import read_bucket_stream, read_table_stream
from floorsift.streaming.landing import ContinuousCuration, HeaderMonitor
from floorsift.streaming.records import (
    CurrentHomesStream,
    DailyIntakeStream,
    DeduplicationStream,
)
from floorsift.workspace import unique_name
from tests.support.compare import collect_rows
from tests.support.tables import make_arrow_table, record

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)
STANDARD_HEADER = ",".join(RECORD_COLUMNS)
ONE_FLAT_CSV = f"{STANDARD_HEADER}\n2,12,,,,flat,,,90,1,,\n1,12,,,,flat,,,85,yes,,\n"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input rows and runs a job until all input is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, rows, table="property_rows"):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                input_dir / f"{len(os.listdir(input_dir))}.parquet",
            )
        job.start(read_table_stream(spark, str(input_dir), table)).awaitTermination()
        return collect_rows(job.read())

    return run_job


@pytest.fixture
def fail_after_storing(monkeypatch):
    """Return a function that makes the next batch fail after its write, so Spark replays it."""

    def inject_failure():
        original_write = IncrementalTable.write

        def write_then_fail(*args):
            monkeypatch.setattr(IncrementalTable, "write", original_write)
            original_write(*args)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(IncrementalTable, "write", write_then_fail)

    return inject_failure


def test_files_are_curated_exactly_once_despite_batch_replay(
    spark, tmp_path, fail_after_storing
):
    bucket = tmp_path / "bucket"
    job = ContinuousCuration(spark, str(tmp_path / "output"))
    (bucket / "in put").mkdir(parents=True)
    (bucket / "in put" / "a.csv").write_text(ONE_FLAT_CSV)
    (bucket / "other.csv").write_text("uprn\n1\n")
    (bucket / "latin.csv").write_bytes(b"caf\xe9")
    fail_after_storing()
    with pytest.raises(StreamingQueryException):
        job.start(read_bucket_stream(spark, "main", str(bucket))).awaitTermination()
    (bucket / "b.csv").write_text(ONE_FLAT_CSV)
    job.start(read_bucket_stream(spark, "main", str(bucket))).awaitTermination()

    homes_df = job.read().select(
        "id", "total_floor_area", "total_floor_area_known", "batch_id"
    )
    assert sorted(map(tuple, homes_df.collect())) == [
        ("1", 85.0, None, 0),
        ("1", 85.0, None, 1),
    ]
    assert pq.read_table(tmp_path / "output" / "flats").num_rows == 2
    rejected = dict(job.rejected().select("object_key", "reason").collect())
    assert rejected == {"other.csv": "other_header", "latin.csv": "not_utf8"}


def test_stream_includes_old_and_hidden_files(spark, tmp_path):
    bucket = tmp_path / "bucket"
    job = ContinuousCuration(spark, str(tmp_path / "output"))
    (bucket / ".sync").mkdir(parents=True)
    ninety_days_ago = datetime.now(UTC).timestamp() - 90 * 86_400
    for names in (["a.csv", "_x.csv"], ["old.csv", ".sync/b.csv", "empty.csv"], []):
        for name in names:
            (bucket / name).write_text("" if name == "empty.csv" else ONE_FLAT_CSV)
        if "old.csv" in names:
            os.utime(bucket / "old.csv", (0, ninety_days_ago))
        job.start(read_bucket_stream(spark, "main", str(bucket))).awaitTermination()
    homes = job.read().select("object_id").collect()
    assert len(homes) == len(set(homes)) == 4
    assert dict(job.rejected().select("object_key", "reason").collect()) == {
        "empty.csv": "empty"
    }


def test_current_homes_are_queryable_through_sql_views(spark, tmp_path, deliver):
    database = unique_name("current")
    job = CurrentHomesStream(spark, str(tmp_path / "out put"), database)
    deliver(job, [record(1, "moves"), record(2, "shrinks"), record(3, "stays")])
    reclassified = record(4, "moves", property_type="house", delivered_at=LATE)
    deliver(job, [reclassified, record(5, "shrinks", "50", delivered_at=LATE)])
    reader_session = spark.newSession()
    for view, uprn in (("flats", "stays"), ("houses", "moves")):
        assert [
            row.uprn
            for row in reader_session.sql(f"SELECT * FROM {database}.{view}").collect()
        ] == [uprn]


def test_header_monitor_counts_headers_incrementally_with_utc_timestamps(
    spark, tmp_path
):
    bucket = tmp_path / "bucket"
    job = HeaderMonitor(spark, str(tmp_path / "output"))
    bucket.mkdir()
    for files in ({"a.csv": "a,b"}, {"b.csv": '"b",a\n1,2', "c.csv": "b,a\r\n"}):
        for name, text in files.items():
            (bucket / name).write_text(text)
            os.utime(bucket / name, (0, EARLY.replace(tzinfo=UTC).timestamp()))
        job.start(read_bucket_stream(spark, "main", str(bucket))).awaitTermination()
    assert sorted(tuple(row.values()) for row in collect_rows(job.read())) == [
        ("main", "a|b", 1, EARLY, EARLY, False),
        ("main", "b|a", 2, EARLY, EARLY, True),
    ]


def test_drops_late_arriving_duplicates(spark, tmp_path, deliver):
    job = DeduplicationStream(spark, str(tmp_path / "output"))
    deliver(
        job,
        [record(5, "12", delivered_at=LATE), record(6, None), record(7, "13", "50")],
    )
    emitted = deliver(job, [record(1, "12"), record(2, None), record(3, "13")])
    assert sorted(row["row_id"] for row in emitted) == [3, 5, 6]


def test_current_homes_applies_updates_and_deletes_and_ignores_stale_rows(
    spark, tmp_path, deliver
):
    job = CurrentHomesStream(spark, str(tmp_path / "output"))
    assert (
        len(
            deliver(job, [record(1, "moves"), record(2, "shrinks"), record(3, "stays")])
        )
        == 3
    )
    updates = [
        record(4, "moves", property_type="house", delivered_at=LATE),
        record(5, "shrinks", "50", delivered_at=LATE),
        record(6, "stays", "n/a", delivered_at=LATE),
    ]
    deliver(job, updates)
    current = deliver(job, [record(0, "shrinks"), record(7, "moves")])
    assert {row["uprn"]: (row["dataset"], row["row_id"]) for row in current} == {
        "moves": ("houses", 4),
        "stays": ("flats", 3),
    }


def test_replayed_batch_is_not_double_counted(
    spark, tmp_path, deliver, fail_after_storing
):
    job = DailyIntakeStream(spark, str(tmp_path / "output"))
    deliver(job, [record(1, delivered_at=LATE), record(2)])
    fail_after_storing()
    with pytest.raises(StreamingQueryException):
        deliver(job, [record(3, None, "n/a")])
    assert sorted(tuple(row.values()) for row in deliver(job, [])) == [
        (EARLY.date(), None, 2, 1, 1, 1),
        (LATE.date(), None, 1, 1, 0, 0),
    ]


def test_upsert_table_reads_are_consistent_across_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table, expected = (
        UpsertTable(spark, str(tmp_path), ("key",), schema, fold_every=2),
        {},
    )
    batches = [{"a": 1, None: 2}, {"a": None, "b": 3}, {None: 4}, {"a": 5, "b": None}]
    for batch_id in (0, 1, 1, 2, 3):
        values = ", ".join(
            f"({key!r}, {value})" for key, value in batches[batch_id].items()
        )
        changes_df = spark.sql(
            "SELECT string(key), int(value), value IS NULL AS is_deleted "
            f"FROM VALUES {values.replace('None', 'NULL')} AS changes (key, value)"
        )
        table.apply(changes_df, batch_id)
        expected = {
            k: v for k, v in (expected | batches[batch_id]).items() if v is not None
        }
        assert dict(table.read().collect()) == expected


def test_deduplication_keeps_one_state_row_per_key(spark, tmp_path):
    rows = [record(row_id, uprn=["0", None, "12"][row_id % 3]) for row_id in range(900)]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("property_rows", rows), tmp_path / "inbox" / "0.parquet"
    )
    job = DeduplicationStream(spark, str(tmp_path / "output"))
    query = job.start(
        read_table_stream(spark, str(tmp_path / "inbox"), "property_rows")
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [3]
    assert sorted(row["row_id"] for row in collect_rows(job.read())) == [0, 1, 2]
