"""Tests for jobs that modify stored data: idempotency, crash recovery and preserving other files."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorsift.jobs import migration
from floorsift.jobs.compaction import compact_folder
from floorsift.jobs.incremental import IncrementalLoad
from floorsift.jobs.maintenance import AREA_PARTITION_COLUMNS, refresh_latest_month
from floorsift.jobs.publish import publish, publish_tables
from floorsift.jobs.quarantine import publish_with_quarantine
from floorsift.jobs.upsert import upsert_homes
from floorsift.plans.curation import DEFAULT_RULES
from floorsift.sinks.increments import IncrementalTable
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import read_parquet, store
from floorsift.sinks.sizing import FileSizing
from floorsift.sources.tables import read_table
from floorsift.storage import Storage
from floorsift.workspace import (
    materialize,
    materialize_step,
    scratch_scope,
    unique_name,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import SimulatedCrash
from tests.support.tables import make_input_df, read_rows, record


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file visible to readers."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
        if not any(part.startswith("_") for part in path.relative_to(folder).parts)
    }


def collect_row_ids(df) -> list[int]:
    return sorted(row["row_id"] for row in collect_rows(df))


def source_file(file_id: int, file_name: str, month: int) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "delivered_at": datetime(2024, month, 1),
    }


@pytest.fixture
def records(spark):
    """Return a flat and a house for each of files 1 to 3. Each row ID starts with its file ID."""
    rows = [
        record(
            file_id * 10 + index,
            str(index),
            file_id=file_id,
            property_type=property_type,
        )
        for file_id in (1, 2, 3)
        for index, property_type in enumerate(["flat", "house"])
    ]
    return make_input_df(spark, "property_rows", rows)


def test_append_preserves_existing_files(records, tmp_path):
    outputs = DatasetOutputs(str(tmp_path), mode="append")
    publish(records.filter("file_id = 1"), outputs)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert collect_row_ids(publish(records.filter("file_id < 3"), outputs)) == [
        10,
        10,
        11,
        11,
        20,
        21,
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


def test_overwrite_archives_previous_rows(records, tmp_path):
    publish(records.filter("file_id = 1"), DatasetOutputs(str(tmp_path)))
    assert collect_row_ids(
        publish(records.filter("file_id = 2"), DatasetOutputs(str(tmp_path)))
    ) == [20, 21]
    (archive_dir,) = tmp_path.glob("_replaced/flats/*/old")
    assert pq.read_table(archive_dir)["row_id"].to_pylist() == [10]


def test_append_completes_interrupted_overwrite_first(records, tmp_path, stop_at):
    publish(records.filter("file_id = 1"), DatasetOutputs(str(tmp_path)))
    stop_at(Storage, "move", 2)
    with pytest.raises(SimulatedCrash):
        publish(records.filter("file_id = 2"), DatasetOutputs(str(tmp_path)))
    homes_df = publish(
        records.filter("file_id = 3"), DatasetOutputs(str(tmp_path), mode="append")
    )
    assert collect_row_ids(homes_df.filter("dataset = 'flats'")) == [20, 30]


def test_file_sizing_limits_output_file_count(spark, sample_dir, tmp_path):
    sizing = FileSizing(row_bytes=1, file_bytes=100)
    publish(
        read_table(spark, sample_dir, "property_rows"),
        DatasetOutputs(str(tmp_path), sizing=sizing),
    )
    for name in DEFAULT_RULES.datasets:
        max_files = pq.read_table(tmp_path / name).num_rows // 100
        assert 1 < len(get_data_file_mtimes(tmp_path / name)) <= max_files


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(DatasetOutputs, "write_dataset", 2), (Storage, "move", 2)],
)
def test_publish_retry_matches_uninterrupted_run(
    spark, records, tmp_path, stop_at, owner, method, call
):
    outputs = DatasetOutputs(str(tmp_path))
    database = unique_name("retry")
    publish(records.filter("file_id = 1"), outputs)
    stop_at(owner, method, call)
    with pytest.raises(SimulatedCrash):
        publish_tables(records, outputs, database)
    assert not spark.catalog.databaseExists(database)
    assert collect_row_ids(
        publish_tables(records, outputs, database)
    ) == collect_row_ids(records)


def test_every_record_is_written_to_exactly_one_output(spark, awkward_dir, tmp_path):
    publish_with_quarantine(
        read_table(spark, awkward_dir, "property_rows"), DatasetOutputs(str(tmp_path))
    )
    output_tables = {
        name: pq.read_table(tmp_path / name)
        for name in ("flats", "houses", "quarantine")
    }
    raw_rows_by_id = {
        row["row_id"]: row for row in read_rows(awkward_dir, "property_rows")
    }
    output_row_ids = [
        row_id
        for table in output_tables.values()
        for row_id in table["row_id"].to_pylist()
    ]
    assert sorted(output_row_ids) == sorted(raw_rows_by_id)
    for row in (
        output_tables["quarantine"].drop_columns(["reason", "kept_row_id"]).to_pylist()
    ):
        assert row == raw_rows_by_id[row["row_id"]]


def test_crash_before_bookmark_commit_causes_no_duplicates(
    spark, records, tmp_path, stop_at
):
    files_df = make_input_df(
        spark, "source_files", [source_file(n, f"{n}.csv", n) for n in (1, 2, 4)]
    )
    loader = IncrementalLoad(spark, str(tmp_path))
    assert loader.load_new(files_df.filter("file_id = 1"), records) == 1
    stop_at(IncrementalTable, "write", 1)
    with pytest.raises(SimulatedCrash):
        loader.load_new(files_df, records)
    assert collect_row_ids(loader.homes()) == [10, 11]

    assert loader.load_new(files_df, records) == 2
    assert dict(loader.loaded_files().collect()) == {1: 1, 2: 2, 4: 2}
    assert sorted(pq.read_table(tmp_path / "flats")["row_id"].to_pylist()) == [10, 20]
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        loader.load_new(files_df, records) is None
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )


def test_redelivered_file_supersedes_previous_rows(spark, records, tmp_path, stop_at):
    versions = [
        source_file(1, "a.csv", 1),
        source_file(2, "b.csv", 1),
        source_file(3, "a.csv", 2),
    ]
    files_df = make_input_df(spark, "source_files", versions)
    loader = IncrementalLoad(spark, str(tmp_path))
    loader.load_current(files_df.filter("file_id < 3"), records)
    stop_at(Storage, "move", 2)
    # Omit the unchanged file's records to verify that it is not reprocessed.
    redelivered_df = records.filter("file_id = 3")
    with pytest.raises(SimulatedCrash):
        loader.load_current(files_df, redelivered_df)

    assert loader.load_current(files_df, redelivered_df) == 2
    assert collect_row_ids(loader.homes()) == [20, 21, 30, 31]
    assert sorted(pq.read_table(tmp_path / "houses")["row_id"].to_pylist()) == [21, 31]
    assert loader.load_current(files_df, records) is None
    assert loader.load_current(files_df.filter("file_id = 3"), records) is None


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_crash_during_compaction_causes_no_data_loss(spark, tmp_path, stop_at, move):
    table_dir = tmp_path / "flats"
    spark.sql("SELECT id % 2 AS a FROM range(0, 6, 1, 3)").write.parquet(str(table_dir))
    spark.sql("SELECT 5L AS a, 'new' AS b").write.mode("append").parquet(str(table_dir))
    stop_at(Storage, "move", move)
    with pytest.raises(SimulatedCrash):
        compact_folder(spark, str(table_dir))
    compact_folder(spark, str(table_dir))
    expected = [{"a": 0, "b": None}, {"a": 1, "b": None}] * 3 + [{"a": 5, "b": "new"}]
    assert_same_rows(pq.read_table(table_dir).to_pylist(), expected)
    assert len(get_data_file_mtimes(table_dir)) == 1 and not compact_folder(
        spark, str(table_dir)
    )


def test_refresh_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "homes")
    published_df = store(
        read_table(spark, awkward_dir, "published_homes"), path, AREA_PARTITION_COLUMNS
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "=Ely" in str(path)
    }
    homes_df = DEFAULT_RULES.homes(read_table(spark, awkward_dir, "property_rows"))
    results = []
    for _ in range(2):
        refresh_latest_month(homes_df, path, published_df.columns)
        results.append(collect_rows(read_parquet(spark, path, published_df.schema)))
    assert_same_rows(*results)
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )


def test_upsert_is_idempotent_and_recovers_from_crash(
    spark, awkward_dir, tmp_path, stop_at
):
    published_df = read_table(spark, awkward_dir, "published_homes")
    homes_df = DEFAULT_RULES.homes(read_table(spark, awkward_dir, "property_rows"))
    single_batch_rows = collect_rows(
        upsert_homes(published_df, homes_df, str(tmp_path / "at_once"))
    )
    assert_same_rows(
        upsert_homes(published_df, homes_df, str(tmp_path / "at_once")),
        single_batch_rows,
    )

    path = str(tmp_path / "in_steps")
    upsert_homes(published_df, homes_df.filter("row_id > 2500"), path)
    stop_at(Storage, "move", 2)
    with pytest.raises(SimulatedCrash):
        upsert_homes(
            published_df, homes_df.filter("row_id between 1000 and 2500"), path
        )
    incremental_df = upsert_homes(
        published_df.limit(0), homes_df.filter("row_id <= 2500"), path
    )
    assert_same_rows(
        incremental_df.drop("action"),
        [dict(list(row.items())[:-1]) for row in single_batch_rows],
    )


@pytest.mark.parametrize("label", ["x" * 300, "é/" * 60, "😀" * 300])
def test_partition_value_exceeding_folder_name_limit_round_trips(
    spark, tmp_path, label
):
    districts = [label + "a", label + "b", "short", None]
    rows = [
        record(n, str(n), administrative_area=name) for n, name in enumerate(districts)
    ]
    records_df = make_input_df(spark, "property_rows", rows)
    partition_column = "administrative_area"
    outputs = DatasetOutputs(str(tmp_path / "output"), partition_by=(partition_column,))
    for stored_df in (
        store(records_df, str(tmp_path / "records"), [partition_column]),
        publish_tables(records_df, outputs, unique_name("long")),
    ):
        assert [
            row[partition_column] for row in stored_df.orderBy("row_id").collect()
        ] == districts
    assert len(list((tmp_path / "records").glob(f"{partition_column}=*"))) == 4
    assert store(
        records_df.limit(0), str(tmp_path / "none"), [partition_column]
    ).isEmpty()
    long_value_df = store(
        records_df.filter("row_id = 0"), str(tmp_path / "long"), [partition_column]
    )
    assert long_value_df.first()[partition_column] == districts[0]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file, *_ = materialize(outer_df).inputFiles()
        assert Storage(spark).exists(scratch_file)
    assert not Storage(spark).exists(scratch_file) and outer_df.count() == 3


def test_materialize_step_keeps_result_and_cleans_up_intermediates(spark):
    intermediate_dfs = []
    result_df = materialize_step(
        spark,
        lambda: intermediate_dfs.append(materialize(spark.range(3)))
        or intermediate_dfs[0],
    )
    assert result_df.count() == 3 and not Storage(spark).exists(
        intermediate_dfs[0].inputFiles()[0]
    )


def test_migration_resumes_after_crash_and_is_idempotent(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "flats"
    database = unique_name("migrated")
    table_dir.mkdir()
    column_names = [
        "uprn",
        "administrative_area",
        "total_floor_area",
        "total_floor_area_known",
    ]
    typed_arrays = [pa.array([90.5], pa.float32()), pa.array([1], pa.int32())]
    pq.write_table(
        pa.table(
            [["1", "2"], ["a/b", ""], ["NaN", "81.25"], ["0", None]], column_names
        ),
        table_dir / "1.parquet",
    )
    pq.write_table(
        pa.table([["3"], ["a/b"], *typed_arrays], column_names), table_dir / "2.parquet"
    )
    spark.sql(f"CREATE DATABASE {database}")
    schema_ddl = ", ".join(f"{name} string" for name in column_names)
    spark.sql(
        f"CREATE TABLE {database}.flats ({schema_ddl}) USING parquet LOCATION '{table_dir}'"
    )

    def simulate_crash(*_, **__):
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(migration, "register_table", simulate_crash)
        migration.migrate_table(spark, database, "flats", str(table_dir))
    paths_before = sorted(table_dir.rglob("*"))
    for _ in range(2):
        migration.migrate_table(spark, database, "flats", str(table_dir))
        expected = [
            ("1", "a/b", float("nan"), 0),
            ("2", None, 81.25, None),
            ("3", "a/b", 90.5, 1),
        ]
        assert_same_rows(
            spark.table(f"{database}.flats").select(column_names),
            [dict(zip(column_names, row)) for row in expected],
        )
        assert sorted(table_dir.rglob("*")) == paths_before
