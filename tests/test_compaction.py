"""Tests for compaction and migration of synthetic tables, sized to need multiple batches."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorsift.jobs import compaction
from floorsift.jobs.compaction import compact_folder
from floorsift.jobs.migration import migrate_table
from floorsift.sinks.parquet import is_complete
from floorsift.sinks.sizing import FileSizing
from floorsift.sources.batches import iter_file_batches
from floorsift.storage import Storage
from floorsift.workspace import unique_name
from tests.support.stops import SimulatedCrash

TEN_ROWS_PER_FILE = FileSizing(row_bytes=1, file_bytes=10)


def write_files(folder: Path, *values_per_file: list) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for index, values in enumerate(values_per_file):
        pq.write_table(
            pa.table({"a": pa.array(values, pa.int64())}), folder / f"{index}.parquet"
        )


def read_values_by_folder(table_dir: Path) -> dict[str, list[list]]:
    """Return the values in each Parquet file, grouped by folder."""
    values_by_folder = {}
    for path in table_dir.rglob("[!_.]*.parquet"):
        values = pq.ParquetFile(path).read()["a"].to_pylist()
        values_by_folder.setdefault(str(path.parent.relative_to(table_dir)), []).append(
            values
        )
    return values_by_folder


def count_rows_by_folder(table_dir: Path) -> dict[str, Counter]:
    return {
        folder: Counter(sum(files, []))
        for folder, files in read_values_by_folder(table_dir).items()
    }


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_names(
    spark, tmp_path
):
    table_dir = tmp_path / "flats [é]"
    for district in (
        "007",
        "a%2Fb",
        "a%20b",
        "a b+[*]",
        "Môn",
        "__HIVE_DEFAULT_PARTITION__",
    ):
        write_files(
            table_dir / f"year=1/district={district}", [1, len(district)], [], [1, None]
        )
    write_files(table_dir / "year=2/district=hot", [7] * 28, [7], [7], [7], [7] * 2)
    write_files(table_dir / "year=2/district=vacant", [], [])
    write_files(table_dir / "year=2/district=tidy", list(range(19)), [3])
    counts_before = count_rows_by_folder(table_dir)

    assert compact_folder(spark, str(table_dir), TEN_ROWS_PER_FILE)
    assert count_rows_by_folder(table_dir) == counts_before
    rows_per_file = {
        folder: sorted(map(len, files))
        for folder, files in read_values_by_folder(table_dir).items()
    }
    assert rows_per_file.pop("year=2/district=tidy") == [1, 19]
    hot_counts = rows_per_file.pop("year=2/district=hot")
    assert (
        len(hot_counts) == 3
        and hot_counts[0] >= 9
        and all(len(files) == 1 for files in rows_per_file.values())
    )
    assert {
        tuple(pq.read_schema(path).names) for path in table_dir.rglob("*.parquet")
    } == {("a",)}
    assert not compact_folder(spark, str(table_dir), TEN_ROWS_PER_FILE)


def test_multi_batch_compaction_produces_single_file(spark, tmp_path):
    table_dir = tmp_path / "flats"
    write_files(table_dir, *([index % 4] for index in range(14)))
    counts_before = count_rows_by_folder(table_dir)
    assert compact_folder(spark, str(table_dir), batch_files=5)
    assert (
        count_rows_by_folder(table_dir) == counts_before
        and len(read_values_by_folder(table_dir)["."]) == 1
    )
    assert is_complete(spark, str(table_dir))


@pytest.mark.parametrize("move", [2, 4, 6])
def test_crash_between_partitions_causes_no_data_loss(spark, tmp_path, stop_at, move):
    table_dir = tmp_path / "flats"
    write_files(table_dir / "district=a", [1], [2])
    write_files(table_dir / "district=b", [3], [3])
    counts_before = count_rows_by_folder(table_dir)
    stop_at(Storage, "move", move)
    with pytest.raises(SimulatedCrash):
        compact_folder(spark, str(table_dir))
    compact_folder(spark, str(table_dir))
    assert count_rows_by_folder(table_dir) == counts_before and list(
        map(len, read_values_by_folder(table_dir).values())
    ) == [1, 1]


@pytest.mark.parametrize("fault", ["broken file", "stray folder", "lost rows"])
def test_failed_validation_leaves_table_unchanged(spark, tmp_path, monkeypatch, fault):
    table_dir = tmp_path / "flats"
    original_reader_paths = compaction.reader_paths
    write_files(table_dir, [1], [2])
    if fault == "broken file":
        (table_dir / "cut-off.parquet").write_bytes(b"PAR1")
    elif fault == "stray folder":
        write_files(table_dir / "district=a", [3])
    else:
        monkeypatch.setattr(
            compaction, "reader_paths", lambda *args: original_reader_paths(*args)[1:]
        )
    paths_before = sorted(table_dir.rglob("*"))
    with pytest.raises(
        (ValueError, RuntimeError), match="not readable|not its partitions|2 rows"
    ):
        compact_folder(spark, str(table_dir))
    assert sorted(table_dir.rglob("*")) == paths_before


def test_batches_are_bounded_and_split_only_oversized_groups(spark):
    files_df = spark.range(3000).selectExpr(
        "string(id) AS object_key",
        "if(id < 1000, -1, id % 100) AS folder",
        "2 AS row_count",
    )
    batches = list(iter_file_batches(files_df, ["folder"], 200))
    file_groups = [group for batch in batches for group in batch]
    assert sorted(int(key) for group in file_groups for key in group.keys) == list(
        range(3000)
    )
    assert max(sum(len(group.keys) for group in batch) for batch in batches) <= 250
    assert Counter(group.folder for group in file_groups) == {-1: 5} | dict.fromkeys(
        range(100), 1
    )
    assert all(group.row_count == 2 * len(group.keys) for group in file_groups)


def test_batched_migration_unifies_file_schemas(spark, tmp_path):
    table_dir = tmp_path / "flats"
    database = unique_name("migrated")
    table_dir.mkdir()
    for index in range(5):
        area = [f"8{index}"] if index < 3 else pa.array([80 + index], pa.float32())
        columns = {"administrative_area": ["ab"[index % 2]], "total_floor_area": area}
        added_columns = {"heating_fuel": ["gas"]} if index == 4 else {}
        pq.write_table(
            pa.table(columns | added_columns), table_dir / f"{index}.parquet"
        )
    spark.sql(f"CREATE DATABASE {database}")
    converted_counts_df = migrate_table(
        spark, database, "flats", str(table_dir), batch_files=2
    )
    assert dict(converted_counts_df.collect()) == {"a": 2, "b": 1}
    rows = (
        spark.table(f"{database}.flats")
        .select("total_floor_area", "heating_fuel")
        .collect()
    )
    assert (
        dict(rows) == {80: None, 81: None, 82: None, 83: None, 84: "gas"}
        and len(rows) == 5
    )
    assert (
        len(
            {
                pq.read_schema(path).remove_metadata()
                for path in table_dir.rglob("*.parquet")
            }
        )
        == 1
    )
