"""Tests for release publishing: immutable data files, no partial reads, and safe retries."""

import pytest
from pyspark.sql.functions import lit

from floorsift import cli
from floorsift.catalog import releases as releases_module
from floorsift.catalog.definitions import describe
from floorsift.catalog.folders import register_folders
from floorsift.catalog.releases import NoSuchRelease, ReleaseStore
from floorsift.operators.routing import RoutedDatasets
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.storage import Storage
from floorsift.workspace import unique_name
from tests.support.buckets import HEADER, SAMPLE_HOMES_CSV, make_bucket
from tests.support.stops import SimulatedCrash, snapshot_parquet_files

TABLE_NAMES = ("flats", "houses")
LONG_DISTRICT = "é/" * 150


@pytest.fixture
def releases(spark, tmp_path) -> ReleaseStore:
    return ReleaseStore(spark, str(tmp_path / "out put"), unique_name("released"))


def datasets(spark, label: str, districts=("Avon",)) -> RoutedDatasets:
    rows = [(name, label, district) for name in TABLE_NAMES for district in districts]
    df = spark.createDataFrame(rows, "dataset string, label string, district string")
    return RoutedDatasets(TABLE_NAMES, df.coalesce(1))


def collect_labels(releases: ReleaseStore) -> list[list[str]]:
    tables = (releases.spark.table(releases.table_name(name)) for name in TABLE_NAMES)
    return [sorted(row.label for row in table.collect()) for table in tables]


def test_publish_and_rollback_do_not_affect_existing_files_or_readers(
    spark, releases, tmp_path
):
    first = releases.publish(datasets(spark, "one"))
    files_before = snapshot_parquet_files(tmp_path)
    reader_df = spark.table(releases.table_name("flats"))
    schema_changes = {"district": lit(7), "new": lit(1)}
    evolved_df = datasets(spark, "two").combined.withColumns(schema_changes)
    second = releases.publish(RoutedDatasets(TABLE_NAMES, evolved_df))
    assert collect_labels(releases) == [["two"], ["two"]]
    assert files_before.items() < snapshot_parquet_files(tmp_path).items()
    assert [row.label for row in reader_df.collect()] == ["one"]
    assert releases.read(first.name)["houses"].first().label == "one"

    third = releases.publish(RoutedDatasets(TABLE_NAMES, evolved_df.limit(0)))
    files_before = snapshot_parquet_files(tmp_path)
    assert collect_labels(releases) == [[], []]
    assert list(releases.history()) == [third.name, second.name, first.name]
    assert releases.roll_back() == second and releases.roll_back() == first
    assert spark.table(releases.table_name("flats")).collect() == [("one", "Avon")]
    assert snapshot_parquet_files(tmp_path) == files_before
    with pytest.raises(NoSuchRelease):
        releases.roll_back()


@pytest.mark.parametrize(
    ("owner", "step", "call", "shown"),
    [
        (DatasetOutputs, "write_dataset", 2, [["one"], ["one"]]),
        (Storage, "move", 1, [["one"], ["one"]]),
        (releases_module, "define_view", 2, [["two"], ["one"]]),
    ],
)
def test_interrupted_publish_is_atomic_per_table_and_can_be_retried(
    spark, releases, stop_at, owner, step, call, shown
):
    first = releases.publish(datasets(spark, "one"))
    stop_at(owner, step, call)
    with pytest.raises(SimulatedCrash):
        releases.publish(datasets(spark, "two"))
    assert collect_labels(releases) == shown and releases.current() == first
    releases.publish(datasets(spark, "two"))
    assert (
        collect_labels(releases) == [["two"], ["two"]]
        and len(releases.expired_folders()) == 1
    )
    assert releases.roll_back() == first


def test_retried_rollback_applies_once_and_release_registers_in_new_database(
    spark, releases, stop_at
):
    first, second = (
        releases.publish(datasets(spark, label)) for label in ("one", "two")
    )
    assert releases.activate(first.name) == releases.activate(first.name) == first
    stop_at(releases_module, "define_view", 2)
    with pytest.raises(SimulatedCrash):
        releases.roll_back()
    assert releases.roll_back() == second
    other_store = ReleaseStore(spark, releases.root, unique_name("elsewhere"))
    other_store.register_current()
    assert collect_labels(releases) == collect_labels(other_store) == [["two"], ["two"]]


def test_release_with_missing_rows_cannot_be_published_or_activated(
    spark, releases, monkeypatch
):
    original_write = DatasetOutputs.write_dataset
    monkeypatch.setattr(
        DatasetOutputs,
        "write_dataset",
        lambda self, dataset, df, n: original_write(self, dataset, df.limit(0), n),
    )
    with pytest.raises(OSError, match="should hold"):
        releases.publish(datasets(spark, "one"))
    (release_name,) = Storage(spark).folders(f"{releases.root}/_releases")
    with pytest.raises(NoSuchRelease):
        releases.activate(release_name)


def test_concurrent_activation_fails_for_second_committer(spark, releases, monkeypatch):
    our_release, competing_release = (
        releases.stage(datasets(spark, label)) for label in ("ours", "theirs")
    )

    def activate_competing_release_first(_, release):
        monkeypatch.undo()
        releases.activate(competing_release.name)
        releases._show(release)

    monkeypatch.setattr(ReleaseStore, "_show", activate_competing_release_first)
    with pytest.raises(FileExistsError):
        releases.activate(our_release.name)
    assert (
        collect_labels(releases) == [["theirs"], ["theirs"]]
        and releases.current() == competing_release
    )


def test_partition_overwrite_preserves_other_partitions(spark, releases, tmp_path):
    districts = ["007", "St Æ's, 100%/b", None, LONG_DISTRICT, "Avon"]

    def get_labels_by_district() -> dict:
        rows = spark.sql(
            f"SELECT district, label FROM {releases.database}.houses"
        ).collect()
        assert len(rows) == len(dict(rows))
        return dict(rows)

    releases.publish(datasets(spark, "one", districts), ["district"])
    files_before = snapshot_parquet_files(tmp_path)
    for label, updated_districts in ("two", ["Avon", "Ely"]), ("three", ["Ely"]):
        releases.publish(
            datasets(spark, label, updated_districts),
            ["district"],
            keep_other_partitions=True,
        )
    assert get_labels_by_district() == dict.fromkeys(districts, "one") | {
        "Avon": "two",
        "Ely": "three",
    }
    assert len(snapshot_parquet_files(tmp_path).items() - files_before.items()) == 2 * 3
    assert releases.expired_folders(keep=1) == []
    releases.roll_back()
    assert get_labels_by_district() == dict.fromkeys(districts, "one") | {
        "Avon": "two",
        "Ely": "two",
    }
    with pytest.raises(ValueError, match="partitioned like"):
        releases.publish(datasets(spark, "four"), ["label"], keep_other_partitions=True)


def test_cli_migrates_registered_tables_to_releases_by_updating_location(
    spark, tmp_path, capsys
):
    location = make_bucket(tmp_path / "in put", {"a.csv": SAMPLE_HOMES_CSV})
    database = unique_name("cli")

    def get_flat_uprns() -> list[str]:
        return sorted(row.uprn for row in spark.table(f"{database}.flats").collect())

    assert cli.main(["run", location, "--database", database]) == 0
    files_before = snapshot_parquet_files(tmp_path)
    make_bucket(tmp_path / "in put", {"b.csv": f"{HEADER}77,flat,90,1,x\n"})
    assert cli.main(["run", location, "--release", database]) == 0
    register_folders(spark, f"{location}/output", database)
    assert (
        get_flat_uprns() == ["012", "77"]
        and describe(spark, f"{database}.flats")["type"] == "EXTERNAL"
    )
    assert cli.main(["releases", f"{location}/output", database, "--roll-back"]) == 0
    assert (
        get_flat_uprns() == ["012"]
        and files_before.items() < snapshot_parquet_files(tmp_path).items()
    )
    assert len(capsys.readouterr().out.split()) == 1
    assert cli.main(["releases", f"{location}/output", database, "--roll-back"]) == 1
    with pytest.raises(ValueError, match="in one step"):
        ReleaseStore(spark, f"{location}/output", database).publish(
            datasets(spark, "x"), ["district"]
        )
