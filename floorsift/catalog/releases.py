"""Publish and roll back versioned releases of registered tables without moving data files.

Object stores have no atomic rename: every file is copied, and readers can see a partial folder.
Each *release* is therefore written once to its own immutable folder, and publishing only updates
the catalog. Each dataset is exposed as a view over one release's table, so a single statement
switches its schema and all its partitions. In-flight queries keep reading the old files.

    <root>/_releases/<release>/<dataset>/      Parquet data files
    <root>/_releases/<release>/release.json    manifest, written last to commit the release
    <root>/_releases/_log/<number>.json        one log entry per completed switch

To recover from an interruption at any point, retry the same call.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floorsift.catalog.definitions import (
    TableDefinition,
    add_partitions,
    create_database,
    define_view,
    describe,
    full_name,
    register_table,
)
from floorsift.names import catalog_name
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.sinks.long_values import get_storage_schema
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import list_partition_folders
from floorsift.storage import Storage, join
from floorsift.workspace import unique_name

log = logging.getLogger(__name__)

RELEASES_FOLDER = "_releases"


class NoSuchRelease(LookupError):
    """The requested release does not exist or is incomplete."""


@dataclass(frozen=True)
class StoredDataset:
    """Storage metadata for one dataset in a release. ``schema`` is the table schema as JSON.

    ``inherited`` maps each partition folder written by an earlier release to its location.
    """

    location: str
    schema: dict
    partition_by: Sequence[str] = ()
    inherited: Mapping[str, str] = field(default_factory=dict)

    def as_table(self, database: str, name: str) -> TableDefinition:
        columns = tuple(StructType.fromJson(self.schema))
        return TableDefinition(
            database, name, self.location, columns, tuple(self.partition_by)
        )


@dataclass(frozen=True)
class Release:
    """A complete, immutable set of datasets."""

    name: str
    datasets: Mapping[str, StoredDataset]


@dataclass(frozen=True)
class _ReleaseLogEntry:
    """A release log entry. ``previous`` is the number of the entry that a rollback restores."""

    number: int
    release: str
    previous: int | None


@dataclass(frozen=True)
class ReleaseStore:
    """Manage the releases under ``root`` and expose the active one's datasets in ``database``.

    The switch is atomic per dataset, but not across datasets. Use :meth:`read` to get a consistent
    snapshot of several datasets from the same release.

    A dataset that is already registered as an external table remains one, and its location is
    updated instead. Its original data is recorded as a release so that a rollback can restore it.
    """

    spark: SparkSession
    root: str
    database: str

    def publish(
        self, datasets: RoutedDatasets, partition_by: Sequence[str] = (), **options
    ) -> Release:
        """Write a release with :meth:`stage` and activate it once it is complete."""
        return self.activate(self.stage(datasets, partition_by, **options).name)

    def stage(
        self,
        datasets: RoutedDatasets,
        partition_by: Sequence[str] = (),
        *,
        keep_other_partitions: bool = False,
    ) -> Release:
        """Write a release and validate its row counts without modifying any table.

        With ``keep_other_partitions``, partitions that receive no rows are inherited from the
        current release without being copied. The schema and partitioning must then match.

        Raises:
            WriteFailed: if a dataset could not be written.
        """
        name = _new_release_name()
        outputs = self.outputs(self._folder(name), tuple(partition_by))
        schema = get_storage_schema(
            datasets.combined.drop(DATASET_COLUMN).schema, partition_by
        )
        layout = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
        }
        planned_datasets = {
            d: StoredDataset(outputs.location(d), **layout) for d in datasets.names
        }
        self._require_switchable(planned_datasets)
        current_partitions = (
            self._current_partitions(planned_datasets) if keep_other_partitions else {}
        )

        expected_counts = {
            w.dataset: w.planned_rows for w in outputs.write(datasets) if w.planned_rows
        }
        actual_counts = dict(
            outputs.read(datasets).groupBy(DATASET_COLUMN).count().collect()
        )
        if actual_counts != expected_counts:
            raise OSError(
                f"release {name} should hold the rows {expected_counts}, but has {actual_counts}"
            )
        for dataset, partitions in current_partitions.items():
            written_partitions = self._partitions(planned_datasets[dataset])
            inherited = {
                folder: location
                for folder, location in partitions.items()
                if folder not in written_partitions
            }
            planned_datasets[dataset] = replace(
                planned_datasets[dataset], inherited=inherited
            )
        return self._record(Release(name, planned_datasets))

    def activate(self, name: str) -> Release:
        """Switch to a complete release, such as one that was staged and then inspected."""
        release = self.release(name)
        last_entry = self._last_switch() or self._adopt_tables(release)
        if last_entry is not None and last_entry.release == name:
            return self.register_current()
        return self._switch(
            release, last_entry, previous=last_entry.number if last_entry else None
        )

    def roll_back(self) -> Release:
        """Roll back to the previously active release. Each call goes back one more release."""
        last_entry = self._last_switch()
        if last_entry is None or last_entry.previous is None:
            raise NoSuchRelease(f"{self.database} has no earlier release to return to")
        target_entry = self._read_switch(last_entry.previous)
        return self._switch(
            self.release(target_entry.release), last_entry, target_entry.previous
        )

    def register_current(self) -> Release:
        """Register the current release, to populate a new catalog or undo an interrupted switch."""
        release = self.current()
        if release is None:
            raise NoSuchRelease(f"nothing has been published below {self.root}")
        self._show(release)
        return release

    def current(self) -> Release | None:
        last_entry = self._last_switch()
        return self.release(last_entry.release) if last_entry else None

    def history(self) -> Iterator[str]:
        """Yield the current release name, followed by earlier ones in rollback order."""
        entry = self._last_switch()
        while entry is not None:
            yield entry.release
            entry = (
                None if entry.previous is None else self._read_switch(entry.previous)
            )

    def release(self, name: str) -> Release:
        storage = Storage(self.spark)
        manifest_path = self._folder(name, "release.json")
        if not storage.exists(manifest_path):
            raise NoSuchRelease(
                f"there is no complete release {name} below {self.root}"
            )
        datasets = json.loads(storage.read_text(manifest_path))["datasets"]
        return Release(
            name, {d: StoredDataset(**stored) for d, stored in datasets.items()}
        )

    def read(self, name: str) -> dict[str, DataFrame]:
        """Return one DataFrame per dataset, pinned to the given release even if it is not active."""
        release = self.release(name)
        create_database(self.spark, self.database, self.root)
        return {
            d: self.spark.sql(self._register(release, d).query())
            for d in release.datasets
        }

    def table_name(self, dataset: str) -> str:
        return full_name(self.database, catalog_name(dataset))

    def expired_folders(self, keep: int = 2) -> list[str]:
        """List folders not referenced by the latest ``keep`` releases in :meth:`history`.

        Deleting them is up to the caller. Releases started after the current one are excluded
        because they may still be in progress.
        """
        retained_releases = [
            self.release(name) for name in islice(self.history(), max(keep, 1))
        ]
        referenced_paths = [
            location
            for release in retained_releases
            for stored in release.datasets.values()
            for location in (
                self._folder(release.name, "release.json"),
                *stored.inherited.values(),
            )
        ]
        folder_names = Storage(self.spark).folders(self._folder())
        older_folders = [
            self._folder(n)
            for n in folder_names
            if retained_releases and n < retained_releases[0].name and n != "_log"
        ]
        return [
            f
            for f in older_folders
            if not any(path.startswith(f"{f}/") for path in referenced_paths)
        ]

    def outputs(self, folder: str, partition_by: tuple[str, ...]) -> DatasetOutputs:
        """Return the output configuration for a release. Override to customize file sizing."""
        return DatasetOutputs(folder, partition_by=partition_by)

    def _folder(self, *names: str) -> str:
        return join(Storage(self.spark).qualified(self.root), RELEASES_FOLDER, *names)

    def _record(self, release: Release) -> Release:
        manifest_path = self._folder(release.name, "release.json")
        Storage(self.spark).create_text(
            manifest_path, json.dumps(asdict(release), indent=1)
        )
        return release

    def _last_switch(self) -> _ReleaseLogEntry | None:
        file_names = Storage(self.spark).files(self._folder("_log"))
        stems = (name.removesuffix(".json") for name in file_names)
        last_number = max((int(stem) for stem in stems if stem.isdigit()), default=None)
        return None if last_number is None else self._read_switch(last_number)

    def _read_switch(self, number: int) -> _ReleaseLogEntry:
        return _ReleaseLogEntry(
            **json.loads(Storage(self.spark).read_text(self._log_entry(number)))
        )

    def _log_entry(self, number: int) -> str:
        return self._folder("_log", f"{number:08}.json")

    def _log(self, entry: _ReleaseLogEntry) -> _ReleaseLogEntry:
        Storage(self.spark).create_text(
            self._log_entry(entry.number), json.dumps(asdict(entry))
        )
        return entry

    def _switch(
        self, release: Release, last: _ReleaseLogEntry | None, previous: int | None
    ) -> Release:
        """Switch the catalog to ``release`` and commit a log entry.

        The entry is written last, so retrying an interrupted rollback does not roll back twice.
        """
        self._require_switchable(release.datasets)
        self._show(release)
        try:
            self._log(
                _ReleaseLogEntry(last.number + 1 if last else 1, release.name, previous)
            )
        except FileExistsError:
            self.register_current()
            raise FileExistsError(
                f"another job has just switched {self.database}"
            ) from None
        log.info("%s now shows release %s", self.database, release.name)
        return release

    def _show(self, release: Release) -> None:
        """Point each dataset's view or table at ``release``.

        The slow table registration runs first to minimize the delay between dataset switches.
        """
        create_database(self.spark, self.database, self.root)
        view_datasets = [
            dataset
            for dataset in release.datasets
            if self._plain_table(dataset) is None
        ]
        view_queries = {
            dataset: self._register(release, dataset).query()
            for dataset in view_datasets
        }
        for dataset, stored in release.datasets.items():
            if dataset in view_queries:
                define_view(self.spark, self.table_name(dataset), view_queries[dataset])
            else:
                register_table(
                    self.spark, stored.as_table(self.database, catalog_name(dataset))
                )

    def _register(self, release: Release, dataset: str) -> TableDefinition:
        stored = release.datasets[dataset]
        table = stored.as_table(
            self.database, f"{catalog_name(dataset)}_{release.name}"
        )
        register_table(self.spark, table, with_view=False)
        add_partitions(self.spark, table, stored.inherited)
        return table

    def _plain_table(self, dataset: str) -> StoredDataset | None:
        """Return a dataset's external table metadata, or None if it is a view or unregistered."""
        name = self.table_name(dataset)
        metadata = (
            describe(self.spark, name) if self.spark.catalog.tableExists(name) else None
        )
        if metadata is None or metadata["type"] == "VIEW":
            return None
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{name} is managed, so its folder belongs to the catalog")
        schema = self.spark.table(name).schema.jsonValue()
        return StoredDataset(
            metadata["location"], schema, metadata.get("partition_columns", [])
        )

    def _adopt_tables(self, release: Release) -> _ReleaseLogEntry | None:
        existing_tables = {
            d: table for d in release.datasets if (table := self._plain_table(d))
        }
        if not existing_tables:
            return None
        return self._log(
            _ReleaseLogEntry(
                1,
                self._record(Release(_new_release_name(), existing_tables)).name,
                None,
            )
        )

    def _require_switchable(self, datasets: Mapping[str, StoredDataset]) -> None:
        """Raise if an existing table cannot be switched atomically.

        A table's location can be changed atomically, but its partitions and column types cannot.
        """
        for dataset, new in datasets.items():
            if (old := self._plain_table(dataset)) is None:
                continue
            old_types, new_types = (
                {
                    column["name"].lower(): column["type"]
                    for column in stored.schema["fields"]
                }
                for stored in (old, new)
            )
            has_type_change = any(
                old_types.get(name, data_type) != data_type
                for name, data_type in new_types.items()
            )
            if old.partition_by or new.partition_by or has_type_change:
                raise ValueError(
                    f"the table {self.table_name(dataset)} cannot take other partitions or column "
                    "types in one step; rename it, so that a view can have its name"
                )

    def _partitions(self, stored: StoredDataset) -> dict[str, str]:
        written_folders = list_partition_folders(
            Storage(self.spark), stored.location, len(stored.partition_by)
        )
        return {
            **stored.inherited,
            **{folder: join(stored.location, folder) for folder in written_folders},
        }

    def _current_partitions(
        self, planned_datasets: Mapping[str, StoredDataset]
    ) -> dict[str, dict]:
        current = self.current()
        common_datasets = {
            d: current.datasets[d]
            for d in planned_datasets
            if current and d in current.datasets
        }
        for dataset, old in common_datasets.items():
            new = planned_datasets[dataset]
            is_compatible = (old.schema, old.partition_by) == (
                new.schema,
                new.partition_by,
            )
            if not new.partition_by or not is_compatible:
                message = f"{dataset} must be partitioned like {current.name}, with its columns"
                raise ValueError(message)
        return {
            dataset: self._partitions(old) for dataset, old in common_datasets.items()
        }


def is_released(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` points to a release or is any view, so it tracks no output folder."""
    metadata = describe(spark, table)
    return metadata["type"] == "VIEW" or f"/{RELEASES_FOLDER}/" in metadata["location"]


def _new_release_name() -> str:
    return unique_name(f"r{datetime.now(UTC):%Y%m%d%H%M%S%f}")
