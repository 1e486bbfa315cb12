"""Incremental tables, written as one numbered increment per run or micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from floorsift.names import quoted
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import is_complete, replace_folder
from floorsift.sources.tables import empty_dataframe
from floorsift.storage import Storage, join, escape_globs

DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table partitioned by increment, as ``<path>/<column>=<number>/``.

    Writes are idempotent: reusing a number replaces that increment, so retries add no duplicates.
    """

    spark: SparkSession
    path: str
    column: str

    def location(self, number: int) -> str:
        return join(self.path, f"{self.column}={number}")

    def write(self, number: int, df: DataFrame) -> None:
        replace_folder(df, self.location(number))

    def numbers(self, after: int = -1) -> list[int]:
        """Return the completed increment numbers greater than ``after``, in ascending order."""
        return [
            number
            for number in self._started()
            if number > after and self._is_done(number)
        ]

    def last(self) -> int | None:
        """Return the highest completed increment number, or None if there is none."""
        return next(filter(self._is_done, reversed(self._started())), None)

    def read(
        self, schema: StructType, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given increments (default: all completed), with their number as the last column."""
        numbers = self.numbers() if numbers is None else numbers
        schema = StructType([*schema.fields, StructField(self.column, IntegerType())])
        if not numbers:
            return empty_dataframe(self.spark, schema)
        paths = [escape_globs(self.location(number)) for number in numbers]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _started(self) -> list[int]:
        prefix = f"{self.column}="
        folders = Storage(self.spark).folders(self.path)
        return sorted(
            int(name.removeprefix(prefix))
            for name in folders
            if name.startswith(prefix)
        )

    def _is_done(self, number: int) -> bool:
        return is_complete(self.spark, self.location(number))


@dataclass(frozen=True)
class IncrementalOutputs(DatasetOutputs):
    """Outputs that write one run or batch as an increment partition of each dataset."""

    column: str = field(kw_only=True)
    number: int = field(kw_only=True)

    def location(self, dataset: str) -> str:
        return join(self.root, dataset, f"{self.column}={self.number}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    Each batch writes only its own changes, so its cost is independent of table size. Every
    ``fold_every`` batches the changes are compacted into a snapshot, which bounds read cost.
    Data older than the latest snapshot is never read again, so a retention policy may expire it.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: StructType
    fold_every: int = 16

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per changed key. A true ``is_deleted`` deletes the key."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        self._changes.write(
            batch_id, changes_df.select(*self.schema.names, DELETED_COLUMN)
        )
        if (batch_id + 1) % self.fold_every == 0:
            self._snapshots.write(batch_id, self.read())

    def read(self) -> DataFrame:
        """Read the table as of its latest completed batch."""
        snapshot_ids, change_ids = self._current_batches()
        snapshot_df = self._snapshots.read(self.schema, snapshot_ids).withColumn(
            DELETED_COLUMN, lit(False)
        )
        changes_df = self._changes.read(
            StructType(list(self.schema)).add(DELETED_COLUMN, "boolean"), change_ids
        )
        latest_df = deduplicate_by_key(
            snapshot_df.unionByName(changes_df), self.keys, [desc("batch_id")]
        )
        return latest_df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def sql(self) -> str:
        """Return :meth:`read` as session-independent SQL for a view. Requires at least one batch."""
        snapshot_ids, change_ids = self._current_batches()
        columns = ", ".join(map(quoted, self.schema.names))

        def build_select(
            table: IncrementalTable, batch_id: int, deleted_sql: str
        ) -> str:
            path = escape_globs(Storage(self.spark).qualified(table.location(batch_id)))
            metadata_cols = f"{deleted_sql} AS {DELETED_COLUMN}, {batch_id} AS batch_id"
            return f"SELECT {columns}, {metadata_cols} FROM parquet.{quoted(path)}"

        union_sql = " UNION ALL ".join(
            [
                build_select(self._snapshots, batch_id, "false")
                for batch_id in snapshot_ids
            ]
            + [
                build_select(self._changes, batch_id, DELETED_COLUMN)
                for batch_id in change_ids
            ]
        )
        window_spec = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY batch_id DESC"
        )
        return (
            f"SELECT {columns} FROM (SELECT *, row_number() OVER ({window_spec}) AS age "
            f"FROM ({union_sql})) WHERE age = 1 AND NOT {DELETED_COLUMN}"
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the changes after it."""
        snapshot_id = self._snapshots.last()
        if snapshot_id is None:
            return [], self._changes.numbers()
        return [snapshot_id], self._changes.numbers(after=snapshot_id)

    @property
    def _changes(self) -> IncrementalTable:
        return IncrementalTable(self.spark, join(self.path, "changes"), "batch_id")

    @property
    def _snapshots(self) -> IncrementalTable:
        return IncrementalTable(self.spark, join(self.path, "snapshots"), "batch_id")
