"""Backfill source files that cannot be verified as published by any previous run.

A run that only logs a skipped file or a failed write still exits successfully, so its load and
output records are the only evidence. A run's dataset is *verified* if all its output files are
readable and their total row count equals the count expected from the source files the run loaded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    when,
)

from floorsift.operators.cleaning import union_all
from floorsift.operators.joins import lookup_join
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.plans.curation import DEFAULT_RULES, CurationRules, cast_record_types
from floorsift.sinks.increments import IncrementalTable
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sources.tables import read_table
from floorsift.storage import join
from floorsift.workspace import materialize, materialize_with_metrics, new_output_path

_DELIVERY_KEY = ["file_id", DATASET_COLUMN]
_RUN_OUTPUT_KEY = ["run_id", DATASET_COLUMN]
_BACKFILL_NO_COLUMN = "backfill_no"


def verify_publication(
    homes: DataFrame, loads: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return ``status`` and ``proven_by`` for each ``file_id`` and dataset in ``homes``.

    ``proven_by`` is the first run that loaded the file and whose output for the dataset is
    verified. The status is ``published`` if such a run exists, ``never_loaded`` if no run loaded
    the file, and ``unproven`` otherwise.
    """
    expected_counts = materialize(
        homes.groupBy(*_DELIVERY_KEY).agg(F.count("*").alias("rows"))
    )
    load_counts = materialize(
        lookup_join(
            loads.distinct(), expected_counts, ["file_id"], spread_by=["run_id"]
        )
    )
    # Expected counts are positive and Parquet footer counts negative, so a match sums to zero.
    signed_counts = load_counts.select(*_RUN_OUTPUT_KEY, "rows").union(
        outputs.distinct().select(
            *_RUN_OUTPUT_KEY, -col("row_count").cast("decimal(20)")
        )
    )
    verified_outputs = materialize(
        signed_counts.groupBy(*_RUN_OUTPUT_KEY)
        .agg(((F.sum("rows") == 0) & bool_and(isnotnull("rows"))).alias("proves"))
        .filter("proves")
    )
    first_verified_runs = (
        lookup_join(
            load_counts,
            verified_outputs,
            _RUN_OUTPUT_KEY,
            spread_by=["file_id"],
            how="left",
        )
        .unionByName(expected_counts, allowMissingColumns=True)
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.min(when(col("proves"), col("run_id"))).alias("proven_by"),
            F.count("run_id").alias("runs"),
        )
    )
    status = (
        when(isnotnull("proven_by"), "published")
        .when(col("runs") == 0, "never_loaded")
        .otherwise("unproven")
    )
    return first_verified_runs.select(
        *_DELIVERY_KEY, status.alias("status"), "proven_by"
    )


@dataclass(frozen=True)
class Backfill:
    """An idempotent backfill that writes each source file at most once per dataset under ``root``.

    Each backfill run adds a partition ``<dataset>/backfill_no=<n>``. Progress is derived from the
    complete partitions, so an interruption cannot leave data and state inconsistent. An incomplete
    partition is overwritten by the next run.
    """

    spark: SparkSession
    root: str
    curation: CurationRules = DEFAULT_RULES

    def fill(self, records: DataFrame, requested: DataFrame) -> int:
        """Write the curated rows for ``requested`` (``file_id``, dataset) pairs not yet backfilled.

        Only the ``records`` from those files are cleaned. Returns the number of pending pairs.
        """
        completed = self.homes(records).select(*_DELIVERY_KEY).distinct()
        pending, pending_counts = materialize_with_metrics(
            requested.select(*_DELIVERY_KEY)
            .distinct()
            .join(completed, _DELIVERY_KEY, "anti"),
            **{
                name: count_if(col(DATASET_COLUMN) == name)
                for name in self.curation.datasets
            },
        )
        dataset_names = tuple(name for name, count in pending_counts.items() if count)
        if dataset_names:
            datasets_by_file = materialize(
                pending.groupBy("file_id").agg(
                    collect_set(DATASET_COLUMN).alias("_due")
                )
            )
            pending_records = lookup_join(
                records, datasets_by_file, ["file_id"], spread_by=["row_id"]
            )
            homes = self.curation.homes(pending_records).filter(
                array_contains("_due", col(DATASET_COLUMN))
            )
            folders = {name: self._next_folder(name) for name in dataset_names}
            _FolderOutputs(self.root, folders=folders).write(
                RoutedDatasets(dataset_names, homes.drop("_due"))
            )
        return sum(pending_counts.values())

    def homes(self, records: DataFrame) -> DataFrame:
        """Read all backfilled rows and their ``dataset``, deriving the schema from ``records``."""
        schema = cast_record_types(records).schema
        return union_all(
            [
                self._passes(name)
                .read(schema)
                .drop(_BACKFILL_NO_COLUMN)
                .withColumn(DATASET_COLUMN, lit(name))
                for name in self.curation.datasets
            ]
        )

    def _passes(self, dataset: str) -> IncrementalTable:
        return IncrementalTable(
            self.spark, join(self.root, dataset), _BACKFILL_NO_COLUMN
        )

    def _next_folder(self, dataset: str) -> str:
        table = self._passes(dataset)
        return table.location((table.last() or 0) + 1)


@dataclass(frozen=True)
class _FolderOutputs(DatasetOutputs):
    folders: Mapping[str, str] = field(kw_only=True)

    def location(self, dataset: str) -> str:
        return self.folders[dataset]


def backfill_lost_outputs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill files not verified as published, and return the status of every file and dataset.

    ``backfilled_rows`` is the row count per file and dataset, read back from the backfill output.
    Rerunning with the same ``output_path`` is idempotent.
    """
    records = read_table(spark, data_dir, "property_rows")
    loads, outputs = (
        read_table(spark, data_dir, name) for name in ("run_loads", "run_outputs")
    )
    statuses = materialize(
        verify_publication(DEFAULT_RULES.homes(records), loads, outputs)
    )
    needs_backfill = col("status") != "published"
    backfill = Backfill(spark, output_path or new_output_path(spark, "backfill"))
    backfill.fill(records, statuses.filter(needs_backfill))
    written_counts = backfill.homes(records).groupBy(*_DELIVERY_KEY).count()
    row_count = coalesce(when(needs_backfill, col("count")), lit(0))
    return (
        statuses.join(written_counts, _DELIVERY_KEY, "left")
        .withColumn("backfilled_rows", row_count)
        .drop("count")
    )
