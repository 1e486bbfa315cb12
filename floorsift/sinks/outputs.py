"""Write each named dataset of a run to its own folder."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from floorsift.names import quoted
from floorsift.operators.cleaning import union_all
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.sinks.parquet import append_to_folder, read_parquet, replace_folder
from floorsift.sinks.sizing import DEFAULT_SIZING, FileSizing
from floorsift.storage import join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The result of writing one dataset. ``error`` is None on success."""

    dataset: str
    planned_rows: int
    error: str | None = None


class DatasetWriteError(RuntimeError):
    """Raised after all dataset writes were attempted, if at least one failed."""

    def __init__(self, results: Sequence[WriteResult]):
        super().__init__(
            "; ".join(f"{r.dataset}: {r.error}" for r in results if r.error)
        )
        self.results = list(results)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Cached blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class DatasetOutputs:
    """Datasets stored as Snappy Parquet under ``<root>/<dataset>/``.

    ``replace`` mode makes reruns idempotent; ``append`` mode adds to the existing data.
    """

    root: str
    mode: Literal["replace", "append"] = "replace"
    partition_by: tuple[str, ...] = ()
    sizing: FileSizing = DEFAULT_SIZING

    def __post_init__(self) -> None:
        if self.mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {self.mode!r}")

    def location(self, dataset: str) -> str:
        return join(self.root, dataset)

    def write(self, datasets: RoutedDatasets, at_once: int = 1) -> list[WriteResult]:
        """Write every dataset, computing their shared plan only once.

        A failed write is logged and does not stop the others. :class:`DatasetWriteError` is raised
        at the end, so that downstream jobs do not treat a partial run as successful.

        A dataset with few files underuses the cluster, so ``at_once`` allows concurrent writes.
        """
        cache_context = nullcontext if datasets.is_stored else cached
        with cache_context(datasets.combined) as combined_df:
            row_counts = dict(combined_df.groupBy(DATASET_COLUMN).count().collect())
            write_fns = [
                partial(self._attempt, name, datasets[name], row_counts.get(name, 0))
                for name in datasets.names
            ]
            results = _run_writes(combined_df.sparkSession, write_fns, at_once)
        if any(result.error for result in results):
            raise DatasetWriteError(results)
        return results

    def write_dataset(self, dataset: str, rows: DataFrame, row_count: int) -> None:
        """Write one dataset. Unless it is partitioned, ``sizing`` determines the file count."""
        if not self.partition_by:
            # With coalesce, the few write tasks would also scan the rows of all other datasets.
            rows = rows.repartition(self.sizing.files(row_count))
        write_fn = append_to_folder if self.mode == "append" else replace_folder
        write_fn(rows, self.location(dataset), self.partition_by)

    def read(self, datasets: RoutedDatasets) -> DataFrame:
        """Read the stored outputs of ``datasets`` into one DataFrame with their combined schema."""
        template_df = datasets.combined
        schema = template_df.drop(DATASET_COLUMN).schema
        return union_all(
            [
                read_parquet(
                    template_df.sparkSession,
                    self.location(name),
                    schema,
                    self.partition_by,
                )
                .withColumn(DATASET_COLUMN, lit(name))
                .select(*map(quoted, template_df.columns))
                for name in datasets.names
            ]
        )

    def _attempt(self, dataset: str, rows: DataFrame, row_count: int) -> WriteResult:
        try:
            self.write_dataset(dataset, rows, row_count)
        except (PySparkException, Py4JJavaError, OSError) as error:
            reason = _summarize_error(error)
            log.error(
                "Could not write %s to %s: %s", dataset, self.location(dataset), reason
            )
            return WriteResult(dataset, row_count, reason)
        log.info("Wrote %d rows to %s", row_count, self.location(dataset))
        return WriteResult(dataset, row_count)


def _run_writes(
    spark: SparkSession, write_fns: Sequence[Callable[[], WriteResult]], at_once: int
) -> list[WriteResult]:
    if at_once == 1:
        return [write_fn() for write_fn in write_fns]
    with ThreadPoolExecutor(at_once) as pool:
        # Each write inherits its own copy of this thread's Spark local properties (job labels).
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0] or type(error).__name__
