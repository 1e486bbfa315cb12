"""Scratch storage in the cluster's shared directory, which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from floorsift.storage import Storage, join, escape_globs

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"floorsift-{uuid.uuid4().hex}"
_SCOPE: ContextVar[str] = ContextVar("scratch_scope", default="")


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only a local-mode session may leave both unset, in which case the temp directory is used.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path for a job whose caller did not specify one."""
    return join(shared_folder(spark), _PROCESS_FOLDER, unique_name(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, lets several plans reuse one computation, and gives the optimizer
    an accurate table size for choosing broadcast joins.
    """
    return _store(rows, _SCOPE.get())


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate scratch tables."""
    parent_scope = _SCOPE.get()
    with scratch_scope(spark):
        return _store(step(), parent_scope)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count (cheap from Parquet footers)."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect metrics during the write, without a second job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Results may still depend on those tables, so write or collect them inside the block.
    """
    scope = unique_name("scope")
    token = _SCOPE.set(scope)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        Storage(spark).delete(join(_scratch_folder(spark), scope))


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. Call it once all results have been consumed."""
    Storage(spark).delete(_scratch_folder(spark))


def _store(rows: DataFrame, scope: str) -> DataFrame:
    spark = rows.sparkSession
    path = join(_scratch_folder(spark), scope, unique_name("table"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_globs(path))


def _scratch_folder(spark: SparkSession) -> str:
    return join(shared_folder(spark), _PROCESS_FOLDER, "scratch")
