"""Tests for concurrent dataset writes."""

from threading import Barrier

import pyarrow.parquet as pq
import pytest

from floorsift.operators.routing import RoutedDatasets
from floorsift.sinks.outputs import DatasetOutputs, DatasetWriteError, WriteResult


def test_concurrent_writes_inherit_job_description_and_fail_independently(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    original_write = DatasetOutputs.write_dataset
    start_barrier = Barrier(2, timeout=60)
    job_descriptions = []

    def fail_for_flats(outputs, dataset, *args):
        start_barrier.wait()
        job_descriptions.append(sc.getLocalProperty("spark.job.description"))
        if dataset == "flats":
            raise OSError("the store is full")
        original_write(outputs, dataset, *args)

    monkeypatch.setattr(DatasetOutputs, "write_dataset", fail_for_flats)
    df = spark.sql("SELECT id, if(id < 1, 'flats', 'houses') AS dataset FROM range(3)")
    sc.setJobDescription("nightly")
    with pytest.raises(DatasetWriteError) as exc_info:
        DatasetOutputs(str(tmp_path)).write(
            RoutedDatasets(("flats", "houses"), df), at_once=2
        )
    sc.setJobDescription(None)

    expected = [WriteResult("flats", 1, "the store is full"), WriteResult("houses", 2)]
    assert exc_info.value.results == expected and job_descriptions == ["nightly"] * 2
    assert sorted(pq.read_table(tmp_path / "houses")["id"].to_pylist()) == [1, 2]
