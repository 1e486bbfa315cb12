"""Shared fixtures for the Spark session, input table directories and fault injection."""

import os
from pathlib import Path

import pytest

from floorsift.session import build_session
from floorsift.storage import Storage
from tests.support.awkward import generate_edge_case_tables
from tests.support.buckets import FaultInjectingFolder
from tests.support.stops import SimulatedCrash
from tests.support.tables import write_tables

# Test inputs are too small to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "floorsift-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Code must not rely on _SUCCESS markers, which clusters often disable.
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def watch(monkeypatch, tmp_path_factory):
    """Route tasks' bucket access through a file system that records reads and injects faults."""

    def patch_storage(location: str, **faults: tuple[int, int]) -> FaultInjectingFolder:
        read_log_path = str(tmp_path_factory.mktemp("journal") / "reads")
        faults_by_file = {f"{name}.csv": fault for name, fault in faults.items()}
        folder = FaultInjectingFolder(
            f"file:{location}", journal=read_log_path, faults=faults_by_file
        )
        monkeypatch.setattr(Storage, "for_tasks", lambda *_: folder)
        return folder

    return patch_storage


@pytest.fixture
def stop_at(monkeypatch):
    """Patch a function to raise ``SimulatedCrash`` on its nth call; other calls run normally."""

    def inject_crash(target: object, name: str, call: int) -> None:
        original = getattr(target, name)
        call_counter = iter(range(1, 10**6))

        def wrapper(*args, **kwargs):
            if next(call_counter) == call:
                raise SimulatedCrash
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    return inject_crash
