"""Local buckets of synthetic CSV files, and a file system that logs reads and injects faults."""

import io
import os
import sys
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from floorsift.stores import FolderConfig

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = "uprn,property_type,total_floor_area,total_floor_area_known,district\n"
SAMPLE_HOMES_CSV = (
    HEADER
    + "012,flat,90,1,007\n012,house,95,1,007\n13,house,120,0,a/b\n14,flat,44,1,007\n"
)


def make_bucket(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for key, body in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(folder)


def collect_statuses(files_df: DataFrame) -> dict[str, str]:
    return dict(files_df.select("object_key", "status").collect())


@dataclass(frozen=True)
class FaultInjectingFolder(FolderConfig):
    """A local folder that logs every read to the ``journal`` file and can inject read failures.

    ``faults`` maps a file name to the offset from which reads fail and the number of failures.
    """

    journal: str = ""
    faults: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def open(self):
        file_system, root = FolderConfig(self.uri).open()
        return _FaultInjectingFileSystem(file_system, self), root

    def reads(self) -> list[tuple[str, int]]:
        """Return the file name and length of each logged read. Failed reads have length -1."""
        lines = (
            Path(self.journal).read_text().splitlines()
            if os.path.exists(self.journal)
            else []
        )
        return [
            (name, int(length)) for name, length in (line.split("\t") for line in lines)
        ]

    def bytes_read(self) -> Counter:
        totals = Counter()
        for name, length in self.reads():
            totals[name] += max(length, 0)
        return totals


class _FaultInjectingFileSystem:
    def __init__(self, delegate, folder: FaultInjectingFolder):
        self.type_name = delegate.type_name
        self.get_file_info = delegate.get_file_info
        self._folder = folder

    def open_input_file(self, path: str, **_):
        return pa.PythonFile(_FaultInjectingFile(path, self._folder), "r")

    open_input_stream = open_input_file


class _FaultInjectingFile(io.FileIO):
    def __init__(self, path: str, folder: FaultInjectingFolder):
        super().__init__(path)
        self._folder = folder

    def read(self, length: int = -1) -> bytes:
        name = os.path.basename(self.name)
        offset = self.tell()
        fault_offset, max_failures = self._folder.faults.get(name, (0, 0))
        should_fail = (
            max_failures
            and offset >= fault_offset
            and self._folder.reads().count((name, -1)) < max_failures
        )
        data = super().read(length)
        with open(self._folder.journal, "a") as journal:
            journal.write(f"{name}\t{-1 if should_fail else len(data)}\n")
        if should_fail:
            raise OSError("the connection was reset")
        return data
