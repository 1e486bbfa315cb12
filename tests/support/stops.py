"""Helpers to simulate a job crash at a given step and detect which files changed."""

from pathlib import Path


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def snapshot_parquet_files(folder: Path) -> dict[Path, tuple[int, int]]:
    """Map every Parquet file, including hidden ones, to its inode and modification time."""
    return {
        p: (p.stat().st_ino, p.stat().st_mtime_ns) for p in folder.rglob("*.parquet")
    }
