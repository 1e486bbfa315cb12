"""Choose the number of output files for a dataset."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, lit

MEGABYTE = 1024 * 1024


@dataclass(frozen=True)
class FileSizing:
    """Derives the file count from the row count: one per full ``file_bytes``, and at least one."""

    row_bytes: int = 1024
    file_bytes: int = 128 * MEGABYTE

    @property
    def rows_per_file(self) -> int:
        return max(1, self.file_bytes // self.row_bytes)

    def files(self, row_count: int) -> int:
        return max(1, row_count // self.rows_per_file)

    def files_column(self, row_count: Column) -> Column:
        """Return :meth:`files` as a column expression."""
        return greatest(lit(1), floor(row_count / self.rows_per_file))

    def megabytes_column(self, row_count: Column) -> Column:
        return row_count * (self.row_bytes / MEGABYTE)


DEFAULT_SIZING = FileSizing()
