"""Read byte ranges of listed CSV files on the executors, as blocks of complete records.

Each byte is fetched once. The data is validated as UTF-8 and split at record boundaries as it is
read; field parsing is left to Spark. Errors are recorded in the split's status row and do not
affect other files.

A *split* (or *part*) owns the records that start after its first byte, up to and including the next
split's first byte. In multiline mode, finding the first record requires knowing whether the split
starts inside a quoted field. A split can speculate from its first bytes and report its quote count,
so that the guess can be validated afterwards (Ge et al., "Speculative Distributed CSV Data Parsing
for Big Data Analytics", 2019).
"""

import codecs
import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from floorsift.sources.objects import LOADED
from floorsift.sources.pages import get_file_version
from floorsift.sources.retry import RetryPolicy
from floorsift.stores import FolderConfig

# Error statuses in priority order. If a file's splits fail in several ways, the first match is used.
ERROR_STATUSES = ("vanished", "changed", "io_error", "not_utf8", "malformed")

BLOCKS_DDL = (
    "object_key string, start long, header string, records array<string>, "
    "status string, error string, record_count long, guess boolean, quotes long"
)
_BLOCKS_SCHEMA = pa.schema(
    {"object_key": pa.string(), "start": pa.int64(), "header": pa.string()}
    | {"status": pa.string(), "error": pa.string(), "record_count": pa.int64()}
    | {"guess": pa.bool_(), "quotes": pa.int64()}
)
_MEGABYTE = 1024 * 1024
_ROWS_PER_BATCH = 2000
# Matches a record in which every quote opens a field, closes it, or is escaped by doubling.
_RECORD_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"(?![^,\r\n]))*+\n'
# Matches a byte that can be adjacent to a quote only inside a quoted field.
_QUOTED_TEXT_PATTERN = re.compile(rb'[^,\n"](?=")|(?<=")[^,\r\n"]')


@dataclass(frozen=True)
class CsvReadOptions:
    """Options for reading CSV files.

    Attributes:
        multiline: whether quoted fields may contain line breaks. If so, a stray or unclosed quote
            marks the file as ``malformed``, since later records cannot be trusted. Otherwise each
            line is a record, and such a quote affects only that line.
        retry: retry policy for failed requests. Once exhausted, the file is marked ``io_error``.
        max_record_bytes: maximum record size, which bounds task memory. A longer record marks the
            file as ``malformed``.
        part_bytes: split size. Larger files are divided among tasks. Does not affect results.
        block_bytes: number of bytes a task fetches per request. Does not affect results.
    """

    multiline: bool = False
    retry: RetryPolicy = RetryPolicy()
    max_record_bytes: int = 64 * _MEGABYTE
    part_bytes: int = 128 * _MEGABYTE
    block_bytes: int = 4 * _MEGABYTE

    def __post_init__(self) -> None:
        if min(self.part_bytes, self.block_bytes) <= len(codecs.BOM_UTF8):
            raise ValueError("parts and blocks must be longer than a byte-order mark")

    @property
    def peek_bytes(self) -> int:
        """Initial read size when scanning outside a split for the header or the end of a record."""
        return max(self.part_bytes // 8192, 16)


class FileSplit(NamedTuple):
    """A listed file version and the start offset of one of its splits.

    ``in_quotes`` indicates whether that offset is inside a quoted field, or is None if unknown.
    A speculative split (one with ``guesses`` set) ignores it.
    """

    object_key: str
    size_bytes: int
    modified_at: int | None
    start: int
    in_quotes: bool | None = False
    guesses: bool = False


@dataclass
class _QuoteState:
    """Tracks whether a split is assumed to start inside quotes, and its running quote count."""

    guess: bool | None = None
    quotes: int = 0


class UnreadableFileError(Exception):
    """Raised for an unusable file, with a status from ``ERROR_STATUSES`` and an error message."""


def read_parts(
    batches: Iterator[pa.RecordBatch],
    folder: FolderConfig,
    reading: CsvReadOptions,
    with_records: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCKS_DDL`` batches with each split's ``records`` blocks, then its status row.

    A split can fail after some of its blocks have been emitted, so only the status rows determine
    which records are valid.
    """
    rows, blocks, batch_bytes = [], [], 0
    for file in _iter_files(batches, folder, reading):
        for row, records in _read_split(file, with_records):
            rows.append(
                {"object_key": file.part.object_key, "start": file.part.start} | row
            )
            blocks.append(records)
            batch_bytes += records.nbytes + len(row["header"] or "")
            if batch_bytes >= reading.block_bytes or len(rows) == _ROWS_PER_BATCH:
                yield _to_record_batch(rows, blocks)
                rows, blocks, batch_bytes = [], [], 0
    if rows:
        yield _to_record_batch(rows, blocks)


def count_quotes(
    batches: Iterator[pa.RecordBatch], folder: FolderConfig, reading: CsvReadOptions
) -> Iterator[pa.RecordBatch]:
    """Add each split's quote count as ``quotes``: 0 for a file's last split, null if unreadable."""

    def count_split_quotes(file: _RetryingFile) -> int | None:
        start = file.part.start
        end = file.part.start + reading.part_bytes
        offsets = (
            range(start, end, reading.block_bytes) if end < file.part.size_bytes else ()
        )
        try:
            return sum(
                file.read(offset, end - offset).count(b'"') for offset in offsets
            )
        except (UnreadableFileError, OSError, pa.ArrowInvalid):
            return None

    for batch in batches:
        quote_counts = [
            count_split_quotes(file) for file in _iter_files([batch], folder, reading)
        ]
        yield batch.append_column("quotes", pa.array(quote_counts, pa.int64()))


class _RetryingFile:
    """File reader for a split that retries failed reads from the same offset with a new handle."""

    def __init__(
        self,
        file_system: FileSystem,
        path: str,
        part: FileSplit,
        reading: CsvReadOptions,
    ):
        self._file_system = file_system
        self._path = path
        self._handle = None
        self.part, self.reading = part, reading

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes from ``offset``, capped at one block and the listed file size."""
        length = min(length, self.reading.block_bytes, self.part.size_bytes - offset)

        def read_range() -> bytes:
            handle, self._handle = self._handle, None
            handle = handle or self._file_system.open_input_file(self._path)
            data = handle.read_at(length, offset)
            if len(data) < length:
                self.confirm_version()
                raise OSError(f"got {len(data)} of {length} bytes from byte {offset}")
            self._handle = handle
            return data

        return self.reading.retry.call(read_range)

    def confirm_version(self) -> None:
        """Raise :class:`UnreadableFileError` unless the file's size and mtime match the listing."""
        info = self.reading.retry.call(
            lambda: self._file_system.get_file_info(self._path)
        )
        if not info.is_file:
            raise UnreadableFileError("vanished", "it was removed after it was listed")
        if get_file_version(info) != (self.part.size_bytes, self.part.modified_at):
            raise UnreadableFileError(
                "changed", "it was written again after it was listed"
            )

    def close(self) -> None:
        self._handle = None


def _iter_files(
    batches: Iterator[pa.RecordBatch], folder: FolderConfig, reading: CsvReadOptions
) -> Iterator[_RetryingFile]:
    file_system, root = folder.open()
    for batch in batches:
        modified_times = batch["modified_at"].cast(pa.int64()).to_pylist()
        for row, modified_at in zip(
            batch.drop_columns("modified_at").to_pylist(), modified_times
        ):
            part = FileSplit(**row, modified_at=modified_at)
            path = f"{root}/{part.object_key}"
            with closing(_RetryingFile(file_system, path, part, reading)) as file:
                yield file


def _read_split(
    file: _RetryingFile, with_records: bool
) -> Iterator[tuple[dict, pa.Array]]:
    status_row = {"header": None, "status": LOADED, "error": None, "record_count": 0}
    quote_state = _QuoteState()
    try:
        try:
            status_row["header"] = _read_preceding_header(file)
            for records in _iter_record_blocks(
                file, file.part, file.reading, quote_state
            ):
                if status_row["header"] is None:
                    status_row["header"], records = records[0].as_py(), records[1:]
                status_row["record_count"] += len(records)
                if with_records and len(records):
                    yield {"header": status_row["header"]}, records
        finally:
            # A version change overrides any other error, and invalidates even a successful read.
            file.confirm_version()
    except UnreadableFileError as error:
        status_row["status"], status_row["error"] = error.args
    except (OSError, pa.ArrowInvalid) as io_error:
        status_row["status"], status_row["error"] = (
            "io_error",
            f"{type(io_error).__name__}: {io_error}",
        )
    else:
        status_row["quotes"] = quote_state.quotes
    yield status_row | {"guess": quote_state.guess}, pa.array([], pa.string())


def _read_preceding_header(file: _RetryingFile) -> str | None:
    """Return the header if it belongs to an earlier split, otherwise None."""
    if file.part.start == 0:
        return None
    header_options = replace(
        file.reading, part_bytes=file.part.start, block_bytes=file.reading.peek_bytes
    )
    blocks = _iter_record_blocks(
        file,
        file.part._replace(start=0, in_quotes=False),
        header_options,
        _QuoteState(),
    )
    return next((records[0].as_py() for records in blocks), None)


def _iter_record_blocks(
    file: _RetryingFile,
    part: FileSplit,
    reading: CsvReadOptions,
    quote_state: _QuoteState,
) -> Iterator[pa.Array]:
    """Yield non-empty blocks of the split's non-blank records, with line endings stripped."""
    if part.in_quotes is None:
        raise OSError(f"the bytes before byte {part.start} could not be read")
    # ``buffer`` starts at file position ``offset``, either mid-record or on a record boundary.
    buffer = b'"' * part.in_quotes
    offset = part.start - len(buffer)
    end = part.start + reading.part_bytes
    skip_first_record = part.start > 0
    while offset <= end and (position := offset + len(buffer)) < part.size_bytes:
        in_split_bytes = min(max(end - position, 0), reading.block_bytes)
        chunk = file.read(
            position, in_split_bytes + max(file.reading.peek_bytes, len(buffer))
        )
        if part.guesses:
            quote_state.quotes += chunk.count(b'"', 0, in_split_bytes)
            if skip_first_record and position == part.start:
                quote_state.guess = _starts_in_quotes(chunk)
                offset = part.start - quote_state.guess
                buffer = b'"' * quote_state.guess
        buffer += chunk
        if position == 0 and buffer.startswith(codecs.BOM_UTF8):
            offset = len(codecs.BOM_UTF8)
            buffer = buffer.removeprefix(codecs.BOM_UTF8)
        is_eof = offset + len(buffer) == part.size_bytes
        if is_eof and not buffer.endswith(b"\n"):
            buffer += b"\n"
        bounds = _find_record_boundaries(buffer, reading.multiline)
        bounds = bounds[: np.searchsorted(bounds, end - offset, "right") + 1]
        partial_record_bytes = (
            len(buffer) - bounds[-1] if offset + bounds[-1] <= end else 0
        )
        record_lengths = np.append(np.diff(bounds), partial_record_bytes)
        if record_lengths.max() > reading.max_record_bytes:
            error_offset = offset + bounds[record_lengths.argmax()]
            limit = reading.max_record_bytes
            raise UnreadableFileError(
                "malformed",
                f"the record at byte {error_offset} has no end in {limit} bytes",
            )
        if is_eof and partial_record_bytes:
            error_offset = offset + bounds[-1]
            raise UnreadableFileError(
                "malformed",
                f"the record at byte {error_offset} has a stray or unclosed quote",
            )
        if len(bounds) > 1:
            if len(
                records := _extract_non_blank_records(
                    buffer, bounds[skip_first_record:], offset
                )
            ):
                yield records
            offset = offset + int(bounds[-1])
            buffer = buffer[bounds[-1] :]
            skip_first_record = False


def _starts_in_quotes(block: bytes) -> bool:
    """Infer whether ``block`` starts inside a quoted field.

    The result is exact for a well-formed file if the block has a quote adjacent to field text.
    Without such a quote, it defaults to False.
    """
    first_quote = block.find(b'"')
    quoted_text_match = first_quote >= 0 and _QUOTED_TEXT_PATTERN.search(
        block, max(first_quote - 1, 0)
    )
    return (
        bool(quoted_text_match)
        and block.count(b'"', 0, quoted_text_match.start()) % 2 == 0
    )


def _find_record_boundaries(buffer: bytes, multiline: bool) -> np.ndarray:
    """Return 0 followed by the end offset of each complete record."""
    if not multiline:
        return np.append(
            0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord("\n")) + 1
        )
    records = filter(None, re.findall(rb"(%s)|(?s:.+)" % _RECORD_PATTERN, buffer))
    return np.append(0, np.cumsum(np.fromiter(map(len, records), np.int64)))


def _extract_non_blank_records(
    buffer: bytes, bounds: np.ndarray, offset: int
) -> pa.Array:
    try:
        str(memoryview(buffer)[bounds[0] : bounds[-1]], "utf-8")
    except UnicodeDecodeError as error:
        error_offset = offset + bounds[0] + error.start
        raise UnreadableFileError(
            "not_utf8", f"{error.reason} at byte {error_offset}"
        ) from None
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(buffer)]
    records = pc.ascii_rtrim(
        pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers), "\r\n"
    )
    return records.filter(
        pc.binary_length(pc.ascii_ltrim(records, " ")).cast(pa.bool_())
    )


def _to_record_batch(rows: list[dict], blocks: list[pa.Array]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, blocks)], dtype=np.int32)
    records = pa.ListArray.from_arrays(offsets, pa.concat_arrays(blocks))
    return pa.RecordBatch.from_pylist(rows, _BLOCKS_SCHEMA).add_column(
        3, "records", records
    )
