"""Paginated storage listing within a task, deferring work that other tasks can run in parallel.

- Mounted file systems stream a folder's file names. Fetching metadata for each is the slow part,
  so names beyond the first page are deferred.
- S3 lists keys in order from any start key, so after a few pages the remainder is split into key
  ranges. This requires boto3 on the executors, since Arrow cannot resume a listing.
- Other stores return a folder's entire listing at once, which is then split into pages.
"""

import os
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from importlib import import_module
from importlib.util import find_spec
from itertools import islice, pairwise
from typing import NamedTuple

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

from floorsift.stores import S3_SCHEMES, FolderConfig

FOLDER = "folder"
NAME = "name"
KEY_RANGE = "key_range"
# Number of pages a task lists from a key range before splitting the remainder into subranges.
PAGES_PER_RANGE = 16


class ListingEntry(NamedTuple):
    """A file with its version, or a pending work item whose type is given by ``todo``.

    A work item is a folder to list, a name to look up, or a key range from ``object_key``
    (exclusive) to ``last_key`` (inclusive). ``modified_at`` is in microseconds since the epoch.
    """

    object_key: str
    size_bytes: int | None = None
    modified_at: int | None = None
    todo: str | None = None
    last_key: str | None = None


Pages = Iterator[list[ListingEntry]]


def get_file_version(info: FileInfo) -> tuple[int, int | None]:
    """Return a file's size in bytes and modification time in microseconds, as used in listings."""
    return info.size, None if info.mtime_ns is None else info.mtime_ns // 1000


def create_pager(folder: FolderConfig, page_size: int) -> "Pager":
    """Create the pager that allows the most parallelism for the folder's storage backend."""
    file_system, root = folder.open()
    if file_system.type_name == "local":
        return MountPager(file_system, root, page_size)
    if (
        folder.scheme in S3_SCHEMES
        and (client := _create_s3_client(folder)) is not None
    ):
        return KeyRangePager(file_system, root, page_size, client)
    return Pager(file_system, root, page_size)


class Pager:
    """Lists entries under ``root`` through Arrow, in pages of at most ``page_size``."""

    def __init__(self, file_system: FileSystem, root: str, page_size: int):
        self.file_system = file_system
        self.root = root
        self.page_entries = page_size

    def open(self, pending_entry: ListingEntry) -> Pages:
        """Yield a folder's contents in pages. A missing folder is treated as empty."""
        selector = FileSelector(
            self._path(pending_entry.object_key), allow_not_found=True
        )
        yield from map(
            self._entries, self._in_pages(self.file_system.get_file_info(selector))
        )

    def look_up(self, keys: Iterable[str]) -> Pages:
        """Fetch metadata for ``keys`` and yield the matching files and folders in pages."""
        for page in self._in_pages(keys):
            yield self._entries(
                self.file_system.get_file_info(list(map(self._path, page)))
            )

    def _entries(self, file_infos: Iterable[FileInfo]) -> list[ListingEntry]:
        keyed_infos = ((info.path[len(self.root) + 1 :], info) for info in file_infos)
        return [
            (
                ListingEntry(key, *get_file_version(info))
                if info.is_file
                else ListingEntry(key, todo=FOLDER)
            )
            for key, info in keyed_infos
            if info.type in (FileType.File, FileType.Directory)
        ]

    def _in_pages(self, items: Iterable) -> Iterator[list]:
        iterator = iter(items)
        return iter(lambda: list(islice(iterator, self.page_entries)), [])

    def _path(self, key: str) -> str:
        return f"{self.root}/{key}" if key else self.root


class MountPager(Pager):
    """Streams the names in a mounted folder, fetching metadata only for the first page."""

    def open(self, pending_entry: ListingEntry) -> Pages:
        try:
            children = os.scandir(self._path(pending_entry.object_key))
        except FileNotFoundError:
            return
        with children:
            keys = (
                posixpath.join(pending_entry.object_key, child.name)
                for child in children
            )
            yield from self.look_up(islice(keys, self.page_entries))
            yield from self._in_pages(ListingEntry(key, todo=NAME) for key in keys)


class KeyRangePager(Pager):
    """Lists S3 by key range rather than by folder, so flat buckets parallelize equally well."""

    def __init__(self, file_system: FileSystem, root: str, page_size: int, client):
        super().__init__(file_system, root, page_size)
        self._client = client
        self._bucket, _, self._prefix = f"{root}/".partition("/")

    def open(self, pending_entry: ListingEntry) -> Pages:
        """Yield a key range's first pages, then the rest as subranges. The root is one range."""
        seen_keys = []
        pagination_args = {"StartAfter": self._prefix + pending_entry.object_key}
        while len(seen_keys) < PAGES_PER_RANGE * self.page_entries:
            response = self._client.list_objects_v2(
                Bucket=self._bucket,
                Prefix=self._prefix,
                MaxKeys=self.page_entries,
                **pagination_args,
            )
            entries = list(map(self._entry, response.get("Contents", ())))
            page = [
                e
                for e in entries
                if pending_entry.last_key is None
                or e.object_key <= pending_entry.last_key
            ]
            yield [entry for entry in page if posixpath.basename(entry.object_key)]
            if len(page) < len(entries) or not response["IsTruncated"]:
                return
            seen_keys += [entry.object_key for entry in page]
            pagination_args = {"ContinuationToken": response["NextContinuationToken"]}
        bounds = [
            seen_keys[-1],
            *compute_split_points(seen_keys, pending_entry.last_key),
            pending_entry.last_key,
        ]
        subranges = (
            ListingEntry(lower, todo=KEY_RANGE, last_key=upper)
            for lower, upper in pairwise(bounds)
        )
        yield from self._in_pages(subranges)

    def _entry(self, s3_object: dict) -> ListingEntry:
        # Truncate to whole seconds so the timestamp matches the one a single-object request returns.
        seconds = int(s3_object["LastModified"].timestamp())
        return ListingEntry(
            s3_object["Key"].removeprefix(self._prefix),
            s3_object["Size"],
            seconds * 10**6,
        )


def compute_split_points(seen_keys: Sequence[str], last_key: str | None) -> list[str]:
    """Return sorted split points for the key range after ``seen_keys``, up to ``last_key``.

    Later keys are expected to diverge at or before the first position where the seen keys differ.
    Split points are fine-grained at that position and the preceding one, with a single split at
    each earlier position. A poor split point costs one extra request but never drops a key.
    """
    last_seen_key = seen_keys[-1]
    prefix_length = len(posixpath.commonprefix([seen_keys[0], seen_keys[-1]]))
    alphabet = {
        char for key in seen_keys for char in key[prefix_length : prefix_length + 3]
    }
    candidates = {
        last_seen_key[:i] + char
        for i in (prefix_length, max(prefix_length - 1, 0))
        for char in alphabet
    }
    candidates |= {last_seen_key[:i] + "~" for i in range(1, prefix_length + 1)}
    return sorted(
        point
        for point in candidates
        if last_seen_key < point and (last_key is None or point < last_key)
    )


def _create_s3_client(folder: FolderConfig):
    """Create a boto3 client from the folder's settings.

    Return None if boto3 is not installed or the settings use a role, anonymous access or a proxy.
    """
    settings = folder.settings
    if find_spec("boto3") is None or settings.keys() & {
        "role_arn",
        "anonymous",
        "proxy_options",
    }:
        return None
    endpoint = settings.get("endpoint_override")
    if endpoint and "://" not in endpoint:
        endpoint = f"{settings.get('scheme', 'https')}://{endpoint}"
    return import_module("boto3").client(
        "s3",
        endpoint_url=endpoint,
        region_name=settings.get("region"),
        aws_access_key_id=settings.get("access_key"),
        aws_secret_access_key=settings.get("secret_key"),
        aws_session_token=settings.get("session_token"),
    )
