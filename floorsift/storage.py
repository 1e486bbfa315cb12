"""Folder-level operations on any file system that Spark can access."""

import re
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from floorsift.stores import (
    OBJECT_STORE_SCHEMES,
    FolderConfig,
    build_object_store_config,
)


def join(folder: str, *segments: str) -> str:
    """Join path ``segments`` onto ``folder``, skipping empty ones."""
    return "/".join([folder.rstrip("/"), *filter(None, segments)])


def escape_globs(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wraps the Hadoop FileSystem API with the session's credentials and default file system.

    Uses a snapshot of the settings that Spark's readers and writers see at construction time: the
    cluster's Hadoop configuration plus any overrides from ``spark.conf.set``.
    """

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, percent-encoded as in Spark's file metadata."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toUri().toString()

    def for_tasks(self, path: str) -> FolderConfig:
        """Build the config tasks use to open a folder with the session's endpoint and credentials."""
        hadoop_path = self._path_class(path)
        has_object_store_scheme = (
            hadoop_path.toUri().getScheme() in OBJECT_STORE_SCHEMES
        )
        uri = (
            hadoop_path.toUri().toString()
            if has_object_store_scheme
            else self.uri(path)
        )
        scheme = urlsplit(uri).scheme
        if scheme in OBJECT_STORE_SCHEMES:
            return build_object_store_config(uri, self._first_setting)
        if scheme == "viewfs":
            return self.for_tasks(self._behind_mount(hadoop_path))
        if scheme == "hdfs":
            return FolderConfig(
                uri, dict(self._settings.getValByRegex(r"^(dfs|hadoop|ipc)\."))
            )
        return FolderConfig(uri)

    def _first_setting(self, *keys: str) -> str | None:
        """Return the first non-empty setting. ``getPassword`` also checks credential providers."""
        values = (
            "".join(self._settings.getPassword(key) or ()).strip() for key in keys
        )
        return next(filter(None, values), None)

    def _behind_mount(self, hadoop_path) -> str:
        """Resolve a path through the ViewFs mount table. The path need not exist yet."""
        file_system = hadoop_path.getFileSystem(self._settings)
        if file_system.exists(hadoop_path):
            return file_system.resolvePath(hadoop_path).toString()
        return join(self._behind_mount(hadoop_path.getParent()), hadoop_path.getName())

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def folders(self, path: str) -> list[str]:
        """Return sorted folder names directly under ``path``, or an empty list if it is missing."""
        return self._children(path, folders=True)

    def files(self, path: str) -> list[str]:
        """Like :meth:`folders`, but for files. Use only on the library's own small folders."""
        return self._children(path, folders=False)

    def _children(self, path: str, folders: bool) -> list[str]:
        file_system, hadoop_path = self._resolve(path)
        if not file_system.exists(hadoop_path):
            return []
        entries = file_system.listStatus(hadoop_path)
        return sorted(
            e.getPath().getName() for e in entries if e.isDirectory() == folders
        )

    def make_folder(self, path: str) -> None:
        file_system, hadoop_path = self._resolve(path)
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"cannot create the folder {path}")

    def touch(self, path: str) -> None:
        """Create an empty file unless it exists."""
        file_system, hadoop_path = self._resolve(path)
        file_system.createNewFile(hadoop_path)

    def create_text(self, path: str, text: str) -> None:
        """Write a small temporary file, then rename it to ``path``, which must not exist yet."""
        folder, _, name = path.rpartition("/")
        temp_path = join(folder, f"_{name}.{uuid.uuid4().hex}.draft")
        file_system, hadoop_path = self._resolve(temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        file_system, source_path = self._resolve(source)
        target_path = self._path_class(target)
        if file_system.exists(target_path):
            raise FileExistsError(target)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")

    def delete(self, path: str) -> None:
        """Recursively delete a folder. Use only on scratch space that this process created."""
        file_system, hadoop_path = self._resolve(path)
        file_system.delete(hadoop_path, True)
