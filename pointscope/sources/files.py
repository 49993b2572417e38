"""Directory operations for local file systems, HDFS and object stores."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use in a Python task."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if not re.match(r"[a-z][a-z0-9+.-]*:/", path):
        raise ValueError(f"{path!r} names no file system; pass Folder.qualified()")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path, interpreted as a glob, has any matches."""
        return bool(self._fs.globStatus(self._hadoop_path(self.path)))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).depth()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._hadoop_path(f"{self.path}/{name}"), False).close()


class OwnedFolder(Folder):
    """A directory to be created by this process. The library only deletes directories it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._hadoop_path(self.path)):
            raise FileExistsError(f"{path} exists already")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._fs.delete(self._hadoop_path(self.path), True)


class TempFolder(OwnedFolder):
    """A randomly named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/pointscope-{uuid.uuid4().hex}")
        self.path = self.qualified()
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))

    def new_path(self) -> str:
        """Return a new, unique path inside the directory."""
        return f"{self.path}/{uuid.uuid4().hex}"
