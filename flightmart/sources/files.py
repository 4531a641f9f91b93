"""Lightweight file operations for any file system supported by the cluster's Hadoop configuration."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers that expand globs match the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileSystemClient:
    """Client for the Hadoop file system at ``location``. Intended for metadata and small files, not table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority, for use by other applications."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return the file's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._system.getFileStatus(self._path(path)).getModificationTime() / 1000,
            UTC,
        )

    def read(self, path: str, limit: int = 2**31 - 1) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        return self.read(path).decode()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically, raising if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising if the target already exists."""
        if self._system.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], None]]:
        """Create a directory in ``parent`` that is deleted when Spark exits. Return its path and a cleanup callback."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._system.delete(hadoop_path, True)
            self._system.cancelDeleteOnExit(hadoop_path)

        return temp_dir, cleanup
