"""File utilities that work on any file system Spark is configured for."""

import time
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.getFileStatus(self._path(path)).isFile()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def age(self, path: str) -> timedelta:
        """Return the time since a file or directory was last modified."""
        modified_at = (
            self._system.getFileStatus(self._path(path)).getModificationTime() / 1000
        )
        return timedelta(seconds=time.time() - modified_at)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new text file atomically."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"cannot publish {path}")
            )
