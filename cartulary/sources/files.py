"""I/O for small control files on any Hadoop-compatible file system."""

import uuid
from threading import Lock

from pyspark.sql import SparkSession

# Unlike on HDFS, a local rename overwrites its target, so serialize renames across threads.
_rename_lock = Lock()


class HadoopFileSystem:
    """Thin wrapper for Hadoop file operations that DataFrame readers and writers do not expose."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def subfolders(self, folder: str) -> list[str]:
        """List the immediate subdirectories, sorted by name."""
        dir_statuses = (
            status
            for status in self._system.listStatus(self._path(folder))
            if status.isDirectory()
        )
        return sorted(status.getPath().toString() for status in dir_statuses)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            if self.exists(path) or not self._system.rename(
                temp_path, self._path(path)
            ):
                error_cls = FileExistsError if self.exists(path) else OSError
                raise error_cls(
                    f"{path} could not be created; another writer may have been first."
                )
