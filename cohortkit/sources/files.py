"""File utilities built on the Hadoop FileSystem API, supporting any location Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def canonical(self, path: str) -> str:
        """Return the normalized, fully qualified form of a path."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def versions(self, path: str) -> list[tuple[str, int, int]]:
        """Recursively list the path, modification time and size of each file at or under a path."""
        pending_paths = [self._path(path)] if self.exists(path) else []
        files = []
        while pending_paths:
            for status in self._fs.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    file_path = status.getPath().toString()
                    files.append(
                        (file_path, status.getModificationTime(), status.getLen())
                    )
        return sorted(files)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on exit. Raise ``OSError`` if it already exists."""
        if self.exists(path) or not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create a new folder {path}")
        self._fs.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a directory before exit, only if :meth:`make_temporary_folder` created it."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)
