"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for managing small files and folders on the file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path(path))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to ``folder``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(f"{folder}/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, raising ``OSError`` on failure."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def remove(self, path: str) -> None:
        """Delete a folder recursively. Only use this on a folder that the caller has just created."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        ):
            return True
        if not self._system.exists(target_path):
            raise OSError(f"Could not rename a finished draft to {path}.")
        return False
