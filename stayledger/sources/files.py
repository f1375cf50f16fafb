"""File utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """A Hadoop file system wrapper that resolves paths relative to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(folder))
        self._system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(root_path).toString().rstrip("/")

    def location(self, path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self) -> dict[str, int]:
        """Recursively map the path of each non-hidden file under the root to its size in bytes."""
        file_sizes = {}
        folders = [self._hadoop_path(self.root)]
        while folders:
            for entry in self._system.listStatus(folders.pop()):
                path = entry.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if entry.isDirectory():
                    folders.append(path)
                else:
                    file_sizes[path.toString()] = entry.getLen()
        return file_sizes

    def make_folder(self, path: str) -> str:
        """Create a folder if it does not exist and return its full path."""
        self._system.mkdirs(self._path(path))
        return self.location(path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically."""
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.location(target))
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(
                f"could not move {self.location(source)} to {self.location(target)}"
            )

    def remove(self) -> None:
        """Delete the root immediately. Use only on folders that the application created."""
        self._system.delete(self._hadoop_path(self.root), True)

    def remove_at_exit(self) -> None:
        """Mark the root for deletion on exit. Use only on folders that the application created."""
        self._system.deleteOnExit(self._hadoop_path(self.root))

    def _path(self, path: str):
        return self._hadoop_path(self.location(path))
