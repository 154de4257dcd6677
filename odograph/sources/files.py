"""File utilities for any Hadoop-compatible file system, such as HDFS or S3."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this path, or the file or directory `name` under it, exists."""
        return self._files.exists(self._at(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at()).toString()

    def parent_and_name(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's base name."""
        parent, _, name = self.qualified().rpartition("/")
        return Folder(self._spark, parent), name

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in this directory or `subfolder`; empty if it is missing."""
        dir_path = self._at(subfolder)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(dir_path)
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a new JSON file atomically by renaming a hidden temporary file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class Journal(Folder):
    """A small versioned JSON value, stored as an append-only log of numbered files."""

    def latest(self, default: Any) -> Any:
        """Return the latest entry, or `default` if the journal is empty."""
        names = self._entries()
        return self.read_json(names[-1]) if names else default

    def add(self, content: Any, version: int | None = None) -> None:
        """Write an entry as the next version, or as `version`, which must not exist yet."""
        if version is None:
            version = int(max(self._entries(), default="0").removesuffix(".json")) + 1
        self.create_json(f"{version:010d}.json", content)

    def _entries(self) -> list[str]:
        return [name for name in self.names() if name.endswith(".json")]


class ManagedFolder(Folder):
    """A directory created by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._at())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._at(), True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._at())
