"""Path utilities for any file system that the Spark session is configured to use."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local or remote file or directory, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def with_suffix(self, suffix: str) -> Location:
        """Return a sibling location with `suffix` appended to the name."""
        return Location(self.spark, self.path.rstrip("/") + suffix)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def modified(self) -> float | None:
        """Return the file system's modification time in epoch seconds, or None if missing."""
        statuses = self._file_system.globStatus(self._hadoop_path)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def glob(self, pattern: str) -> list[Location]:
        """Return matching paths under this directory, or an empty list if it is missing."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def write_bytes(self, content: bytes) -> None:
        """Create or replace a small file, such as a marker."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any]:
        """Parse a small JSON file, returning an empty dict if it is missing."""
        if not self.exists():
            return {}
        stream = self._unchecked_file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict[str, Any]) -> None:
        """Atomically create or replace a small JSON file, so readers never see a partial write."""
        temp_dir = ScratchFolder(self._parent)
        (temp_dir / self.name).write_bytes(
            f"{json.dumps(content, indent=2)}\n".encode()
        )
        (temp_dir / self.name).install_as(self)
        temp_dir.discard()

    def install_as(self, target: Location) -> None:
        """Atomically rename this fully written file to `target`, replacing any existing file.

        Safe to retry after an interruption as long as the source file still exists.
        """
        fs = self._unchecked_file_system
        fs.mkdirs(target._hadoop_path.getParent())
        if self._is_local and self._checksum.exists():
            fs.rename(self._checksum._hadoop_path, target._checksum._hadoop_path)
        if not fs.rename(self._hadoop_path, target._hadoop_path):
            # HDFS requires an explicit OVERWRITE option to replace an existing file.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(self._hadoop_path, target._hadoop_path, options)

    @property
    def _parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @cached_property
    def _checksum(self) -> Location:
        """The hidden checksum sidecar file that Hadoop writes on local file systems."""
        return self._parent / f".{self.name}.crc"

    @cached_property
    def _is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    @cached_property
    def _unchecked_file_system(self) -> JavaObject:
        return (
            self._file_system.getRawFileSystem()
            if self._is_local
            else self._file_system
        )

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Location):
    """A directory owned by the current run, and the only kind of location that can be deleted.

    The name is unique by default. Pass a fixed `name` only if the run is about to overwrite it.
    """

    def __init__(self, parent: Location, name: str | None = None) -> None:
        super().__init__(parent.spark, (parent / (name or uuid.uuid4().hex)).path)

    def discard(self, *markers: str) -> None:
        """Delete the directory, removing the given completion markers first."""
        for location in (*[self / marker for marker in markers], self):
            self._file_system.delete(location._hadoop_path, True)
