"""List directories and manage small control files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory accessed through the Spark session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, uri: str) -> bool:
        """Return whether ``uri`` is this location or a path under it."""
        other = self._java("org.apache.hadoop.fs.Path")(
            self._java("java.net.URI")(uri)
        ).toString()
        return f"{other}/".startswith(
            self._fs.makeQualified(self._path).toString() + "/"
        )

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return (
            self._fs.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def mark_complete(self) -> None:
        """Write a ``_SUCCESS`` marker that records the directory's size."""
        size = self.size()
        (self / SUCCESS_MARKER).write_text(f"{size} bytes\n")

    def bytes_lost(self) -> int:
        """Return the number of bytes lost since ``mark_complete``, or 0 if no size was recorded."""
        marker = self / SUCCESS_MARKER
        has_marker = self.is_folder() and marker.exists()
        size_match = has_marker and re.match(r"(\d+) bytes", marker.read_text())
        return (
            max(int(size_match[1]) + marker.size() - self.size(), 0)
            if size_match
            else 0
        )

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file, stripping any byte order mark."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file in this directory so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(text)
        temp_file.rename(self / name)

    def rename(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_temporary_child(self) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self / uuid.uuid4().hex
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def tentative_child(self, name: str) -> Iterator[Location]:
        """Create a subdirectory that is deleted if the block raises or leaves it empty."""
        child, should_keep = self / name, False
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        try:
            yield child
            should_keep = bool(child.names())
        finally:
            if not should_keep:
                self._fs.delete(child._path, True)

    @contextmanager
    def staging_child(self) -> Iterator[Location]:
        """Create a hidden staging subdirectory that is deleted when the block exits."""
        child = self / f"_temporary-{uuid.uuid4().hex}"
        child.make_folder()
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)
