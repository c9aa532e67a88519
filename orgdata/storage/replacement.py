"""Crash-safe overwrites that keep output usable if a job fails midway."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orgdata.storage.files import Location

_NEW, _OLD = "-new", "-old"


class ReplaceableFolder:
    """A folder that is overwritten by staging new content and swapping it in with two renames.

    Staged and previous versions are stored in the sibling ``_<name>.versions``, and their cleanup
    is left to the storage retention policy. Opening the folder rolls back an interrupted swap.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        parent, separator, name = path.rstrip("/").rpartition("/")
        self._folder = Location(spark, path)
        # Spark readers skip names that start with an underscore unless they contain an equals sign.
        hidden_name = f"_{name}.versions".replace("=", "%3D")
        self._versions = Location(spark, parent + separator + hidden_name)
        self._restore()

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path that replaces the folder if the block exits without error."""
        version = f"{self._last_version() + 1:010d}"
        staging_folder = self._versions / (version + _NEW)
        yield staging_folder.path
        try:
            if self._folder.exists():
                self._folder.rename(self._versions / (version + _OLD))
            staging_folder.rename(self._folder)
        finally:
            self._restore()

    def _last_version(self) -> int:
        return max(
            (int(name.split("-")[0]) for name in self._versions.names()), default=0
        )

    def _restore(self) -> None:
        new, old = (
            self._versions / f"{self._last_version():010d}{suffix}"
            for suffix in (_NEW, _OLD)
        )
        if new.exists() and old.exists() and not self._folder.exists():
            old.rename(self._folder)
