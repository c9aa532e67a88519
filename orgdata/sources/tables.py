"""Batch and streaming readers for an organisation's input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orgdata.sources.schemas import SCHEMAS
from orgdata.storage.files import Location


class Tables:
    """Expose the tables in ``SCHEMAS`` as attributes, such as ``tables.units``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    ``paths`` holds the locations of tables read directly from Parquet without transformation.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        paths: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.paths = dict(paths or {})
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Load tables from ``<folder>/<name>.parquet`` using their declared schemas."""

        def read_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
            return _drop_partition_columns(df, name)

        return cls(
            spark, read_table, {name: table_path(folder, name) for name in SCHEMAS}
        )

    def replace(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        paths = {name: path for name, path in self.paths.items() if name not in tables}
        return Tables(
            self.spark,
            lambda name: tables[name] if name in tables else self[name],
            paths,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, from a single file or a directory receiving new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = Location(spark, table_path(folder, name))
    if not table.exists():
        raise FileNotFoundError(table.path)
    # The streaming file source requires a directory or glob, so match a single file with a glob.
    df = reader.parquet(
        table.path if table.is_folder() else table_path(folder, f"{{{name}}}")
    )
    return _drop_partition_columns(df, name)


def _drop_partition_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop undeclared partition columns, which Spark infers from ``key=value`` directories."""
    return df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)
