"""Safely overwrite the output directory of a previous run."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orgdata.storage.files import Location
from orgdata.storage.replacement import ReplaceableFolder

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+="
)


def check_no_input_overwrite(
    input_dfs: Iterable[DataFrame], output_paths: list[str]
) -> None:
    """Raise if writing to any output path would overwrite the job's input files."""
    for df in input_dfs:
        sample_files = {
            file.rpartition("/")[0]: file for file in df.inputFiles()
        }.values()
        for path in output_paths:
            if any(map(Location(df.sparkSession, path).holds, sample_files)):
                raise FileExistsError(
                    f"{path} is also input of this job; give another output"
                )


def find_unexpected_files(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names under ``path`` that do not look like Spark output."""
    return [
        name
        for name in Location(spark, path).names()
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]


def check_no_unexpected_files(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, to guard against a mistyped path."""
    if unexpected := find_unexpected_files(spark, path):
        raise FileExistsError(
            f"{path} holds more than earlier output, such as {unexpected[0]!r}"
        )


@contextmanager
def staged_overwrite(path: str, rows: DataFrame) -> Iterator[str]:
    """Yield an empty or nonexistent directory whose contents will be published at ``path``.

    Previous output stays in place until the block succeeds, and is then kept as a backup.
    """
    spark = rows.sparkSession
    output_dir = ReplaceableFolder(spark, path)
    if not Location(spark, path).names():
        yield path
        return
    check_no_unexpected_files(spark, path)
    check_no_input_overwrite([rows], [path])
    with output_dir.draft() as staging_path:
        yield staging_path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with staged_overwrite(path, rows) as output_path:
        rows.write.parquet(output_path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
