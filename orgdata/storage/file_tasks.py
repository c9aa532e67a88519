"""File operations that Spark does not provide natively, distributed as Spark tasks."""

from __future__ import annotations

import codecs
import posixpath
import shutil
import string
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from orgdata.storage.scratch import materialize

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_SUPPORTED_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "gs:", "abfs:", "abfss:")
_MOVE_SCHEMA = "source string, target string"


def is_supported_uri(uri: str) -> bool:
    """Return whether this module supports the URI's file system scheme."""
    return uri.startswith(_SUPPORTED_SCHEMES)


def part_name(index: int, extension: str) -> str:
    return f"part-{index:06d}.{extension}"


def rename_part_files(
    spark: SparkSession, source: str, target: str, extension: str
) -> None:
    """Move part files from ``source`` to ``target``, renumbering them in order with ``part_name``."""

    def list_moves(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = _list_part_files(*_resolve(source))
        target_dir = _resolve(target)[1]
        targets = [
            f"{target_dir}/{part_name(i, extension)}" for i in range(len(sources))
        ]
        yield pa.record_batch({"source": sources, "target": targets})

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = _resolve(target)
        for batch in batches:
            for move in batch.to_pylist():
                # Skip files that a previous task attempt already moved.
                if not file_system.get_file_info(move["target"]).is_file:
                    file_system.move(move["source"], move["target"])
            yield batch

    # Materialize the listing first, since it cannot be recomputed once files start moving.
    moves_df = materialize(spark.range(0, 1, 1, 1).mapInArrow(list_moves, _MOVE_SCHEMA))
    repartitioned_df = moves_df.repartition(spark.sparkContext.defaultParallelism)
    repartitioned_df.mapInArrow(move_files, _MOVE_SCHEMA).write.save(
        format="noop", mode="append"
    )


def concatenate_folders(tasks_df: DataFrame, parallelism: int | None = None) -> None:
    """Concatenate the part files of each ``source`` directory, in order, into one ``target`` file.

    The first ``skip`` bytes are dropped and the rest is wrapped in ``opening`` and ``closing``.
    Each target is published atomically, so tasks are safe to retry.
    """
    repartitioned_df = tasks_df.repartition(
        parallelism or tasks_df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(_concatenate_batches, "target string").write.save(
        format="noop", mode="append"
    )


def flag_byte_order_marks(files_df: DataFrame) -> DataFrame:
    """Flag whether each distinct ``file`` starts with a UTF-8 BOM, which Spark's readers strip."""
    return (
        files_df.select("file")
        .distinct()
        .mapInArrow(_detect_bom_batches, "file string, has_bom boolean")
    )


def _concatenate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task in batch.to_pylist():
            _concatenate(**task)
        yield batch.select(["target"])


def _concatenate(
    source: str, target: str, opening: str, closing: str, skip: int
) -> None:
    source_fs, source_path = _resolve(source)
    target_fs, target_path = _resolve(target)
    parts = _list_part_files(source_fs, source_path)

    temp_path = f"{posixpath.dirname(target_path)}/_draft-{uuid.uuid4().hex}"
    with target_fs.open_output_stream(temp_path) as output_stream:
        output_stream.write(opening.encode())
        for part in parts:
            with source_fs.open_input_stream(part) as input_stream:
                input_stream.read(skip if part == parts[0] else 0)
                shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
        output_stream.write(closing.encode())
    target_fs.move(temp_path, target_path)


def _list_part_files(file_system: fs.FileSystem, directory: str) -> list[str]:
    """Return the paths of a directory's part files, sorted by partition number."""
    entries = file_system.get_file_info(fs.FileSelector(directory))
    parts = [entry for entry in entries if entry.base_name.startswith("part-")]
    return [
        part.path
        for part in sorted(parts, key=lambda part: int(part.base_name.split("-")[1]))
    ]


def _detect_bom_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bom_flags = [_starts_with_bom(uri) for uri in batch["file"].to_pylist()]
        yield batch.append_column("has_bom", pa.array(bom_flags, pa.bool_()))


def _starts_with_bom(uri: str) -> bool:
    file_system, path = _resolve(uri)
    with file_system.open_input_stream(path) as input_stream:
        return input_stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = quote(uri, safe=string.punctuation).partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
