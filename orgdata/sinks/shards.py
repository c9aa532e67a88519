"""Write exactly one document per shard (recipient) and format, regardless of shard size.

Rows are sorted once for all formats into evenly sized range partitions, so a large shard spans
many tasks. Only the final step is serial per document, since it produces a single file: the part
files are concatenated in constant memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    md5,
    regexp_replace,
    struct,
    substring,
)

from orgdata.sinks.documents import render_line_by_layout, write_lines
from orgdata.sinks.formats import Format, Layout
from orgdata.sinks.tables import staged_overwrite
from orgdata.storage.file_tasks import concatenate_folders
from orgdata.storage.files import SUCCESS_MARKER, Location
from orgdata.storage.scratch import new_scratch_path

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def write_sharded_documents(
    rows: DataFrame,
    path: str,
    formats: Sequence[Format],
    shard_by: str,
    order_by: Sequence[str],
) -> None:
    """Write ``format=<extension>/<document>.<extension>`` for each value of ``shard_by``.

    The JSON part files directly under ``path`` map each shard to its document name. All previous
    documents are replaced, and a ``_SUCCESS`` file marks the output as complete.
    """
    spark = rows.sparkSession
    layouts = [fmt.layout(rows.drop(shard_by).schema) for fmt in formats]
    parts_dir = Location(spark, new_scratch_path(spark))
    _write_shard_parts(rows, parts_dir.path, layouts, shard_by, order_by)

    shards_df = rows.select(col(shard_by).cast("string").alias("shard")).distinct()
    index_df = shards_df.withColumn("document", _document_name(col("shard")))
    with staged_overwrite(path, rows) as output_path:
        index_df.write.options(**_NO_SUCCESS_MARKER).json(output_path, mode="append")
        output_dir = Location(spark, output_path)
        for layout in layouts:
            (output_dir / f"format={layout.extension}").make_folder()
        tasks = [
            _build_concat_task(parts_dir / f"_layout={layout_id}", output_dir, layout)
            for layout_id, layout in enumerate(layouts)
        ]
        concatenate_folders(
            read_shard_index(spark, output_path).select(inline(array(*tasks)))
        )
        (output_dir / SUCCESS_MARKER).write_text("")


def read_shard_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that maps each ``shard`` of an export to its ``document`` name."""
    return spark.read.schema("shard string, document string").json(
        path, pathGlobFilter="part-*", recursiveFileLookup=True
    )


def _document_name(shard: Column) -> Column:
    """Build a portable file name from a readable slug and a hash that prevents name collisions."""
    slug = substring(regexp_replace(lower(shard), "[^a-z0-9]+", "-"), 1, 40)
    return concat_ws("-", lit("shard"), slug, _digest(shard))


def _digest(shard: Column) -> Column:
    return coalesce(md5(shard.cast("string")), lit("null"))


def _write_shard_parts(
    rows: DataFrame,
    path: str,
    layouts: Sequence[Layout],
    shard_by: str,
    order_by: Sequence[str],
) -> None:
    """Write records partitioned by layout and shard, sorted across each shard's part files."""
    sorted_df = (
        rows.withColumn("_digest", _digest(col(shard_by)))
        .repartitionByRange("_digest", *order_by)
        .withColumn("_layout", explode(lit(list(range(len(layouts))))))
        .sortWithinPartitions("_layout", "_digest", *order_by)
    )
    record_exprs = [concat(lit(layout.separator), layout.record) for layout in layouts]
    lines_df = sorted_df.select(
        "_layout", "_digest", render_line_by_layout(layouts, record_exprs)
    )
    write_lines(lines_df, path, "_layout", "_digest")


def _build_concat_task(
    parts_dir: Location, output_dir: Location, layout: Layout
) -> Column:
    ext = layout.extension
    source = concat(lit(f"{parts_dir.uri}/_digest="), _digest(col("shard")))
    target = concat(lit(f"{output_dir.uri}/format={ext}/"), "document", lit(f".{ext}"))
    return struct(
        source.alias("source"),
        target.alias("target"),
        lit(layout.opening).alias("opening"),
        lit(layout.closing).alias("closing"),
        lit(len(layout.separator.encode())).alias("skip"),
    )
