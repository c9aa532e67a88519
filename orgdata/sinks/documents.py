"""Write a DataFrame as a directory of self-contained documents, one per partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from orgdata.functions.text import column
from orgdata.operators.sets import union_by_name
from orgdata.sinks.formats import Format, Layout
from orgdata.sinks.tables import staged_overwrite
from orgdata.storage.file_tasks import rename_part_files, part_name, is_supported_uri
from orgdata.storage.files import Location

_HEADER, _RECORD, _FOOTER = range(3)
_RENAMES_AT_ONCE = 16
# Up to this many files, renaming on the driver is faster than launching Spark tasks.
_FEW_PARTS = 64

# Commit files per task. This is safe because a directory is only published once all files exist.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def write_documents(
    rows: DataFrame,
    path: str,
    document_format: Format,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Overwrite ``path`` with documents numbered from ``part-000000.<extension>``.

    With ``order_by`` (ascending, nulls first), rows are globally sorted across the files in name
    order. Empty input produces one empty document. A ``_SUCCESS`` file marks the output as
    complete. A failed write leaves the previous output intact.
    """
    write_document_layouts(rows, {path: document_format.layout(rows.schema)}, order_by)


def write_document_layouts(
    rows: DataFrame,
    layouts: Mapping[str, Layout],
    order_by: Sequence[Column | str] = (),
) -> None:
    """Like ``write_documents``, but sort once and write each layout to its own path.

    All paths must be on the same file system. Range partitioning on ``order_by`` takes an extra
    pass over the input, so ``rows`` should be materialized.
    """
    sort_keys = {f"_order{i}": column(key) for i, key in enumerate(order_by)}
    if sort_keys:
        rows = (
            rows.withColumns(sort_keys)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
    write_document_sets([(rows, layouts)])


def write_document_sets(
    outputs: Sequence[tuple[DataFrame, Mapping[str, Layout]]],
) -> None:
    """Like ``write_document_layouts``, but for multiple DataFrames.

    Each DataFrame keeps its partitioning and sort order. All are written in a single query, so a
    shared shuffle runs only once. Columns with the same name must have the same type.
    """
    layouts = {
        path: layout for _, targets in outputs for path, layout in targets.items()
    }
    layout_ids = {path: i for i, path in enumerate(layouts)}
    rows = union_by_name(
        *[
            _add_header_footer_rows(df, [layout_ids[path] for path in targets])
            for df, targets in outputs
        ]
    )
    lines_df = _render_document_lines(rows, list(layouts.values()))
    with ExitStack() as stack:
        output_paths = [
            stack.enter_context(staged_overwrite(path, rows)) for path in layouts
        ]
        folders = [
            Location(rows.sparkSession, output_path) for output_path in output_paths
        ]
        staging = stack.enter_context(folders[0].staging_child())
        write_lines(lines_df, f"{staging.path}/lines", "layout")
        for layout_id, (folder, layout) in enumerate(
            zip(folders, layouts.values(), strict=True)
        ):
            _publish_part_files(
                rows.sparkSession, staging / f"lines/layout={layout_id}", folder, layout
            )


def render_line_by_layout(
    layouts: Sequence[Layout], line_exprs: Sequence[Column]
) -> Column:
    """Select the line for the row's ``_layout`` index and append its line ending, minus the LF."""
    line_endings = [lit(layout.line_end.removesuffix("\n")) for layout in layouts]
    case_expr = lit(None)
    for layout_id, line in enumerate(map(concat, line_exprs, line_endings)):
        case_expr = when(col("_layout") == layout_id, line).otherwise(case_expr)
    return case_expr.alias("line")


def write_lines(lines_df: DataFrame, path: str, *folders: str) -> None:
    """Write text partitioned by the ``folders`` columns, one file per task and partition value."""
    writer = lines_df.write.partitionBy(*folders).options(
        maxRecordsPerFile=0, **_COMMIT_IN_TASKS
    )
    writer.text(path, compression="none", lineSep="\n")


def _add_header_footer_rows(rows: DataFrame, layout_ids: list[int]) -> DataFrame:
    """Add header and footer rows to each non-empty partition and replicate all rows per layout."""
    is_first = col("_place") == 0
    sections = when(is_first, lit([_HEADER, _RECORD, _FOOTER])).otherwise(
        lit([_RECORD])
    )
    return (
        rows.withColumn("_place", _row_index_in_partition())
        .withColumn("_section", explode(sections))
        .withColumn("_layout", explode(lit(layout_ids)))
    )


def _render_document_lines(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Render ``_add_header_footer_rows`` output as lines, one document per partition and layout."""
    row_index = col("_place")
    section = col("_section")
    footer_layout_ids = [
        i for i, layout in enumerate(layouts) if layout.footer is not None
    ]
    filtered_df = rows.where(
        (section != _FOOTER) | col("_layout").isin(footer_layout_ids)
    )
    sorted_df = filtered_df.sortWithinPartitions("_layout", "_section", "_place")
    line_exprs = [
        when(section == _HEADER, layout.header)
        .when(section == _FOOTER, layout.footer)
        .otherwise(
            concat(when(row_index > 0, layout.separator).otherwise(""), layout.record)
        )
        for layout in layouts
    ]
    return sorted_df.select(
        col("_layout").alias("layout"), render_line_by_layout(layouts, line_exprs)
    )


def _row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of the monotonic ID.

    The generator stops Spark from assigning IDs to in-memory rows before distributing them to tasks.
    """
    return explode(array(monotonically_increasing_id().bitwiseAND(2**33 - 1)))


def _publish_part_files(
    spark: SparkSession, written: Location, folder: Location, layout: Layout
) -> None:
    """Move Spark's part files to their final paths, then write the success marker."""
    file_count = written.file_count()
    folder.make_folder()
    if not file_count:
        (folder / part_name(0, layout.extension)).write_text(
            layout.opening + layout.closing
        )
    elif file_count > _FEW_PARTS and is_supported_uri(folder.uri):
        rename_part_files(spark, written.uri, folder.uri, layout.extension)
    else:
        parts = sorted(written.names(), key=lambda name: int(name.split("-")[1]))
        targets = [folder / part_name(i, layout.extension) for i in range(len(parts))]
        with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
            list(
                pool.map(
                    lambda name, target: (written / name).rename(target), parts, targets
                )
            )
    folder.mark_complete()
