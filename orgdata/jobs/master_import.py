"""Import a user's master data into the tables that all other jobs read."""

from __future__ import annotations

from functools import partial

from orgdata.jobs.steps import run_concurrently, step
from orgdata.sinks.tables import check_no_input_overwrite, write_table
from orgdata.sources.schemas import MASTER_SCHEMAS
from orgdata.sources.tables import Tables, table_path
from orgdata.storage.files import Location
from orgdata.storage.replacement import ReplaceableFolder


def import_master_data(source: Tables, output: str) -> Tables:
    """Copy the eight master tables to the data directory ``output``, replacing any previous import.

    All source tables are opened before anything is written, and all eight are replaced together,
    so a failed run leaves the previous import usable. Returns the imported tables.
    """
    spark = source.spark
    output_dir = ReplaceableFolder(spark, output)
    with step("open source"):
        tables = {name: source[name] for name in MASTER_SCHEMAS}
        check_no_input_overwrite(tables.values(), [output])
        existing = {
            name.removesuffix(".parquet") for name in Location(spark, output).names()
        }
        if unexpected := existing - tables.keys():
            raise FileExistsError(
                f"{output} holds more than an import, such as {min(unexpected)!r}"
            )
    with output_dir.draft() as staging_dir:
        writes = {
            f"write {name}": partial(write_table, df, table_path(staging_dir, name))
            for name, df in tables.items()
        }
        run_concurrently(spark, writes)
    return Tables.from_folder(spark, output)
