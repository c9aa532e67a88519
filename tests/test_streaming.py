"""Check that streaming results match batch results regardless of arrival order, batching or restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orgdata.queries import streams_sql
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables, read_table_stream
from orgdata.storage.state import CommitLog
from orgdata.streaming import accounts, alerts, engagements, timelines
from tests.support import Stopped, assert_same_result, run_duckdb

# Maps each stream to its source table and a job runner that takes (stream, tables, folder).
STREAMS = {
    "engagement_upsert": (
        "engagement_changes",
        lambda s, t, f: engagements.keep_job_states(s, f),
    ),
    "unit_change_counts": (
        "engagement_changes",
        lambda s, t, f: engagements.keep_change_counts(s, f),
    ),
    "employee_directory": (
        "engagement_changes",
        lambda s, t, f: engagements.keep_employee_directory(s, t, DEMO, f),
    ),
    "edit_sessions": (
        "engagement_changes",
        lambda s, t, f: timelines.keep_edit_sessions(s, f),
    ),
    "leaver_rehires": (
        "engagement_changes",
        lambda s, t, f: timelines.keep_leaver_rehires(s, f),
    ),
    "manager_job_alerts": (
        "engagement_changes",
        lambda s, t, f: alerts.keep_manager_job_alerts(s, t, DEMO, f),
    ),
    "audit_alerts": ("audit_reports", lambda s, t, f: alerts.keep_report_outbox(s, f)),
    "account_placement": (
        "accounts",
        lambda s, t, f: accounts.keep_placement_orders(s, t.directory_objects, DEMO, f),
    ),
}


def deliveries(data_dir, table):
    """Split a table into three batches plus an empty one: changes in random order, reports by run."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    if table == "audit_reports":
        day = pc.day(pc.field("run_date"))
        batches = [
            rows.filter(predicate)
            for predicate in (day < 4, (day >= 4) & (day < 9), day >= 9)
        ]
    else:
        batches = [rows[:-40], rows[-40:-6], rows[-6:]]
    return [*batches, rows[:0]]


def run_with_restart(spark, data_dir, name, folder):
    table, run_job = STREAMS[name]
    source_dir = folder / f"{table}.parquet"
    source_dir.mkdir()

    def write_batch_and_run(batch_index, rows):
        pq.write_table(rows, source_dir / f"{batch_index}.parquet")
        return resume()

    def resume():
        stream = read_table_stream(spark, str(folder), table, files_per_batch=1)
        return run_job(stream, Tables.from_folder(spark, data_dir), f"{folder}/job")

    first_batch, second_batch, *remaining_batches = deliveries(data_dir, table)
    write_batch_and_run(0, first_batch)
    (folder / "stop").write_text("armed")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        write_batch_and_run(1, second_batch)
    for batch_index, rows in enumerate(remaining_batches, start=2):
        pq.write_table(rows, source_dir / f"{batch_index}.parquet")
    return resume().toArrow()


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    """Run the streams concurrently, failing each once right after a commit in its second micro-batch."""
    original_commit = CommitLog.commit

    def commit_and_maybe_fail(log, folders, metadata):
        original_commit(log, folders, metadata)
        marker_file = Path(log.path).parents[1] / "stop"
        if marker_file.exists() and marker_file.read_text() == "armed":
            marker_file.write_text("spent")
            raise Stopped

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(CommitLog, "commit", commit_and_maybe_fail)
        run_stream = partial(run_with_restart, spark, awkward_dir)
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql(results, awkward_dir, name):
    expected = run_duckdb(awkward_dir, getattr(streams_sql, f"STREAM_{name.upper()}"))
    assert_same_result(results[name].result().select(expected.column_names), expected)


def test_containers_are_created_before_dependent_operations(results):
    operations = results["account_placement"].result().to_pylist()

    def sort_key(op):
        return op["batch"], op["phase"], op["wave"]

    creation_order = {
        op["subject"]: sort_key(op) for op in operations if op["order_type"] == "create"
    }
    dependents = [op for op in operations if op["destination_dn"] in creation_order]
    assert dependents and all(
        creation_order[op["destination_dn"]] < sort_key(op) for op in dependents
    )
