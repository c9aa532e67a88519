"""Check that a small micro-batch of changes shuffles only a fraction of the stored directory."""

from orgdata.queries.streams import stream_employee_directory
from orgdata.queries.streams_sql import STREAM_EMPLOYEE_DIRECTORY
from orgdata.storage.state import KeyedTable
from tests.support import assert_same_result, run_duckdb


def test_micro_batch_does_not_shuffle_full_state_tables(
    spark, staff_dir, shuffled_kb, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "sift_above_bytes", 0)
    actual, kb = shuffled_kb(lambda: stream_employee_directory(spark, staff_dir))
    assert_same_result(actual, run_duckdb(staff_dir, STREAM_EMPLOYEE_DIRECTORY))
    assert kb < 6000
