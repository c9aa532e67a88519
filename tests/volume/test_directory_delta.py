"""Check that the first delta builds the full directory only once, for the baseline."""

from orgdata.queries.changes import employee_directory_delta
from orgdata.queries.changes_sql import EMPLOYEE_DIRECTORY_DELTA
from tests.support import assert_same_result, run_duckdb


def test_unchanged_records_are_built_once(spark, staff_dir, shuffled_kb):
    actual, kb = shuffled_kb(lambda: employee_directory_delta(spark, staff_dir))
    assert_same_result(actual, run_duckdb(staff_dir, EMPLOYEE_DIRECTORY_DELTA))
    assert kb < 4000
