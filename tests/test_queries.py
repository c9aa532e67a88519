"""Compare each built-in query with its reference SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest
from pyspark.sql import DataFrameWriter

import orgdata.queries
from tests.support import assert_same_result, physical_plan, run_duckdb, write_tables

# These have no exact result; test_estimates.py and test_models.py measure their quality.
QUERIES_WITHOUT_SQL = {
    "approx_subtree_headcount",
    "approx_feed_delay_quantiles",
    "unknown_path_suggestions",
}

QUERIES, DEFINITIONS = {}, {}
for entry in iter_modules(orgdata.queries.__path__, "orgdata.queries."):
    for name, member in vars(import_module(entry.name)).items():
        if entry.name.endswith("_sql") and name.isupper():
            DEFINITIONS[name.lower()] = member
        elif inspect.isfunction(member):
            if list(inspect.signature(member).parameters) == ["spark", "data_dir"]:
                QUERIES[name] = member

END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if "building_blocks" not in query.__module__
]
CASES = [
    *[("awkward", name) for name in QUERIES],
    *[
        ("sample", name)
        for name in END_TO_END_QUERIES
        if name not in QUERIES_WITHOUT_SQL
    ],
    *[("empty", name) for name in END_TO_END_QUERIES],
]


@pytest.fixture(scope="module")
def folders(awkward_dir, data_root, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "awkward": awkward_dir,
        "sample": f"{data_root}/sf0.001",
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of every Parquet write during this module's tests."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, written_plans):
    """Run a dataset's selected queries concurrently, since each uses only about one core."""
    items = [
        item for item in request.session.items if item.originalname == "test_query"
    ]
    selected_cases = [item.callspec.params for item in items]
    futures = {}

    def run_query(dataset, name):
        df = QUERIES[name](spark, folders[dataset])
        return df.toArrow(), physical_plan(df)

    def get_result(dataset, name):
        if (dataset, name) not in futures:
            with ThreadPoolExecutor(6) as pool:
                for case in selected_cases:
                    if case["data"] == dataset:
                        futures[dataset, case["name"]] = pool.submit(
                            run_query, dataset, case["name"]
                        )
        return futures[dataset, name].result()

    return get_result


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(results, folders, data, name):
    actual, plan = results(data, name)

    if name not in QUERIES_WITHOUT_SQL:
        assert_same_result(actual, run_duckdb(folders[data], DEFINITIONS[name]))
    if data == "awkward":
        assert actual.num_rows > 0
    assert_scalable_plan(plan)


def test_materialized_steps_have_scalable_plans(spark, awkward_dir, written_plans):
    QUERIES["manager_audit"](spark, awkward_dir)
    assert written_plans
    for plan in written_plans:
        assert_scalable_plan(plan)


def assert_scalable_plan(plan):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
