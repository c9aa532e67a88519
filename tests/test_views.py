"""Tests for user SQL queries over named tables and views."""

from concurrent.futures import ThreadPoolExecutor
from graphlib import CycleError

import pytest
from pyspark.errors import AnalysisException, ParseException

from orgdata.settings import DEMO
from orgdata.sources.query_files import ViewDefinition, find_view_files
from orgdata.sources.query_inputs import find_referenced_tables
from orgdata.sources.tables import Tables
from orgdata.views import VIEWS, ViewScope, register_views, run_sql
from tests.support import assert_rows, make_tables


def test_only_referenced_tables_are_loaded(spark):
    loaded_names = []
    empty_tables = make_tables(spark)

    def load_table(name):
        loaded_names.append(name)
        return empty_tables[name]

    sql = """
        -- It's not about accounts,
        SELECT 'addresses' AS `units@navn`, 1 AS units, 2 AS nearest_manager, * /* nor about
        engagements. */ FROM `Persons` JOIN classes ON code = "it's"
    """
    run_sql(Tables(spark, load_table), DEMO, sql)
    assert loaded_names == ["persons", "classes"]


def test_every_view_can_be_queried(spark, awkward_dir):
    def has_rows(view):
        return not run_sql(
            Tables.from_folder(spark, awkward_dir), DEMO, f"FROM {view}"
        ).isEmpty()

    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(has_rows, VIEWS))


def make_tables_with_person(spark, person_id):
    return make_tables(spark, persons=[{"person_id": person_id}])


def test_custom_views_do_not_leak_between_calls(spark):
    tables = make_tables_with_person(spark, "old")
    custom_views = {"mine": "SELECT person_id FROM persons"}
    first_df = run_sql(tables, DEMO, "FROM mine", own_views=custom_views)
    with pytest.raises(AnalysisException, match="mine"):
        run_sql(make_tables_with_person(spark, "new"), DEMO, "FROM mine")
    assert_rows(first_df, [("old",)])
    assert first_df.sparkSession is spark and not spark.catalog.listTables(
        "global_temp"
    )


def test_run_sql_is_isolated_from_session_temp_views(spark):
    for name in ("persons", "private"):
        spark.range(1).createTempView(name)
    try:
        tables = make_tables_with_person(spark, "p")
        assert_rows(run_sql(tables, DEMO, "SELECT person_id FROM persons"), [("p",)])
        with pytest.raises(AnalysisException, match="private"):
            run_sql(tables, DEMO, "FROM persons JOIN private")
        assert_rows(spark.table("persons"), [(0,)])
    finally:
        for name in ("persons", "private"):
            spark.catalog.dropTempView(name)


def test_concurrent_calls_are_isolated(spark):
    def query_person_id(person_id):
        df = run_sql(
            make_tables_with_person(spark, person_id),
            DEMO,
            "FROM v",
            own_views={"v": "FROM persons"},
        )
        return df.first().person_id

    person_ids = list("abcdefghijkl")
    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(query_person_id, person_ids)) == person_ids


def test_scope_inherits_session_config_and_preserves_cache(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    scope = register_views(make_tables_with_person(spark, "p"), DEMO, ["persons"])
    cached_df = spark.range(1).cache()
    scope.add("numbers", cached_df)
    scope.define(
        {"Persons": "SELECT person_id || :mark AS marked FROM persons"}, {"mark": "!"}
    )
    sql = "SELECT current_timezone(), ';', * FROM persons, numbers; -- done;\n/* ; */"
    assert_rows(scope.query(sql), [("Asia/Tokyo", ";", "p!", 0)])
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_rejects_non_query_statements_and_cyclic_views(spark):
    with pytest.raises(ParseException):
        ViewScope(spark).query("CREATE GLOBAL TEMP VIEW leaked AS SELECT 1")
    with pytest.raises(CycleError):
        ViewScope(spark).define({"a": "FROM b", "b": "FROM a"})


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("SELECT x AS y, 'FROM z' FROM `A` AS c JOIN db.t JOIN b", "ab"),
        (
            "SELECT (SELECT max(x) FROM a) FROM b WHERE x IN (FROM c) OR EXISTS (TABLE d)",
            "abcd",
        ),
        (
            "SELECT x FROM a, LATERAL (FROM b) GROUP BY x HAVING x > (FROM c) UNION FROM d",
            "abcd",
        ),
        ("WITH x AS (FROM a), y AS (FROM x) SELECT (FROM x) FROM y", "a"),
        ("WITH a AS (FROM a JOIN b), b AS (FROM a) FROM b", "ab"),
        ("WITH RECURSIVE x AS (FROM a UNION ALL FROM x JOIN b) FROM x", "ab"),
        ("FROM (WITH a AS (SELECT 1) FROM a) JOIN a", "a"),
        (
            "SELECT INTERVAL :days DAY, :list, :none FROM IDENTIFIER(:t) JOIN IDENTIFIER('b')",
            "ab",
        ),
        ("FROM a |> JOIN b USING (x) |> WHERE x IN (FROM c)", "abc"),
        ("SELECT /*+ MERGE(b) */ sum(x) OVER w FROM a WINDOW w AS (ORDER BY x)", "a"),
    ],
)
def test_finds_referenced_tables(spark, sql, expected):
    params = {"days": "3", "t": "A", "list": [1, 2], "none": None}
    assert find_referenced_tables(spark, sql, params) == set(expected)


def test_column_sharing_a_view_name_does_not_create_a_cycle(spark):
    scope = ViewScope(spark)
    scope.define(
        {"totals": "SELECT sum(totals) AS jobs FROM jobs", "jobs": "SELECT 2 AS totals"}
    )
    assert_rows(scope.query("SELECT jobs FROM totals"), [(2,)])


def test_table_shadowed_by_custom_view_is_not_loaded(spark):
    custom_views = {"Persons": "SELECT 'mine'"}
    assert_rows(
        run_sql(Tables(spark, pytest.fail), DEMO, "FROM persons", {}, custom_views),
        [("mine",)],
    )


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("/* note */ -- more\r\ncreate view Små AS q", ViewDefinition(" q", "Små")),
        (
            "CREATE OR ALTER VIEW [dbo].[a b] (x, `y,z`) AS(q)",
            ViewDefinition("(q)", "a b", ("x", "y,z")),
        ),
        ("CREATE OR REPLACE TEMP VIEW a -- AS\n AS q", ViewDefinition(" q", "a")),
        ("/* CREATE VIEW a AS */ q", ViewDefinition("/* CREATE VIEW a AS */ q")),
    ],
)
def test_parses_create_view_header(sql, expected):
    assert ViewDefinition.of(sql) == expected


def test_create_view_header_is_not_executed_and_trailing_statements_are_rejected(spark):
    scope = ViewScope(spark)
    scope.define({"mine": "CREATE VIEW stored (n) AS SELECT :n;"}, {"n": 7})
    assert_rows(scope.query("SELECT n FROM mine"), [(7,)])
    assert not spark.catalog.tableExists("stored")
    with pytest.raises(ParseException):
        scope.define({"mine": "CREATE VIEW mine AS SELECT 1; DROP TABLE other"})


def test_view_discovery_requires_existing_folders_and_unique_names(spark, tmp_path):
    files = {
        "A.SQL": "SELECT 1",
        "b.sql": "CREATE VIEW c AS FROM a",
        "notes.txt": "",
        ".a.sql": "",
    }
    for name, sql in files.items():
        (tmp_path / name).write_text(sql, "utf-8-sig")
    view_files = find_view_files(spark, [str(tmp_path)])
    assert view_files == {"a": f"{tmp_path}/A.SQL", "c": f"{tmp_path}/b.sql"}
    (tmp_path / "c.sql").write_text("SELECT 2")
    with pytest.raises(ValueError, match="b.sql and .*c.sql"):
        find_view_files(spark, [str(tmp_path)])
    with pytest.raises(FileNotFoundError):
        find_view_files(spark, [f"{tmp_path}/absent"])


def test_query_parameters_support_lists_and_table_identifiers(spark):
    sql = "SELECT person_id FROM IDENTIFIER(:source) WHERE array_contains(:ids, person_id)"
    params = {"source": "persons", "ids": ["p", "it's"]}
    assert_rows(
        run_sql(make_tables_with_person(spark, "p"), DEMO, sql, params), [("p",)]
    )
