"""Test JDBC reads against an in-memory Derby database in the Spark driver JVM."""

import json
from datetime import date

import duckdb
import pytest

from orgdata.cli import main
from tests.support import parts

URL = "jdbc:derby:memory:orgdata_tests"
ROWS = [
    (None, "007", " Børn "),
    ("", "", None),
    ("4000", None, "𠮷" * 500),
    ("8f3a", "1", "a'b"),
    ("zz", "2", "x"),
]


@pytest.fixture(scope="module", autouse=True)
def classes_table(spark):
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{URL};create=true")
    connection.createStatement().execute(
        "CREATE TABLE classes (class_id VARCHAR(36), code VARCHAR(9), title VARCHAR(2000))"
    )
    insert = connection.prepareStatement("INSERT INTO classes VALUES (?, ?, ?)")
    for row in ROWS:
        for param_index, value in enumerate(row, start=1):
            insert.setString(param_index, value)
        insert.execute()
    statement = connection.createStatement()
    statement.execute("CREATE TABLE poster (navn VARCHAR(50), dag DATE, nummer INT)")
    entries = [
        f"('CN=O''Neil {n},OU=Org', DATE('{1900 + n}-01-15'), {n**3})"
        for n in range(120)
    ]
    statement.execute(f"INSERT INTO poster VALUES {', '.join(reversed(entries))}")
    connection.close()


def test_export_with_query_pushdown(tmp_path):
    query_file = tmp_path / "query.sql"
    query_file.write_text(
        """SELECT 'all' "uuid", code "Koder@kode" FROM classes WHERE code > :low"""
    )
    source_args = [
        "--jdbc-url",
        URL,
        "--in-database",
        "--query-file",
        str(query_file),
        "--value",
        "low=007",
    ]
    main(["export", *source_args, "--output", str(tmp_path), "--formats", "json"])

    (document,) = parts(tmp_path / "json")
    assert json.loads(document) == [
        {"uuid": "all", "Koder": [{"kode": "1"}, {"kode": "2"}]}
    ]
