"""Test document writers by reading their output with Python's parsers and the library's own."""

import codecs
import csv
import io
import json
from functools import partial
from xml.etree import ElementTree

import pytest
from orgdata.sinks import shards
from orgdata.sinks.documents import write_documents
from orgdata.sinks.formats import Csv, Json, Xml, sanitize_xml_names
from orgdata.sinks.shards import write_sharded_documents
from orgdata.sinks.tables import write_table
from tests.awkward_data import TEXTS
from tests.support import Stopped, make_df, parts, inject_failure_once

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = [(f"{n:03d}", text, [True, False, None][n % 3]) for n, text in enumerate(TEXTS)]
STRING_ROWS = [
    tuple("" if value is None else str(value) for value in row) for row in ROWS
]
HEADERS = ["id", 'Navn@"fuld"', "Tj.nr"]


@pytest.fixture
def rows(spark):
    return make_df(spark, "a string, b string, c boolean", reversed(ROWS)).toDF(
        *HEADERS
    )


def parse_csv_records(content):
    return list(
        map(
            tuple,
            csv.reader(io.StringIO(content.decode("utf-8-sig"), ""), delimiter=";"),
        )
    )


def test_nested_json_omits_null_fields_only_inside_arrays(spark, tmp_path):
    schema = "uuid string, name string, jobs array<struct<id: string, on: boolean>>"
    df = make_df(spark, schema, [("p", None, [(None, False)]), ("q", "}", None)])
    write_documents(df, str(tmp_path), Json(), ["uuid"])

    assert [record for part in parts(tmp_path) for record in json.loads(part)] == [
        {"uuid": "p", "name": None, "jobs": [{"on": False}]},
        {"uuid": "q", "name": "}"},
    ]


def test_xml_key_attribute_handles_special_characters(spark, tmp_path):
    keyed_df = make_df(
        spark, "key string, id string", [(text, row_id) for row_id, text, _ in ROWS]
    )
    xml = Xml(root_tag="All", row_tag="One", key_attribute=True)
    write_documents(keyed_df, str(tmp_path), xml, ["id"])

    roots = [ElementTree.fromstring(part) for part in parts(tmp_path)]
    actual = [
        (root.tag, elem.tag, elem.get("key"), len(elem))
        for root in roots
        for elem in root
    ]
    assert actual == [
        ("All", "One", (text or "").replace("\x0b", ""), 1) for text in TEXTS
    ]


def test_rejects_headers_with_colliding_xml_names():
    assert sanitize_xml_names(["1st", "primær-nr", "a:b"]) == [
        "_st",
        "primær-nr",
        "a_b",
    ]
    with pytest.raises(ValueError, match="a_b"):
        sanitize_xml_names(["a@b", "a b"])


@pytest.mark.parametrize(
    ("document_format", "parse", "expected"),
    [
        (Csv(), parse_csv_records, [tuple(HEADERS)]),
        (Json(), json.loads, []),
        (Xml(), lambda content: list(ElementTree.fromstring(content)), []),
    ],
)
def test_empty_result_overwrites_output_with_one_valid_document(
    rows, tmp_path, document_format, parse, expected
):
    write_documents(rows, str(tmp_path), document_format)
    write_documents(rows.where("id = ''"), str(tmp_path), document_format, ["id"])

    assert list(map(parse, parts(tmp_path))) == [expected]
    assert (tmp_path / f"part-000000.{type(document_format).__name__.lower()}").exists()
    assert (tmp_path / "_SUCCESS").exists()


def test_failed_write_leaves_no_partial_output(rows, tmp_path):
    failing_df = rows.repartition(3).selectExpr(
        "if(id = '007', raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        write_documents(failing_df, str(tmp_path), Csv())
    assert not parts(tmp_path) and not (tmp_path / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "write", [write_table, partial(write_documents, document_format=Csv())]
)
def test_failed_rerun_preserves_previous_output(rows, tmp_path, write):
    output = tmp_path / "out"
    write(rows, str(output))
    previous_parts = parts(output)

    failing_df = rows.repartition(3).selectExpr(
        "if(id = '007', raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        write(failing_df, str(output))
    assert parts(output) == previous_parts and (output / "_SUCCESS").exists()

    write(rows.where("id = '001'"), str(output))
    assert parts(output) != previous_parts and (output / "_SUCCESS").exists()
    assert [parts(backup) for backup in tmp_path.glob("_out.versions/*-old")] == [
        previous_parts
    ]


def test_interrupted_rerun_preserves_previous_shards(spark, tmp_path, monkeypatch):
    def export(*records):
        df = make_df(spark, "shard string, n string", records)
        write_sharded_documents(df, f"{tmp_path}/out", [Json()], "shard", ["n"])

    export(("a", "1"))
    inject_failure_once(monkeypatch, shards, "concatenate_folders")
    with pytest.raises(Stopped):
        export(("b", "2"))
    (document,) = tmp_path.glob("out/format=json/*.json")
    assert json.loads(document.read_text()) == [{"n": "1"}]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_does_not_overwrite_unrelated_files(rows, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_documents(rows, str(tmp_path / target), Csv())
    assert (tmp_path / "notes.txt").read_text() == "keep me"
