"""Test export consistency across runs: all published formats must come from the same run."""

import json
from pathlib import Path
from xml.etree import ElementTree

import pytest
from orgdata.sinks import documents
from orgdata.sinks.formats import Json
from orgdata.storage.files import Location
from tests.support import parts

FILES = {"csv": "staff.csv", "json": "staff.json", "xml": "med æ.xml"}
PARSERS = {
    ".csv": lambda content: [int(line.strip(b'"')) for line in content.split()[1:]],
    ".json": lambda content: [record["id"] for record in json.loads(content)],
    ".xml": lambda content: [
        int(element[0].text) for element in ElementTree.fromstring(content)
    ],
}


def read_delivered_ids(output_dir):
    """Return the exported IDs in each visible file or subdirectory, keyed by its name."""
    return {
        entry.name: [
            record_id
            for file in (sorted(entry.glob("part-*")) if entry.is_dir() else [entry])
            for record_id in PARSERS[file.suffix](file.read_bytes())
        ]
        for entry in Path(output_dir).glob("[!_.]*")
    }


def test_large_export_names_part_files_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "_FEW_PARTS", 4)
    monkeypatch.delattr(Location, "rename")
    output = tmp_path / "med æ"
    documents.write_documents(spark.range(0, 120, 1, 12), str(output), Json())

    assert [n for part in parts(output) for n in PARSERS[".json"](part)] == list(
        range(120)
    )
    assert (output / "part-000011.json").exists() and (output / "_SUCCESS").exists()
