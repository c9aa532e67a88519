"""Test the LDIF change file by parsing it in plain Python and applying its changes in order."""

import base64
import re

import pytest

from orgdata.jobs import reconcile
from orgdata.jobs.reconcile import run_change_file
from orgdata.jobs.steps import StepFailed
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables
from tests.support import assert_rows, make_tables, inject_failure_once

ROOT = DEMO.root_dn


def parse_ldif(path):
    text = path.read_bytes().decode("ascii")
    assert all(len(line) <= 76 for line in text.split("\n"))
    version, *records = text.replace("\n ", "").removesuffix("\n").split("\n\n")
    assert version == "version: 1"
    return [
        {
            name: (
                base64.b64decode(value, validate=True).decode()
                if encoded
                else value.strip()
            )
            for name, encoded, value in re.findall(r"(\w+):(:?) (.*)", record)
        }
        for record in records
    ]


def account(login, dn, org_path):
    return {
        "account_id": login,
        "login": login,
        "dn": f"{dn},{ROOT}",
        "org_path": org_path,
    }


def container(dn):
    return {"dn": f"{dn},{ROOT}", "object_class": "organizationalUnit"}


def test_writes_expected_changes_and_survives_failed_rerun(
    spark, tmp_path, monkeypatch
):
    name = " Café, børn\nog " + "unge " * 20
    accounts = [
        account("moves", r"CN=Holm\, Bo,OU=Old,OU=Top", f"New\\{name}"),
        account("twin1", "CN=Kim,OU=A", "Unneeded"),
        account("twin2", "CN=KIM,OU=B", "Unneeded"),
        account("leaves", "CN=Ida,OU=B", "A"),
        account("follows", "CN=Ida", "B"),
    ]
    objects = list(map(container, ["OU=A", "OU=B", "OU=Top", "OU=Old,OU=Top"]))
    tables = make_tables(spark, accounts=accounts, directory_objects=objects)
    run_change_file(tables, DEMO, str(tmp_path))

    def make_add_record(dn, sanitized_name, display_name):
        change = {
            "changetype": "add",
            "objectClass": "organizationalUnit",
            "ou": sanitized_name,
        }
        return {
            "dn": f"{dn},{ROOT.lower()}",
            **change,
            "name": sanitized_name,
            "displayName": display_name,
        }

    def make_move_record(rdn, old_parent, new_parent):
        change = {"changetype": "moddn", "newrdn": rdn, "deleteoldrdn": "1"}
        return {
            "dn": f"{rdn},{old_parent},{ROOT}",
            **change,
            "newsuperior": f"{new_parent},{ROOT}",
        }

    sanitized_name = name.replace("é,", "e")
    expected = [
        make_add_record("OU=New", "New", "New"),
        make_add_record(f"OU={sanitized_name},ou=new", sanitized_name, name),
        make_move_record(
            r"CN=Holm\, Bo", "OU=Old,OU=Top", f"OU={sanitized_name},OU=New"
        ),
        make_move_record("CN=Ida", "OU=B", "OU=A"),
        {"dn": f"OU=Old,OU=Top,{ROOT}", "changetype": "delete"},
        {"dn": f"OU=Top,{ROOT}", "changetype": "delete"},
    ]
    held_moves = [
        ("follows", "name_taken"),
        *[(f"twin{n}", "name_wanted_twice") for n in (1, 2)],
    ]

    inject_failure_once(monkeypatch, reconcile, "write_single_files", after=True)
    with pytest.raises(StepFailed, match="write change file"):
        run_change_file(make_tables(spark), DEMO, str(tmp_path))
    assert parse_ldif(tmp_path / "changes.ldif") == expected
    assert_rows(
        spark.read.parquet(f"{tmp_path}/held_moves").select("login", "held_for"),
        held_moves,
    )

    run_change_file(make_tables(spark), DEMO, str(tmp_path))
    assert parse_ldif(tmp_path / "changes.ldif") == []
    assert spark.read.parquet(f"{tmp_path}/held_moves").isEmpty()


def test_changes_can_be_applied_in_order(spark, data_root, tmp_path):
    tables = Tables.from_folder(spark, f"{data_root}/sf0.01")
    run_change_file(tables, DEMO, str(tmp_path), "sample.ldif")
    existing_rows = tables.accounts.collect() + tables.directory_objects.collect()
    entries = {row.dn.lower() for row in existing_rows}

    def get_parent_dn(dn):
        return re.sub(r"\A(?:[^,\\]|\\.)*,", "", dn, flags=re.DOTALL)

    changes = parse_ldif(tmp_path / "sample.ldif")
    assert {change["changetype"] for change in changes} == {"add", "moddn", "delete"}
    for change in changes:
        dn, change_type = change["dn"].lower(), change["changetype"]
        if change_type != "add":
            entries.remove(dn)
        if change_type == "delete":
            assert not any(entry.endswith(f",{dn}") for entry in entries)
        else:
            new_dn = (
                dn
                if change_type == "add"
                else f"{change['newrdn']},{change['newsuperior']}".lower()
            )
            assert new_dn not in entries and get_parent_dn(new_dn) in entries
            entries.add(new_dn)
