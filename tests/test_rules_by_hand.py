"""Hand-computed cases that catch misinterpreted rules even if the reference SQL has the same error."""

from datetime import date

from orgdata.plans import audit, committees, employees, managers, placement, reports
from orgdata.settings import DEMO
from tests.support import (
    assert_rows,
    to_multiset,
    job,
    make_tables,
    role,
    unit,
    with_staff_responsibility,
)

ROOT = DEMO.root_dn


def test_audit_reports_first_violated_rule_per_role(spark):
    root_id = DEMO.root_unit_id
    tables = make_tables(
        spark,
        units=[
            unit(root_id),
            unit("child", root_id),
            unit("grandchild", "child"),
            unit("old", path="Udgåede"),
        ],
        engagements=[
            job("sound"),
            job("untyped", "untyped", type_title=None, end_date="2024-02-30"),
            job("hourly", "hourly", type_title=DEMO.hourly_type, end_date="2024-01-16"),
            job("gone", "gone", end_date="2023-10-07"),
            job("second", "no primary", is_primary=False),
        ],
        **with_staff_responsibility(
            role("on top", unit_id=root_id),
            role("under the top", unit_id="child"),
            role("under own unit", unit_id="grandchild"),
            role("retired, no level", unit_id="old", level_id=None),
            role("vacant", None, "a"),
            role("no primary", "no primary", "b"),
            role("untyped", "untyped", "c"),
            role("hourly", "hourly", "d"),
            role("gone", "gone", "e"),
            role("no type", unit_id="f", type_id=None),
            role("no level", unit_id="g", level_id=" "),
        ),
    )
    assert_rows(
        audit.Audit(tables, DEMO)
        .role_findings()
        .select("role_id", "rule_id", "days_left"),
        [
            ("vacant", 1, None),
            ("no primary", 1, None),
            ("hourly", 2, None),
            ("gone", 3, -100),
            ("retired, no level", 4, None),
            ("under own unit", 5, None),
            ("no type", 6, None),
            ("no level", 7, None),
        ],
    )


def test_duplicate_responsibility_counts_twice_and_missing_class_gives_null_reason(
    spark,
):
    roles = with_staff_responsibility(role("r"))
    tables = make_tables(
        spark,
        engagements=[
            job("e"),
            job("titled", "other", job_title="chef ", job_class_id="missing"),
        ],
        manager_roles=roles["manager_roles"],
        manager_responsibilities=[
            *roles["manager_responsibilities"] * 2,
            {"class_id": "budget"},
        ],
    )
    findings_df = audit.manager_audit(tables, DEMO).select("rule_id", "reason")
    assert_rows(findings_df, [(8, None), *[(9, "Flere ledere på samme enhed")] * 2])


def test_nearest_manager_excludes_self(spark):
    tables = make_tables(
        spark,
        units=[unit("top"), unit("mid", "top"), unit("low", "mid")],
        engagements=[
            job("staff", "s", "low"),
            job("own", "m", "low"),
            job("chief", "c", "top"),
        ],
        **with_staff_responsibility(
            role("1", "m", "low"), role("2", "m", "mid"), role("3", "c", "top")
        ),
    )
    result_df = managers.nearest_manager(tables, DEMO).select(
        "engagement_id", "manager_id", "distance"
    )
    assert_rows(result_df, [("staff", "m", 0), ("own", "c", 2), ("chief", None, None)])


def test_directory_rows_fan_out_on_mobiles_but_not_public_phones(spark):
    public_phone = {
        "type_id": DEMO.phone_type_id,
        "visibility_id": DEMO.public_visibility_id,
    }
    tables = make_tables(
        spark,
        persons=[{"person_id": "p", "first_name": "Bodil", "preferred_first": " "}],
        units=[unit("u")],
        engagements=[job("a", is_primary=False), job("b")],
        manager_roles=[role("untitled", level_title=None)],
        addresses=[
            {"person_id": "p", "value": value, **contact_type}
            for value in ("2", "1")
            for contact_type in (public_phone, {"type_title": DEMO.mobile_title})
        ],
    )
    columns = ("first_name", "is_manager", "phone", "mobile")
    directory_df = employees.employee_directory(tables, DEMO)
    assert to_multiset(directory_df, *columns) == {
        ("Bodil", 0, None, "1"): 2,
        ("Bodil", 0, None, "2"): 2,
    }
    (record,) = employees.build_employee_records(tables, DEMO).collect()
    assert record.mobile == "1"
    assert [engagement.engagement_id for engagement in record.engagements] == ["b", "a"]


def test_committee_links_and_their_inheritance(spark):
    links = [("u", "x"), ("y", "u"), ("z", "u"), ("two", "x"), ("two", "y")]
    tables = make_tables(
        spark,
        units=[
            unit("top"),
            unit("u", "top"),
            unit("two", "top"),
            unit("heir", "two"),
            unit("excluded", "two", level_title="NY1-niveau"),
            unit("hidden", "excluded"),
            unit("orphan", "missing"),
        ],
        unit_links=[{"unit_a": a, "unit_b": b} for a, b in links],
    )
    assert (
        to_multiset(committees.unit_committee(tables, DEMO), "unit_id", "committee_id")[
            "u", "x"
        ]
        == 2
    )
    assert_rows(
        committees.unit_committee_inherited(tables, DEMO).select(
            "unit_id", "committee_id"
        ),
        [
            ("top", None),
            ("u", "x"),
            ("two", "x"),
            ("two", "y"),
            ("heir", "x"),
            ("heir", "y"),
        ],
    )


def test_placement_handles_disabled_accounts_and_missing_ancestors(spark):
    accounts = {
        "no path": (ROOT, False, None),
        "in root": (ROOT, False, "A"),
        "parked": (DEMO.inactive_dn, False, "A"),
        "misplaced": (f"OU=Else,{ROOT}", False, "A\\B, c\\D"),
        "unknown state": (ROOT, None, "Solo"),
    }
    tables = make_tables(
        spark,
        accounts=[
            {
                "account_id": name,
                "dn": f"CN=x,{parent}",
                "enabled": enabled,
                "org_path": path,
            }
            for name, (parent, enabled, path) in accounts.items()
        ],
    )
    plan_df = placement.placement_plan(tables.accounts, tables.directory_objects, DEMO)
    expected_actions = ["skip_no_org", "move_to_inactive", "skip_inactive"] + [
        "create_and_move"
    ] * 2
    assert_rows(
        plan_df.select("account_id", "action"),
        zip(accounts, expected_actions, strict=True),
    )
    missing_df = placement.find_missing_containers(
        plan_df, tables.directory_objects, DEMO
    )
    assert_rows(
        missing_df.select("name", "display_name", "depth"),
        [("A", "A", 1), ("B c", "B, c", 2), ("D", "D", 3), ("Solo", "Solo", 1)],
    )


def test_prunes_only_empty_unprotected_containers(spark):
    containers = [
        "OU=Old",
        "OU=Tom,OU=Old",
        "OU=Inaktive",
        "OU=DI",
        "OU=Tom,OU=DI",
        "OU=Grupper",
    ]
    objects = [
        {"dn": f"{dn},{ROOT}", "object_class": "organizationalUnit"}
        for dn in containers
    ]
    group = {"dn": f"CN=g,OU=Grupper,{ROOT}", "object_class": "group"}
    tables = make_tables(spark, directory_objects=[*objects, group])

    pruned_df = placement.find_empty_containers(
        tables.accounts, tables.directory_objects, DEMO
    )
    assert_rows(
        pruned_df.drop("name"), [(f"OU=Old,{ROOT}", 1), (f"OU=Tom,OU=Old,{ROOT}", 2)]
    )


def test_finding_is_new_when_person_reappears_but_not_when_reason_changes(spark):
    runs = [
        ("Kim (vikar)", "a"),
        ("KIM (vikar)", "b"),
        ("Bo", "a"),
        ("Kim (vikar)", "a"),
    ]
    archive = [
        {"run_date": date(2024, 1, day), "person_link": name, "reason": reason}
        for day, (name, reason) in enumerate(runs, start=1)
    ]
    flagged_df = reports.flag_new_findings(
        make_tables(spark, audit_reports=archive).audit_reports
    )
    sorted_rows = flagged_df.orderBy("run_date").collect()
    assert [row.is_new for row in sorted_rows] == [True, False, True, True]
