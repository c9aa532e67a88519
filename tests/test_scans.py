"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest

from orgdata.queries import accounts, audit, building_blocks, directory, organisation
from tests.support import physical_plan


@pytest.fixture
def scans(spark, awkward_dir, set_conf):
    """Return a function listing the columns and pushed filters of each scan of a table in a query."""
    set_conf({"spark.sql.maxMetadataStringLength": "10000"})

    def find_scans(query, table):
        plan = physical_plan(query(spark, awkward_dir))
        pattern = (
            rf"/{table}\.parquet\].*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"
        )
        return [
            (re.findall(r"(\w+):", schema), filters)
            for filters, schema in re.findall(pattern, plan)
        ]

    return find_scans


def test_nearest_manager_scans_engagements_once_with_column_pruning(scans):
    ((columns, _),) = scans(organisation.nearest_manager, "engagements")
    assert columns == ["engagement_id", "person_id", "unit_id"]


def test_nested_directory_reads_all_contact_types_in_one_scan(scans):
    assert len(scans(directory.employee_directory_nested, "addresses")) == 1


def test_prune_empty_containers_reads_only_dn_from_accounts(scans):
    ((columns, _),) = scans(accounts.prune_empty_containers, "accounts")
    assert columns == ["dn"]


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (directory.primary_email, "addresses", "type_id"),
        (audit.manager_audit, "manager_responsibilities", "class_id"),
        (audit.audit_all_broken_rules, "engagements", "is_primary"),
    ],
)
def test_selective_filters_are_pushed_down(scans, query, table, column):
    table_scans = scans(query, table)
    assert table_scans and all(
        f"EqualTo({column}," in filters for _, filters in table_scans
    )


@pytest.mark.parametrize(
    ("query", "table", "most_scans", "most_shuffles"),
    [
        (directory.employee_directory, "addresses", 2, 15),
        (building_blocks.contact_lookup, "addresses", 2, 5),
        (organisation.unit_committee, "unit_links", 2, 5),
        (audit.manager_audit, "manager_roles", 3, 19),
    ],
)
def test_scan_and_shuffle_counts_are_bounded_without_auto_broadcast(
    spark, awkward_dir, set_conf, query, table, most_scans, most_shuffles
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    set_conf({"spark.sql.maxMetadataStringLength": "10000"})
    df = query(spark, awkward_dir)
    df.collect()
    plan = physical_plan(df).split("== Initial Plan ==")[0]
    assert 1 <= plan.count(f"/{table}.parquet]") <= most_scans
    assert len(re.findall(r"- Exchange ", plan)) <= most_shuffles
