"""Tests for the output and rerun behaviour of the directory, merge and export jobs."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from orgdata.jobs.engagements import check_end_dates, merge_deliveries
from orgdata.jobs.reconcile import (
    Reconciliation,
    run_placement_from_jobs,
    run_reconcile,
)
from orgdata.jobs.steps import StepFailed
from orgdata.plans.employees import build_employee_records
from orgdata.queries.changes_sql import ENGAGEMENT_MERGE
from orgdata.settings import DEMO
from orgdata.sinks.tables import write_table
from orgdata.sources.tables import Tables
from orgdata.storage.state import CommitLog, KeyedTable
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_result,
    to_multiset,
    make_change,
    job,
    make_tables,
    run_duckdb,
    inject_failure_once,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables.from_folder(spark, awkward_dir)


def test_reconcile_produces_valid_change_plan_and_is_idempotent(
    spark, data_root, tmp_path
):
    before = Tables.from_folder(spark, f"{data_root}/sf0.001")
    run_reconcile(before, DEMO, str(tmp_path))

    object_dns = {row.dn.lower() for row in before.directory_objects.collect()}
    account_dns = {row.account_id: row.dn.lower() for row in before.accounts.collect()}
    changes = (
        spark.read.parquet(f"{tmp_path}/change_plan").orderBy("phase", "wave").collect()
    )
    for change in changes:
        dn = change.dn.lower()
        if change.operation == "create":
            assert dn.partition(",")[2] in object_dns
            object_dns.add(dn)
        elif change.operation == "move":
            assert change.destination_dn.lower() in object_dns
            account_dns[change.account_id] = f"cn=moved,{change.destination_dn.lower()}"
        else:
            assert not any(
                other.endswith(f",{dn}")
                for other in (*object_dns, *account_dns.values())
            )
            object_dns.remove(dn)
    assert {change.operation for change in changes} == {"create", "move", "remove"}

    after = Tables.from_folder(spark, str(tmp_path))
    assert {row.dn.lower() for row in after.directory_objects.collect()} == object_dns
    assert after.accounts.count() == len(account_dns)
    assert Reconciliation.plan(after, DEMO).change_plan().isEmpty()


@pytest.mark.parametrize("login", ["nobody", "twice"])
def test_unknown_or_ambiguous_login_fails_before_writing(spark, tmp_path, login):
    accounts = [
        {"account_id": account_id, "login": "Twice", "dn": "CN=x"}
        for account_id in "12"
    ]
    with pytest.raises(LookupError):
        run_reconcile(make_tables(spark, accounts=accounts), DEMO, str(tmp_path), login)
    assert not list(tmp_path.iterdir())


def test_incremental_merge_handles_failed_commit_and_partial_delivery(
    spark, tables, awkward_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    partial_changes_df = tables.engagement_changes.where("is_primary")
    partial_tables = tables.replace(engagement_changes=partial_changes_df)
    initial_rows = to_multiset(
        merge_deliveries(partial_tables, path, through=date(2024, 1, 22))
    )

    inject_failure_once(monkeypatch, CommitLog, "commit")
    with pytest.raises(StepFailed):
        merge_deliveries(tables, path)
    assert (
        to_multiset(merge_deliveries(partial_tables, path, through=date(2024, 1, 22)))
        == initial_rows
    )

    assert_same_result(
        merge_deliveries(tables, path), run_duckdb(awkward_dir, ENGAGEMENT_MERGE)
    )
    merge_deliveries(tables, path)
    assert CommitLog(spark, path).version == 2


def test_strict_end_date_check_raises_after_quarantining_invalid_rows(spark, tmp_path):
    end_dates = {"bad": "2024-02-30", "open": "", "good": "2024/02/29"}
    jobs = [job(name, end_date=text) for name, text in end_dates.items()]
    with pytest.raises(ValueError, match="2024-02-30"):
        check_end_dates(
            make_tables(spark, engagements=jobs), DEMO, str(tmp_path), strict=True
        )
    assert_rows(spark.read.parquet(str(tmp_path)), [("bad", "2024-02-30")])


@pytest.mark.parametrize("run", [run_reconcile, run_placement_from_jobs])
def test_job_refuses_to_overwrite_its_input(spark, tables, tmp_path, run):
    folder = tmp_path / "my data"
    names = ["accounts", "directory_objects"]
    input_dfs = {
        name: write_table(tables[name], f"{folder}/{name}.parquet") for name in names
    }
    files_before = set(folder.rglob("*"))
    with pytest.raises(FileExistsError, match="also input"):
        run(tables.replace(**input_dfs), DEMO, str(folder))
    with pytest.raises(FileExistsError, match="also input"):
        write_table(
            input_dfs["accounts"].where("enabled"), f"{folder}/accounts.parquet"
        )
    assert set(folder.rglob("*")) == files_before


def test_incremental_merge_reads_and_writes_only_affected_state(
    spark, tmp_path, monkeypatch
):
    jobs = [job(f"e{i}") for i in range(400)]
    feed = [
        make_change(1, "update", 1, job("e1", "q")),
        make_change(2, "update", 500, job("e2", "q")),
    ]
    merge_deliveries(
        make_tables(spark, engagements=jobs, engagement_changes=feed), str(tmp_path)
    )

    lookups = []
    original_read = KeyedTable.read_matching
    monkeypatch.setattr(
        KeyedTable,
        "read_matching",
        lambda *args: lookups.append(original_read(*args)) or lookups[-1],
    )
    feed.append(make_change(4, "delete", 600, job("e3")))
    merged_df = merge_deliveries(
        make_tables(spark, engagement_changes=feed), str(tmp_path)
    )

    scanned_files = [file for file in lookups[0].inputFiles() if str(tmp_path) in file]
    assert len(scanned_files) == 1 < len(list(tmp_path.glob("data/*/bucket=*")))
    log = CommitLog(spark, str(tmp_path))
    assert_rows(
        spark.read.parquet(log.path_of(log.folders[-1])).select("engagement_id"),
        [("e3",)],
    )
    assert merged_df.count() == 399

    # This late-arriving row belongs to a delivery 25 days older than the last one merged.
    feed.append(make_change(3, "delete", 1, job("e4")))
    merged_df = merge_deliveries(
        make_tables(spark, engagement_changes=feed), str(tmp_path)
    )
    log = CommitLog(spark, str(tmp_path))
    assert merged_df.count() == 398
    assert_rows(lookups[1].select("engagement_id"), [("e1",), ("e4",)])
    assert_rows(
        spark.read.parquet(log.path_of(log.folders[-1])).select("engagement_id"),
        [("e4",)],
    )


@pytest.mark.parametrize(
    "late",
    [
        make_change(3, "delete", 48, job("a")),
        make_change(3, "delete", 1, job("a")),
        make_change(3, "delete", 48, job("a")) | {"received_at": None},
    ],
    ids=["new day", "same day and row count", "no time of arrival"],
)
def test_far_future_arrival_timestamp_does_not_block_later_merges(
    spark, tmp_path, late
):
    future_change = make_change(1, "insert", 1, job("b"), hours_late=1_000_000)

    def merge(change):
        tables = make_tables(spark, engagement_changes=[future_change, change])
        return merge_deliveries(tables, str(tmp_path)).select("engagement_id")

    assert_rows(merge(make_change(2, "insert", 1, job("a"))), [("a",), ("b",)])
    assert_rows(merge(late), [("b",)])


def test_merge_reads_only_new_and_modified_files(spark, tmp_path):
    feed_dir = tmp_path / "engagement_changes.parquet"
    feed_dir.mkdir()
    jobs = make_arrow_table("engagements", list(map(job, "abcd")))
    pq.write_table(jobs, tmp_path / "engagements.parquet")

    def write_and_merge(filename=None, *changes):
        if filename:
            pq.write_table(
                make_arrow_table("engagement_changes", list(changes)),
                feed_dir / filename,
            )
        merged_df = merge_deliveries(
            Tables.from_folder(spark, str(tmp_path)), f"{tmp_path}/merged"
        )
        return "".join(sorted(row.engagement_id for row in merged_df.collect()))

    assert write_and_merge("recent", make_change(9, "delete", 600, job("a"))) == "bcd"
    assert write_and_merge("very late", make_change(1, "delete", 1, job("b"))) == "cd"
    late_changes = [
        make_change(1, "delete", 1, job("b")),
        make_change(2, "delete", 2, job("c")),
    ]
    assert write_and_merge("very late", *late_changes) == "d"

    # Corrupt the files so that any reread fails, but preserve their sizes and timestamps.
    for file in feed_dir.iterdir():
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert write_and_merge() == "d"
