"""Test that the CLI passes its options through to the jobs."""

import codecs
import json
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from orgdata.cli import main
from orgdata.jobs.steps import StepFailed
from tests.support import (
    assert_rows,
    job,
    parts,
    role,
    with_staff_responsibility,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a minimal dataset and returns its output path."""
    records = {
        "persons": [{"person_id": "p", "first_name": "Bo"}],
        "engagements": [job("e", end_date="2030-02-01")],
        **with_staff_responsibility(role("r")),
    }
    data_dir = write_tables(tmp_path / "data", records)

    def run_command(command, output=tmp_path / "output"):
        main([*command.split(), "--data", data_dir, "--output", str(output)])
        return output

    return run_command


def test_audit_settings(run):
    output = run(
        "audit-report --run-time 2030-01-01T06:00 --horizon-days 40 --host hr.example.org"
    )
    (report,) = [content.decode() for content in parts(output)]
    assert "om 31 dage" in report and "https://hr.example.org/medarbejder/p" in report


def test_export_flags(run, tmp_path):
    query_file = tmp_path / "query.sql"
    sql = "-- navne\r\nSELECT person_id, first_name `Navn@først` FROM persons"
    query_file.write_text(sql, "utf-8-sig")
    output = run(
        f"export --query-file {query_file} --formats json xml --bom json --no-nest-json"
    )

    (flat_json,), (xml,) = parts(output / "json"), parts(output / "xml")
    assert flat_json.startswith(codecs.BOM_UTF8) and xml.startswith(b"<?xml")
    assert json.loads(flat_json) == [{"person_id": "p", "Navn@først": "Bo"}]
    assert not (output / "csv").exists()


def test_sql_parameters_are_bound_and_required(spark, run, tmp_path):
    query_file = tmp_path / "query.sql"
    query_file.write_text(
        "SELECT role_id FROM highest_ranked_role WHERE level_rank = :rank"
    )

    assert_rows(
        spark.read.parquet(str(run(f"sql {query_file} --value rank=3"))), [("r",)]
    )
    with pytest.raises(AnalysisException, match="rank"):
        run(f"sql {query_file}")


def test_typed_sql_parameters(spark, run, tmp_path):
    (tmp_path / "q").write_text("SELECT typeof(:a) a, typeof(:b) b, typeof(:c) c, :d d")
    value_args = (
        "--value a=1 --value b:int=1 --value c:date=2024-01-02 --value d:bool=False"
    )
    output = run(f"sql {tmp_path}/q {value_args}")
    assert_rows(spark.read.parquet(str(output)), [("string", "int", "date", False)])
    with pytest.raises(SystemExit):
        run(f"sql {tmp_path}/q --value b:int=one")


def test_custom_views_can_reference_other_views(spark, run, tmp_path):
    files = {
        "a": "FROM managers_with_level",
        "b": "SELECT first_name FROM a",
        "q": "FROM b",
    }
    for name, sql in files.items():
        (tmp_path / name).write_text(sql)
    output = run(f"sql {tmp_path}/q --view a={tmp_path}/a --view b={tmp_path}/b")
    assert_rows(spark.read.parquet(str(output)), [("Bo",)])


def test_view_folder_applies_to_sql_and_export(spark, run, tmp_path):
    files = {
        "views/1.sql": "CREATE VIEW Names (name) AS SELECT first_name FROM leaders;",
        "views/leaders.sql": "FROM managers_with_level",
        "other": "SELECT 'Ib' AS first_name",
        "query": "FROM names",
    }
    (tmp_path / "views").mkdir()
    for name, sql in files.items():
        (tmp_path / name).write_text(sql)
    view_args = f"--view-folder {tmp_path}/views"
    assert_rows(
        spark.read.parquet(str(run(f"sql {tmp_path}/query {view_args}"))), [("Bo",)]
    )
    command = f"export --query-file {tmp_path}/query {view_args} --view Leaders={tmp_path}/other"
    assert parts(run(f"{command} --formats csv", tmp_path / "out") / "csv") == [
        b'"name"\r\n"Ib"\r\n'
    ]


def test_key_list_is_decoded_with_code_page(spark, run, tmp_path):
    (tmp_path / "keys.csv").write_text("Nøgle\np\n", "cp1252")
    command = f"select-keys persons person_id --key-list {tmp_path}/keys.csv --key-header Nøgle"
    assert (
        spark.read.parquet(str(run(f"{command} --code-page cp1252"))).first().first_name
        == "Bo"
    )


def test_csv_inputs(spark, run, tmp_path):
    report = tmp_path / "archive" / "run_date=2024-01-02" / "report.csv"
    report.parent.mkdir(parents=True)
    report.write_text('"Navn";"Enhed";"Nr";"Slut";"Grund"\n"p";"";"007";"";""\n')

    reports_df = spark.read.parquet(str(run(f"load-reports {tmp_path}/archive")))
    assert_rows(reports_df, [(date(2024, 1, 2), "p", None, "007", None, None)])
    output = run(f"select-keys persons person_id --key-list {report} --key-header Navn")
    assert spark.read.parquet(str(output)).first().first_name == "Bo"


def test_predict_loads_saved_model(spark, run, tmp_path):
    model_dir = run("train manager-level", tmp_path / "model")
    predictions_dir = run(f"predict manager-level --trained {model_dir}")
    assert_rows(spark.read.parquet(str(predictions_dir)), [("r", "leder", 1.0)])


def test_view(spark, run):
    assert (
        spark.read.parquet(str(run("view managers_with_level"))).first().level_rank
        == "3"
    )


@pytest.mark.parametrize(
    ("line", "target", "passed"),
    [
        ("export-areas", "export.export_area_lists", ""),
        ("export-delta", "export.export_directory_delta", ""),
        ("audit-alert --current a --previous b", "audit.run_alert", "'a', 'b'"),
        (
            "audit-alert --current a --previous b --code-page cp865",
            "audit.run_alert",
            "cp865",
        ),
        (
            "export --key-list k=a --code-page cp865",
            "export.run_export",
            "code_page='cp865'",
        ),
        ("audit-daily --from-archive", "audit.run_daily_audit", "run_date: date"),
        (
            "audit-rollover --repeat-from 2024-01-02",
            "audit.roll_over_daily",
            "date(2024, 1, 2)",
        ),
        (
            "audit-replay 2024-01-02T00:00Z",
            "audit.replay_audit",
            "datetime(2024, 1, 2, 0, 0",
        ),
        (
            "reconcile --login bo --root-dn DC=x",
            "reconcile.run_reconcile",
            "login='bo'",
        ),
        (
            "change-file --file-name x.ldif",
            "reconcile.run_change_file",
            "file_name='x.ldif'",
        ),
        (
            "place-from-jobs --spared-pattern OU=IT,",
            "reconcile.run_placement_from_jobs",
            "OU=IT,",
        ),
        (
            "merge --through 2024-01-02",
            "engagements.merge_deliveries",
            "date(2024, 1, 2)",
        ),
        ("end-dates --strict", "engagements.check_end_dates", "strict=True"),
        ("stream job-states", "job_streams.keep_job_states", "change_id"),
        ("stream change-counts", "job_streams.keep_change_counts", "change_id"),
        ("stream directory", "job_streams.keep_employee_directory", "change_id"),
        ("stream edit-sessions", "timelines.keep_edit_sessions", "change_id"),
        ("stream rehires", "timelines.keep_leaver_rehires", "change_id"),
        ("stream job-alerts", "alerts.keep_manager_job_alerts", "change_id"),
        ("stream report-alerts", "alerts.keep_report_outbox", "person_link"),
        ("stream placement", "accounts.keep_placement_orders", "org_path"),
    ],
)
def test_command_dispatches_to_job(run, line, target, passed):
    with patch(f"orgdata.cli.{target}", autospec=True) as mock_job:
        output = run(line)
    assert str(output) in mock_job.call_args.args and passed in repr(mock_job.call_args)


def test_report_headers_and_messages(run):
    options = (
        "--run-time 2030-01-31 --report-headers a b c d <e> --message 3={days_left}d"
    )
    output = run(f"audit-daily {options}")
    (report,), (page,) = parts(output / "report"), parts(
        output / "outbox" / "2030-01-31"
    )
    assert report.startswith(b'"a";"b";"c";"d";"<e>"\r\n') and report.endswith(
        b';"1d"\r\n'
    )
    assert b"<th>&lt;e&gt;</th>" in page and b"<td>1d</td>" in page


def test_export_with_custom_views_and_parameters(run, tmp_path):
    filter_sql = "SELECT first_name FROM persons WHERE person_id = :who"
    files = {"q": "FROM b", "b": "FROM a", "a": filter_sql}
    for name, sql in files.items():
        (tmp_path / name).write_text(sql)
    view_args = f"--view b={tmp_path}/b --view a={tmp_path}/a"
    command = f"export --formats csv --query-file {tmp_path}/q {view_args}"

    with pytest.raises(StepFailed, match="who"):
        run(command)
    assert not (tmp_path / "output").exists()
    assert parts(run(f"{command} --value who=p") / "csv") == [
        b'"first_name"\r\n"Bo"\r\n'
    ]
    assert parts(run(f"{command} --value who=q") / "csv") == [b'"first_name"\r\n']


def test_failed_import_preserves_previous_output(spark, run, tmp_path):
    def run_import(flag, flag_column="primær", output=tmp_path / "output"):
        jobs = pq.read_table(tmp_path / "data" / "engagements.parquet").drop_columns(
            "is_primary"
        )
        pq.write_table(
            jobs.append_column("Primær", [[flag]]), tmp_path / "data" / "job.parquet"
        )
        mapping = {
            "tables": {"engagements": "job"},
            "columns": {"is_primary": flag_column},
        }
        (tmp_path / "names.json").write_text(json.dumps(mapping))
        run(f"import --mapping {tmp_path}/names.json", output)

    def read_imported_flag():
        return (
            spark.read.parquet(f"{tmp_path}/output/engagements.parquet")
            .first()
            .is_primary
        )

    run_import(1)
    with pytest.raises(StepFailed, match="'job' lacks the columns .'absent'"):
        run_import(0, "absent")
    with pytest.raises(StepFailed, match="write engagements"):
        run_import("perhaps")
    with pytest.raises(StepFailed, match="also input"):
        run_import(0, output=tmp_path / "data")
    assert read_imported_flag() is True
    run_import(0)
    assert read_imported_flag() is False
