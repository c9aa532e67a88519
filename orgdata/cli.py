"""CLI entry point: run ``python -m orgdata <command>`` or ``spark-submit __main__.py``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orgdata.jobs import audit, capture, engagements, export, master_import, reconcile
from orgdata.jobs.export import FORMATS
from orgdata.models import account_owner, job_exit, manager_level
from orgdata.plans.employees import filter_by_keys
from orgdata.session import build_session
from orgdata.settings import Settings
from orgdata.sinks.formats import Csv, Json, Xml
from orgdata.sinks.tables import write_table
from orgdata.sources.csv_files import read_key_list, read_report_archive
from orgdata.sources.database import Database
from orgdata.sources.naming import Naming
from orgdata.sources.query_files import find_view_files, read_query
from orgdata.sources.schemas import SCHEMAS
from orgdata.sources.tables import Tables, read_table_stream
from orgdata.storage.deliveries import Delivery
from orgdata.streaming import accounts, alerts, timelines
from orgdata.streaming import engagements as job_streams
from orgdata.views import VIEWS, run_sql

PASSWORD_ENV_VAR = "ORGDATA_JDBC_PASSWORD"

_VALUE_TYPES = {
    "text": str,
    "int": int,
    "decimal": Decimal,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "date": date.fromisoformat,
    "time": datetime.fromisoformat,
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session, parsed arguments and settings passed to each command."""

    spark: SparkSession
    args: Namespace
    settings: Settings

    @property
    def output(self) -> str:
        return self.args.output

    @property
    def database(self) -> Database:
        if not self.args.jdbc_url:
            raise SystemExit("say where the input is, with --data or --jdbc-url")
        options = dict(self.args.jdbc_option)
        if password := os.environ.get(PASSWORD_ENV_VAR):
            options["password"] = password
        return Database(
            self.args.jdbc_url, options, self.args.jdbc_readers, self.args.work_schema
        )

    @property
    def naming(self) -> Naming:
        return (
            Naming.read(self.spark, self.args.mapping)
            if self.args.mapping
            else Naming()
        )

    @property
    def tables(self) -> Tables:
        spark = self.spark
        data_dir = self.args.data
        mapping = self.args.mapping
        if not data_dir:
            return self.database.tables(spark, self.naming)
        return (
            self.naming.in_folder(spark, data_dir)
            if mapping
            else Tables.from_folder(spark, data_dir)
        )

    def stream(self, table: str = "engagement_changes") -> DataFrame:
        if not self.args.data or self.args.mapping:
            raise SystemExit(
                "a stream needs --data, with the usual table and column names"
            )
        return read_table_stream(
            self.spark, self.args.data, table, self.args.files_per_batch
        )


Command = Callable[[CommandContext], object]

_STREAMS: dict[str, Command] = {
    "job-states": lambda run: job_streams.keep_job_states(run.stream(), run.output),
    "change-counts": lambda run: job_streams.keep_change_counts(
        run.stream(), run.output
    ),
    "directory": lambda run: job_streams.keep_employee_directory(
        run.stream(), run.tables, run.settings, run.output
    ),
    "edit-sessions": lambda run: timelines.keep_edit_sessions(run.stream(), run.output),
    "rehires": lambda run: timelines.keep_leaver_rehires(run.stream(), run.output),
    "job-alerts": lambda run: alerts.keep_manager_job_alerts(
        run.stream(), run.tables, run.settings, run.output
    ),
    "report-alerts": lambda run: alerts.keep_report_outbox(
        run.stream("audit_reports"), run.output
    ),
    "placement": lambda run: accounts.keep_placement_orders(
        run.stream("accounts"), run.tables.directory_objects, run.settings, run.output
    ),
}

_TRAINERS = {
    "manager-level": lambda tables, _, path: manager_level.train_manager_level_model(
        tables, path
    ),
    "job-exit": job_exit.train_job_exit_model,
    "account-owner": account_owner.train_account_owner_model,
}
_PREDICTORS = {
    "manager-level": lambda tables, _, path: manager_level.apply_manager_level_model(
        tables, path
    ),
    "job-exit": job_exit.apply_job_exit_model,
    "account-owner": lambda tables, _, path: account_owner.apply_account_owner_model(
        tables, path
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orgdata").setLevel(logging.INFO)
    args.command(
        CommandContext(build_session(f"orgdata {args.name}"), args, _settings(args))
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orgdata", description="Jobs on staff and organisation data."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    common = _build_common_parser()

    def add_command(name: str, summary: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    def wrap_job(job_func: Callable[..., object], *arg_names: str) -> Command:
        """Wrap a job as a command, passing tables, settings, output and the named CLI arguments."""
        return lambda run: job_func(
            run.tables,
            run.settings,
            run.output,
            **{name: vars(run.args)[name] for name in arg_names},
        )

    add_command("import", "copy the eight master tables into a data folder", _import)
    subparser = add_command(
        "view", "write a built-in view or report as a Parquet table", _write_view
    )
    subparser.add_argument("view", choices=VIEWS, metavar="view", help=", ".join(VIEWS))

    subparser = add_command(
        "sql", "write the result of a Spark SQL file as a Parquet table", _write_sql
    )
    subparser.add_argument("query_file")
    _add_query_options(subparser)

    subparser = add_command(
        "select-keys", "write the rows whose key is in a CSV list", _select_keys
    )
    subparser.add_argument("table", choices=SCHEMAS, metavar="table")
    subparser.add_argument("column", help="the table's key column")
    subparser.add_argument("--key-list", required=True, help="a CSV file or folder")
    subparser.add_argument(
        "--key-header", help="the list's key column; default: that of the table"
    )
    _add_csv_options(subparser)

    subparser = add_command(
        "load-reports", "write an archive of CSV reports as one table", _load_reports
    )
    subparser.add_argument("archive", help="a folder of run_date=<day> folders")
    _add_csv_options(subparser)

    _add_export_options(
        add_command("export", "deliver a query as CSV, JSON and XML", _export)
    )
    subparser = add_command(
        "extract", "deliver a database's answer to a query file as files", _extract
    )
    subparser.add_argument("query_file")
    _add_delivery_options(subparser)
    subparser = add_command(
        "old-versions",
        "list the replaced output that a delivery keeps",
        _list_old_versions,
    )
    subparser.add_argument(
        "--keep", type=int, default=0, help="leave out so many of the latest"
    )
    add_command(
        "export-areas",
        "deliver one job list per top-level area",
        wrap_job(export.export_area_lists),
    )
    add_command(
        "export-delta",
        "deliver the changed directory records",
        wrap_job(export.export_directory_delta),
    )

    add_command(
        "audit-report",
        "write the manager audit as a CSV report",
        wrap_job(audit.run_report),
    )
    subparser = add_command(
        "audit-alert", "compare two CSV reports; the output is the outbox", _alert
    )
    subparser.add_argument("--current", required=True, help="today's report")
    subparser.add_argument(
        "--previous", required=True, help="the folder that keeps the last report"
    )
    _add_csv_options(subparser)
    subparser = add_command(
        "audit-daily", "report, compare, alert and keep the baseline", _daily_audit
    )
    subparser.add_argument(
        "--from-archive",
        action="store_true",
        help="take the first baseline from audit_reports",
    )
    add_command(
        "audit-notices",
        "hand each finding to the nearest manager",
        wrap_job(audit.run_notices),
    )
    subparser = add_command(
        "audit-rollover", "log each day of audit_reports as a run", _roll_over
    )
    subparser.add_argument("--repeat-from", type=date.fromisoformat, metavar="DAY")
    subparser = add_command(
        "audit-replay", "backfill the audit", wrap_job(audit.replay_audit, "run_times")
    )
    subparser.add_argument("run_times", nargs="+", type=datetime.fromisoformat)

    subparser = add_command(
        "reconcile",
        "plan the changes to the account directory",
        wrap_job(reconcile.run_reconcile, "login", "account_id"),
    )
    subparser.add_argument("--login", help="place only this account")
    subparser.add_argument(
        "--account-id", help="chooses among accounts that share the login"
    )
    subparser = add_command(
        "change-file",
        "deliver the changes to the account directory as one LDIF file",
        wrap_job(reconcile.run_change_file, "file_name"),
    )
    subparser.add_argument("--file-name", default=reconcile.CHANGE_FILE)
    add_command(
        "place-from-jobs",
        "plan moves from staff data",
        wrap_job(reconcile.run_placement_from_jobs),
    )

    subparser = add_command(
        "capture", "add what a snapshot of the jobs changes to a feed", _capture
    )
    subparser.add_argument("snapshot", help="a Parquet table of all current jobs")
    subparser.add_argument(
        "--taken-at", type=datetime.fromisoformat, required=True, metavar="TIME"
    )
    subparser = add_command(
        "merge", "merge the change feed into a stored job table", _merge
    )
    subparser.add_argument("--through", type=date.fromisoformat, metavar="DAY")
    subparser = add_command(
        "end-dates",
        "quarantine bad dates",
        wrap_job(engagements.check_end_dates, "strict"),
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail if there are any"
    )

    subparser = add_command(
        "stream", "work off a stream", lambda run: _STREAMS[run.args.stream](run)
    )
    subparser.add_argument("stream", choices=_STREAMS)
    subparser.add_argument("--files-per-batch", type=int)
    subparser = add_command(
        "train", "train and store a model, and write its predictions", _train
    )
    subparser.add_argument("model", choices=_TRAINERS)
    subparser = add_command(
        "predict", "write the predictions of a stored model", _predict
    )
    subparser.add_argument("model", choices=_PREDICTORS)
    subparser.add_argument(
        "--trained", required=True, help="the output folder of the train command"
    )
    subparser = add_command(
        "suggest-owners",
        "apply a stored account-owner model to account_arrivals",
        wrap_job(account_owner.suggest_for_arrivals, "trained"),
    )
    subparser.add_argument(
        "--trained", required=True, help="the output folder of the train command"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_typed_key_value(text: str) -> tuple[str, object]:
    key, value = _parse_key_value(text)
    name, _, type_name = key.partition(":")
    try:
        return name, _VALUE_TYPES[type_name or "text"](value)
    except (LookupError, ValueError, ArithmeticError) as error:
        raise ArgumentTypeError(
            f"{value!r} is not a value of a type {type_name!r}"
        ) from error


_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "type": _parse_key_value,
    "default": [],
    "metavar": "NAME=VALUE",
}
_CLI_SETTINGS_FIELDS = [field for field in fields(Settings) if field.name != "messages"]


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    io_group = parser.add_argument_group("input and output")
    io_group.add_argument("--data", help="the folder that holds <table>.parquet")
    io_group.add_argument(
        "--jdbc-url", help=f"a database; the password is ${PASSWORD_ENV_VAR}"
    )
    io_group.add_argument("--jdbc-option", **_KEY_VALUE_ARG_OPTIONS)
    io_group.add_argument("--jdbc-readers", type=int, default=8)
    io_group.add_argument(
        "--work-schema", help="where in the database work tables may be made"
    )
    io_group.add_argument(
        "--mapping", help="a JSON file with your own table and column names"
    )
    io_group.add_argument("--output", required=True, help="the job's own folder")

    settings_group = parser.add_argument_group("settings")
    defaults = Settings()
    settings_group.add_argument(
        "--message", **_KEY_VALUE_ARG_OPTIONS, help="a rule's number and its message"
    )
    for field in _CLI_SETTINGS_FIELDS:
        default = getattr(defaults, field.name)
        kwargs = {
            tuple: {"nargs": "+"},
            datetime: {"type": datetime.fromisoformat},
            int: {"type": int},
        }.get(type(default), {})
        default_label = "now" if isinstance(default, datetime) else default
        flag = "--" + field.name.replace("_", "-")
        settings_group.add_argument(
            flag, metavar="VALUE", help=f"default: {default_label}", **kwargs
        )
    return parser


def _settings(args: Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name) for field in _CLI_SETTINGS_FIELDS
    }
    return Settings(
        messages={int(rule): text for rule, text in args.message},
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
            if value is not None
        },
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--value",
        **_KEY_VALUE_ARG_OPTIONS
        | {"type": _parse_typed_key_value, "metavar": "NAME[:TYPE]=VALUE"},
        help=f"a value for :NAME in the query; the types are {', '.join(_VALUE_TYPES)}",
    )
    parser.add_argument(
        "--view",
        **_KEY_VALUE_ARG_OPTIONS,
        help="a view of your own and the file that defines it",
    )
    parser.add_argument(
        "--view-folder",
        action="append",
        default=[],
        help="a folder with one view per .sql file",
    )


def _add_csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--code-page", help="for CSV input that is not UTF-8, as in windows-1252"
    )


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument("--query-file", help="default: the employee directory")
    parser.add_argument(
        "--in-database",
        action="store_true",
        help="let the database run the query, in its dialect",
    )
    parser.add_argument("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    _add_delivery_options(parser)


def _add_delivery_options(parser: ArgumentParser) -> None:
    _add_query_options(parser)
    parser.add_argument(
        "--key-list",
        **_KEY_VALUE_ARG_OPTIONS,
        help="for a database: a CSV list for :NAME",
    )
    parser.add_argument(
        "--key-header",
        **_KEY_VALUE_ARG_OPTIONS,
        help="that list's key column; default: NAME",
    )
    _add_csv_options(parser)
    parser.add_argument(
        "--split-by", help="for a database: the column to split reads on"
    )
    parser.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    parser.add_argument(
        "--file",
        **_KEY_VALUE_ARG_OPTIONS | {"metavar": "FORMAT=NAME"},
        help="write the format as this one file",
    )
    parser.add_argument(
        "--by-pointer",
        action="store_true",
        help="publish without moving data, for object stores",
    )
    parser.add_argument(
        "--bom",
        nargs="*",
        choices=FORMATS,
        default=["xml"],
        help="formats with a byte order mark",
    )
    parser.add_argument("--nest-json", action=BooleanOptionalAction, default=True)
    parser.add_argument("--xml-root", default=Xml.root_tag)
    parser.add_argument("--xml-row", default=Xml.row_tag)
    parser.add_argument("--xml-key-attribute", action="store_true")


def _export(run: CommandContext) -> None:
    settings = _build_export_settings(run, run.args.formats)
    if run.args.in_database:
        export.run_database_export(
            run.spark, run.database, run.output, settings, run.args.split_by
        )
    else:
        export.run_export(run.tables, run.settings, run.output, settings)


def _extract(run: CommandContext) -> None:
    if not run.args.file:
        raise SystemExit("name at least one file, as in --file csv=jobs.csv")
    settings = _build_export_settings(run, [fmt for fmt, _ in run.args.file])
    export.run_database_export(
        run.spark, run.database, run.output, settings, run.args.split_by
    )


def _resolve_view_files(run: CommandContext) -> dict[str, str]:
    """Map view names to SQL files. ``--view`` takes precedence over ``--view-folder``."""
    overrides = {name.lower(): path for name, path in run.args.view}
    return find_view_files(run.spark, run.args.view_folder) | overrides


def _build_export_settings(
    run: CommandContext, enabled_formats: Sequence[str]
) -> export.ExportSettings:
    args = run.args
    headers = {name: name for name, _ in args.key_list} | dict(args.key_header)
    formats = {
        "csv": Csv("csv" in args.bom),
        "json": Json("json" in args.bom),
        "xml": Xml(
            "xml" in args.bom, args.xml_root, args.xml_row, args.xml_key_attribute
        ),
    }
    return export.ExportSettings(
        **{
            name: fmt if name in enabled_formats else None
            for name, fmt in formats.items()
        },
        nest_json=args.nest_json,
        query_file=args.query_file,
        order_by=tuple(args.order_by),
        view_files=_resolve_view_files(run),
        values=dict(args.value),
        key_lists={
            name: export.KeyList(path, headers[name], args.code_page)
            for name, path in args.key_list
        },
        file_names=dict(args.file),
        by_pointer=args.by_pointer,
    )


def _list_old_versions(run: CommandContext) -> None:
    for path in Delivery(run.spark, run.output).superseded(run.args.keep):
        print(path)


def _import(run: CommandContext) -> None:
    master_import.import_master_data(run.tables, run.output)


def _write_view(run: CommandContext) -> None:
    write_table(VIEWS[run.args.view](run.tables, run.settings), run.output)


def _write_sql(run: CommandContext) -> None:
    sql = read_query(run.spark, run.args.query_file)
    views = {
        name: read_query(run.spark, path)
        for name, path in _resolve_view_files(run).items()
    }
    write_table(
        run_sql(run.tables, run.settings, sql, dict(run.args.value), views), run.output
    )


def _select_keys(run: CommandContext) -> None:
    args = run.args
    header = args.key_header or args.column
    keys = read_key_list(run.spark, args.key_list, header, code_page=args.code_page)
    if args.data:
        df = run.tables[args.table]
    else:
        df = run.database.rows_like_keys(args.table, args.column, keys, run.naming)
    write_table(filter_by_keys(df, args.column, keys), run.output)


def _load_reports(run: CommandContext) -> None:
    write_table(
        read_report_archive(run.spark, run.args.archive, run.args.code_page), run.output
    )


def _alert(run: CommandContext) -> None:
    paths = run.args.current, run.args.previous, run.output
    audit.run_alert(run.spark, run.settings, *paths, code_page=run.args.code_page)


def _daily_audit(run: CommandContext) -> None:
    tables = run.tables
    archive = tables.audit_reports if run.args.from_archive else None
    audit.run_daily_audit(tables, run.settings, run.output, archive)


def _roll_over(run: CommandContext) -> None:
    audit.roll_over_daily(run.tables.audit_reports, run.output, run.args.repeat_from)


def _capture(run: CommandContext) -> None:
    snapshot = capture.read_snapshot(run.spark, run.args.snapshot, run.naming)
    capture.capture_snapshot(run.tables, snapshot, run.args.taken_at, run.output)


def _merge(run: CommandContext) -> None:
    engagements.merge_deliveries(run.tables, run.output, run.args.through)


def _train(run: CommandContext) -> None:
    predictions = _TRAINERS[run.args.model](run.tables, run.settings, run.output)
    write_table(predictions, f"{run.output}/predictions")


def _predict(run: CommandContext) -> None:
    write_table(
        _PREDICTORS[run.args.model](run.tables, run.settings, run.args.trained),
        run.output,
    )
