"""Build audit reports with links and track changes in findings between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    lower,
    max_by,
    row_number,
)

from orgdata.functions.markup import escape_html, person_link, unit_link
from orgdata.functions.text import empty_if_null, full_name
from orgdata.operators.joins import flag_match, lookup
from orgdata.operators.ordering import rank_by_collation
from orgdata.plans.audit import manager_audit
from orgdata.plans.units import with_parent_name
from orgdata.settings import Settings
from orgdata.sources.schemas import REPORT_COLUMNS
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize

DANISH_IGNORING_CASE = "da_CI"


def with_links(df: DataFrame, tables: Tables, host: str) -> DataFrame:
    """Add links to each row's person and unit, null where those are unknown.

    ``person_link`` and ``unit_link`` contain the raw names; ``person_html`` and ``unit_html``
    contain the HTML-escaped names.
    """
    name = full_name("first_name", "last_name")
    names = tables.persons.select("person_id", name.alias("_person"))
    units = with_parent_name(tables.units).selectExpr(
        "unit_id", "name AS _unit", "parent_name AS _parent"
    )
    enriched = lookup(lookup(df, names, "person_id"), units, "unit_id")
    return enriched.select(
        *df.columns,
        person_link("person_id", "_person", host).alias("person_link"),
        unit_link("unit_id", "_unit", "_parent", host).alias("unit_link"),
        person_link("person_id", escape_html("_person"), host).alias("person_html"),
        unit_link("unit_id", escape_html("_unit"), escape_html("_parent"), host).alias(
            "unit_html"
        ),
    )


def audit_report(tables: Tables, settings: Settings) -> DataFrame:
    """Return the current run's findings as report rows, with ``rule_id`` and HTML-safe links."""
    findings = with_links(manager_audit(tables, settings), tables, settings.host)
    return findings.select("rule_id", *REPORT_COLUMNS, "person_html", "unit_html")


def report_order() -> list[Column | str]:
    """Return the report sort keys: reason, then name.

    The remaining keys only reduce skew by spreading one person's findings across tasks.
    """
    return [
        lower("reason"),
        lower("person_link"),
        "unit_link",
        "job_number",
        "end_date",
    ]


def link_key(link_column: str) -> Column:
    """Return the join key for comparing runs: the lowercase link, with null treated as empty."""
    return lower(empty_if_null(link_column))


def flag_new(
    current: DataFrame,
    previous: DataFrame,
    link_columns: Sequence[str] = ("person_link",),
    flag_column: str = "is_new",
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``flag_column``, true when no previous row matches on ``per`` and ``link_columns``."""
    keys = {f"_{column}": link_key(column) for column in link_columns}
    seen = flag_match(
        current.withColumns(keys), previous.withColumns(keys), [*per, *keys], "_seen"
    )
    return seen.select(*current.columns, (~col("_seen")).alias(flag_column))


def build_run_calendar(reports: DataFrame) -> DataFrame:
    """Return each ``run_date`` with its ``run_number`` and ``next_run``.

    With at most one row per calendar day, this is safe to sort in one task and to broadcast.
    """
    window = Window.orderBy("run_date")
    run_dates = reports.select("run_date").distinct()
    calendar = run_dates.withColumns(
        {
            "run_number": row_number().over(window),
            "next_run": lead("run_date").over(window),
        }
    )
    return broadcast(calendar)


def shift_to_next_run(reports: DataFrame) -> DataFrame:
    """Shift ``run_date`` forward by one run so each run can be joined to the previous one."""
    with_calendar = reports.join(build_run_calendar(reports), "run_date")
    return with_calendar.withColumn("run_date", col("next_run")).select(
        *reports.columns
    )


def flag_new_findings(reports: DataFrame) -> DataFrame:
    """Flag the new findings in each archived run, both by person and by (person, unit)."""
    previous = shift_to_next_run(reports)
    flagged = flag_new(reports, previous, per=["run_date"])
    link_columns = ["person_link", "unit_link"]
    return flag_new(
        flagged, previous, link_columns, "is_new_for_unit", per=["run_date"]
    )


def filter_runs_with_new_findings(
    reports: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Return all rows, with ``is_new``, from runs that have at least one new finding.

    Resolved findings don't count. The first run is compared with ``baseline``, the rows of one
    earlier run.
    """
    history = reports if baseline is None else reports.unionByName(baseline)
    flagged = materialize(
        flag_new(reports, shift_to_next_run(history), per=["run_date"])
    )
    alert_dates = flagged.where("is_new").select("run_date").distinct()
    return flagged.join(broadcast(alert_dates), "run_date", "left_semi")


def finding_episodes(reports: DataFrame) -> DataFrame:
    """Return one row per person and streak of consecutive runs in which they have findings."""
    person_runs = reports.select(
        link_key("person_link").alias("person_key"), "run_date"
    )
    person_runs = (
        person_runs.where("person_key != ''")
        .distinct()
        .join(build_run_calendar(reports), "run_date")
    )
    # Gaps and islands: with at most one row per person and run, the run number minus the row
    # number is constant within a streak.
    person_window = Window.partitionBy("person_key")
    streak_id = col("run_number") - row_number().over(person_window.orderBy("run_date"))
    episodes = (
        person_runs.withColumn("series", streak_id)
        .groupBy("person_key", "series")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").alias("runs"),
            max_by("next_run", "run_date").alias("resolved_on"),
        )
    )
    return episodes.select(
        "person_key",
        row_number().over(person_window.orderBy("first_date")).alias("episode"),
        "first_date",
        "last_date",
        "runs",
        "resolved_on",
        datediff(coalesce("resolved_on", "last_date"), "first_date").alias("days_open"),
    )


def build_daily_run_log(reports: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Compare the report for each date in ``run_dates`` with the previous day's report.

    A day without rows is treated as an empty report. Findings are counted once per person and
    day, and the result is reused as the next day's baseline.
    """
    daily_counts = reports.groupBy(
        "run_date", link_key("person_link").alias("person")
    ).count()
    with_baseline = daily_counts.selectExpr(
        "person",
        "stack(2, run_date, count, false, run_date + 1, 0L, true) AS (run_date, findings, known)",
    )
    totals = (
        with_baseline.groupBy("run_date", "person")
        .agg(F.sum("findings").alias("findings"), bool_or("known").alias("known"))
        .groupBy("run_date")
        .agg(
            F.sum("findings").alias("findings"),
            expr("sum(if(known, 0, findings)) AS new_findings"),
            expr("count_if(findings = 0) AS resolved_persons"),
        )
    )
    run_log = run_dates.join(totals, "run_date", "left").fillna(0)
    return run_log.withColumn("alerted", col("new_findings") > 0)


def rank_findings(
    reports: DataFrame, collation: str = DANISH_IGNORING_CASE
) -> DataFrame:
    """Add ``sort_rank`` within each run, ordering by reason and then name using ``collation``."""
    sort_columns = ["reason", "person_link"]
    return rank_by_collation(
        reports, ["run_date"], sort_columns, collation, "sort_rank"
    )
