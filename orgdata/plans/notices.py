"""Route audit findings to the managers responsible for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    when,
)

from orgdata.operators.joins import lookup
from orgdata.operators.ordering import OrderedGroups
from orgdata.plans.audit import Audit
from orgdata.plans.employees import primary_email
from orgdata.plans.managers import build_staff_manager_chains, with_nearest_manager
from orgdata.plans.reports import with_links
from orgdata.settings import Settings
from orgdata.sinks.formats import Csv
from orgdata.sources.schemas import REPORT_COLUMNS, string_schema
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize


def audit_notices(tables: Tables, settings: Settings) -> DataFrame:
    """Build one report per ``recipient_id`` as CSV records, with the header at ``position`` 0.

    Each finding is routed to the nearest manager of its unit (falling back to its job's unit),
    excluding the person the finding is about. Findings with no such manager are grouped under a
    null recipient. Report size is unbounded.
    """
    layout = Csv(headers=settings.report_headers).layout(string_schema(REPORT_COLUMNS))
    findings = with_links(
        Audit(tables, settings).findings(), tables, settings.host
    ).select(
        "person_id",
        coalesce("unit_id", "job_unit_id").alias("unit_id"),
        lower("reason").alias("reason"),
        lower("person_link").alias("name"),
        layout.record.alias("record"),
    )
    routed = with_nearest_manager(
        findings, build_staff_manager_chains(tables, settings)
    )
    # The serial number is a tiebreaker, so duplicate findings get distinct positions.
    sort_columns = ["reason", "name", "record", "serial"]
    numbered = routed.withColumn("serial", monotonically_increasing_id())
    records = materialize(
        numbered.selectExpr("manager_id AS recipient_id", *sort_columns)
    )
    reports = OrderedGroups.of(records, ["recipient_id"], sort_columns)
    reports = reports.scan(total_before={"before": lit(1)})

    header = struct(
        lit(0).cast("long").alias("position"), lit(layout.header).alias("record")
    )
    data_row = struct((col("before") + 1).alias("position"), "record")
    entries = when(col("before") == 0, array(header, data_row)).otherwise(
        array(data_row)
    )
    emails = primary_email(tables, settings).selectExpr(
        "person_id AS recipient_id", "email"
    )
    notices = lookup(
        reports.rows.select("recipient_id", inline(entries)), emails, "recipient_id"
    )
    return notices.select("recipient_id", "email", "position", "record")
