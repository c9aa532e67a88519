"""The manager audit: nine data-quality rules on manager roles and managerial jobs.

Rules 1 to 3 check the holder's primary job and rules 4 to 7 check the role; only the first of these
that a role violates is reported. Rule 8 (a managerial title without a role) and rule 9 (multiple
managers on one unit) are reported independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from orgdata.functions.dates import days_until, is_due_within, parse_end_date
from orgdata.functions.rules import all_matches, first_match, holds
from orgdata.functions.text import is_blank, is_one_of, starts_with
from orgdata.operators.grouping import count_per_key, duplicate_key_counts
from orgdata.operators.joins import (
    flag_match,
    inner_join,
    lookup,
    repeat_rows,
    anti_join,
)
from orgdata.operators.sets import union_by_name
from orgdata.plans.managers import (
    build_manager_chains,
    staff_registrations,
    staff_roles,
    with_nearest_manager,
)
from orgdata.plans.units import explode_to_ancestors, unit_lineages
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize

NO_JOB = 1
WRONG_JOB_TYPE = 2
JOB_ENDING = 3
RETIRED_UNIT = 4
MANAGES_PARENT = 5
WRONG_MANAGER_TYPE = 6
NO_LEVEL = 7
TITLE_WITHOUT_ROLE = 8
SEVERAL_MANAGERS = 9

ROLE_ID_COLUMNS = ("role_id", "person_id", "unit_id")
JOB_DETAIL_COLUMNS = ("engagement_id", "job_number", "end_date")
FINDING_COLUMNS = ("rule_id", *ROLE_ID_COLUMNS, *JOB_DETAIL_COLUMNS, "reason")


def build_job_rules(settings: Settings, as_of: Column | str) -> dict[int, Column]:
    """Return the violation conditions for a manager's primary job at ``as_of``, by rule ID."""
    return {
        NO_JOB: is_blank("job_number"),
        WRONG_JOB_TYPE: ~is_one_of("type_title", [settings.monthly_type]),
        JOB_ENDING: is_due_within(
            parse_end_date("end_date"), as_of, settings.horizon_days
        ),
    }


def build_role_rules(settings: Settings) -> dict[int, Column]:
    """Return the violation conditions for roles from ``with_unit_attributes``, by rule ID."""
    return {
        RETIRED_UNIT: col("is_retired"),
        MANAGES_PARENT: (col("parent_roles") > 0)
        & (col("parent_id") != settings.root_unit_id),
        WRONG_MANAGER_TYPE: ~col("type_id").eqNullSafe(settings.manager_type_id),
        NO_LEVEL: is_blank("level_id"),
    }


def with_unit_attributes(
    roles: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add ``parent_id``, ``is_retired`` and ``parent_roles`` to each role.

    ``parent_roles`` is the number of roles the same person holds on the parent unit.
    """
    is_retired = starts_with("path", settings.retired_prefix).alias("is_retired")
    enriched = lookup(
        roles, tables.units.select("unit_id", "parent_id", is_retired), "unit_id"
    )
    join_keys = ["person_id", "parent_id"]
    assignments = tables.manager_roles.select("person_id", "unit_id").toDF(*join_keys)
    return lookup(
        enriched, count_per_key(assignments, join_keys, "parent_roles"), join_keys
    )


def find_multi_manager_units(tables: Tables, settings: Settings) -> DataFrame:
    """Return units with more than one staff manager, with their ``registrations`` count."""
    return duplicate_key_counts(
        staff_registrations(tables, settings), ["unit_id"], "registrations"
    )


def cross_join_run_times(df: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Replicate each row once per ``run_time``."""
    times = [lit(time) for time in run_times]
    return df.withColumn(
        "run_time", times[0] if len(times) == 1 else explode(array(*times))
    )


class Audit:
    """Evaluate the audit rules for one or more run times in a single pass.

    Defaults to the stored jobs at the configured run time. For a replay, ``jobs`` holds a snapshot
    of the jobs known at each of the ``run_times``, identified by a ``run_time`` column.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings,
        run_times: Sequence[datetime] = (),
        jobs: DataFrame | None = None,
    ) -> None:
        self._tables = tables
        self._settings = settings
        self._run_times = run_times or [settings.run_time]
        self._jobs = (
            cross_join_run_times(tables.engagements, self._run_times)
            if jobs is None
            else jobs
        )

    @staticmethod
    def relevant_jobs(jobs: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
        """Filter to audited jobs: role holders' primary jobs and jobs with a managerial title."""
        return _flag_relevant_jobs(jobs, tables, settings).drop("holds_role")

    @cached_property
    def _checked(self) -> DataFrame:
        """Relevant jobs, plus a placeholder row per role holder and run time.

        Materialized so that the jobs table, the largest input, is filtered only once.
        """
        jobs = _flag_relevant_jobs(self._jobs, self._tables, self._settings)
        holders = self._tables.manager_roles.select("person_id").distinct()
        placeholders = cross_join_run_times(holders, self._run_times).withColumn(
            "is_blank", lit(True)
        )
        return materialize(union_by_name(jobs, placeholders))

    def with_primary_jobs(self, roles: DataFrame) -> DataFrame:
        """Join each role to its holder's primary jobs, with null job columns if there are none."""
        keys = ["run_time", "person_id"]
        primary = self._checked.where("holds_role AND is_primary")
        unmatched = anti_join(
            self._checked.where("is_blank").select(*keys), primary, keys
        )
        jobs = union_by_name(
            primary.select(*keys, "type_title", *JOB_DETAIL_COLUMNS), unmatched
        )
        return inner_join(
            cross_join_run_times(roles, self._run_times), jobs, keys, null_safe=True
        )

    @cached_property
    def _registrations(self) -> DataFrame:
        """One row per registration and primary job, with its first violation of rules 1 to 7."""
        tables, settings = self._tables, self._settings
        roles = with_unit_attributes(
            staff_registrations(tables, settings), tables, settings
        )
        roles = self.with_primary_jobs(
            lookup(roles, find_multi_manager_units(tables, settings), "unit_id")
        )
        rule_id = first_match(
            build_job_rules(settings, "run_time") | build_role_rules(settings)
        )
        days_left = days_until(parse_end_date("end_date"), "run_time")
        evaluated = roles.withColumn("rule_id", rule_id)
        return evaluated.withColumn(
            "days_left", when(col("rule_id") == JOB_ENDING, days_left)
        )

    def role_findings(self) -> DataFrame:
        """Return rule 1 to 7 findings, one per registration, primary job and parent-unit role."""
        violations = self._registrations.where("rule_id IS NOT NULL")
        return repeat_rows(violations, col("parent_roles")).select(
            "run_time", *ROLE_ID_COLUMNS, *JOB_DETAIL_COLUMNS, "rule_id", "days_left"
        )

    def titles_without_role(self) -> DataFrame:
        """Return jobs with a managerial title whose holder has no manager role (rule 8)."""
        classes = self._tables.classes.selectExpr(
            "class_id AS job_class_id", "code AS class_code", "title AS class_title"
        )
        classified = lookup(
            self._checked.where("NOT holds_role"), classes, "job_class_id"
        )
        return classified.withColumnRenamed("unit_id", "job_unit_id").select(
            "run_time",
            "person_id",
            "job_unit_id",
            *JOB_DETAIL_COLUMNS,
            "class_code",
            "class_title",
        )

    def several_managers(self) -> DataFrame:
        """Return registrations and primary jobs for units with multiple registrations (rule 9)."""
        violations = self._registrations.where("registrations IS NOT NULL")
        return violations.select(
            "run_time", *ROLE_ID_COLUMNS, *JOB_DETAIL_COLUMNS, "registrations"
        )

    def findings(self) -> DataFrame:
        """Return the findings of all nine rules with their messages, per ``run_time``.

        Rule 8 findings have no role, so ``unit_id`` is null; the job's unit is in ``job_unit_id``.
        """
        unit_rule_expr = f"if(registrations IS NULL, NULL, {SEVERAL_MANAGERS})"
        unpivot_expr = (
            f"stack(2, rule_id, parent_roles, {unit_rule_expr}, 1L) AS (rule_id, times)"
        )
        detail_cols = ["run_time", *ROLE_ID_COLUMNS, *JOB_DETAIL_COLUMNS, "days_left"]
        role_results = self._registrations.selectExpr(*detail_cols, unpivot_expr)
        violations = union_by_name(
            repeat_rows(role_results.where("rule_id IS NOT NULL"), col("times")),
            self.titles_without_role().withColumn("rule_id", lit(TITLE_WITHOUT_ROLE)),
        ).withColumn("required_type", lit(self._settings.monthly_type))
        with_reasons = violations.withColumn(
            "reason", _build_rule_message(self._settings)
        )
        return with_reasons.select("run_time", *FINDING_COLUMNS, "job_unit_id")


def _flag_relevant_jobs(
    jobs: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    is_managerial = is_one_of("job_title", settings.managerial_titles)
    candidates = jobs.where(col("is_primary") | is_managerial)
    flagged = flag_match(candidates, tables.manager_roles, "person_id", "holds_role")
    return flagged.where(col("holds_role") | is_managerial)


def _build_rule_message(settings: Settings) -> Column:
    """Render the message template for the row's rule; null if any referenced column is null."""
    cases = []
    for rule_id, template in settings.messages.items():
        parts = [lit("")]
        for text, name, _, _ in Formatter().parse(template):
            parts += [lit(text), col(name).cast("string")] if name else [lit(text)]
        cases.append(when(col("rule_id") == rule_id, concat(*parts)))
    return coalesce(*cases)


def manager_audit(tables: Tables, settings: Settings) -> DataFrame:
    """Return all findings for the stored data at the configured run time."""
    return Audit(tables, settings).findings().select(*FINDING_COLUMNS)


def find_all_rule_violations(tables: Tables, settings: Settings) -> DataFrame:
    """Return every rule that each staff role violates; the audit report shows only the first.

    Job checks are aggregated per person before the join to roles to avoid fan-out.
    """
    job_rules = build_job_rules(settings, lit(settings.run_time))
    violation_flags = (
        tables.engagements.where("is_primary")
        .groupBy("person_id")
        .agg(
            *[
                bool_or(violated).alias(f"breaks_{rule}")
                for rule, violated in job_rules.items()
            ]
        )
    )
    roles = with_unit_attributes(staff_roles(tables, settings), tables, settings)
    roles = lookup(roles, find_multi_manager_units(tables, settings), "unit_id")
    roles = lookup(roles, violation_flags, "person_id").fillna(
        {f"breaks_{NO_JOB}": True}
    )
    rules = {
        **{rule: col(f"breaks_{rule}") for rule in job_rules},
        **build_role_rules(settings),
        SEVERAL_MANAGERS: col("registrations").isNotNull(),
    }
    return roles.select(*ROLE_ID_COLUMNS, all_matches(rules).alias("rule_ids")).where(
        "size(rule_ids) > 0"
    )


def roll_up_findings(tables: Tables, settings: Settings) -> DataFrame:
    """Count findings per rule for each unit and its subtree. Rule 8 uses the job's unit."""
    findings = Audit(tables, settings).findings()
    unit_findings = findings.withColumn("unit_id", coalesce("unit_id", "job_unit_id"))
    counts = count_per_key(
        unit_findings, ["unit_id", "rule_id", "person_id"], "findings"
    )
    return (
        explode_to_ancestors(counts, unit_lineages(tables.units))
        .groupBy("unit_id", "rule_id")
        .agg(
            expr("sum(if(distance = 0, findings, 0)) AS own_findings"),
            F.sum("findings").alias("subtree_findings"),
            count_distinct("person_id").alias("subtree_persons"),
        )
    )


def departing_manager_cover(tables: Tables, settings: Settings) -> DataFrame:
    """Return jobs whose manager's employment is ending, with the nearest non-departing manager."""
    now = lit(settings.run_time)
    is_ending = holds(first_match(build_job_rules(settings, now)) == JOB_ENDING)
    departures = (
        tables.engagements.where(col("is_primary") & is_ending)
        .groupBy("person_id")
        .agg(F.min(days_until(parse_end_date("end_date"), now)).alias("days_left"))
    )
    roles = staff_roles(tables, settings).select("unit_id", "person_id")
    roles = materialize(lookup(roles, departures, "person_id"))
    departing_managers = (
        roles.selectExpr("person_id AS leaver_id", "days_left").dropna().distinct()
    )

    id_cols = ["engagement_id", "person_id", "unit_id"]
    jobs_with_manager = with_nearest_manager(
        tables.engagements.select(*id_cols), build_manager_chains(tables.units, roles)
    ).selectExpr(*id_cols, "manager_id AS leaver_id")
    reassigned_jobs = with_nearest_manager(
        inner_join(jobs_with_manager, departing_managers, "leaver_id"),
        build_manager_chains(tables.units, roles.where("days_left IS NULL")),
    )
    return reassigned_jobs.selectExpr(
        *id_cols,
        "leaver_id",
        "days_left",
        "manager_id AS cover_id",
        "distance AS cover_distance",
    )
