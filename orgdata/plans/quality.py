"""Data quality checks on the master data that explain anomalies in the directory and the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lit,
    lower,
    regexp_replace,
    sort_array,
    trim,
    when,
)

from orgdata.functions.dates import days_until, parse_end_date
from orgdata.functions.rules import first_match
from orgdata.functions.text import normalize_text, full_name, is_blank
from orgdata.operators.components import connected_components
from orgdata.operators.grouping import (
    count_per_key,
    duplicate_key_counts,
    profile_columns,
)
from orgdata.operators.joins import flag_match, inner_join, lookup, semi_join
from orgdata.operators.near_texts import build_near_duplicate_edges
from orgdata.operators.sets import union_by_name
from orgdata.operators.similar_texts import find_most_similar_text
from orgdata.plans.employees import is_email, is_mobile
from orgdata.settings import Settings
from orgdata.sources.schemas import MASTER_SCHEMAS
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "units": {"parent_id": "units"},
    "unit_links": {"unit_a": "units", "unit_b": "units"},
    "engagements": {
        "person_id": "persons",
        "unit_id": "units",
        "job_class_id": "classes",
    },
    "manager_roles": {
        "person_id": "persons",
        "unit_id": "units",
        "type_id": "classes",
        "level_id": "classes",
    },
    "manager_responsibilities": {"role_id": "manager_roles", "class_id": "classes"},
    "addresses": {
        "person_id": "persons",
        "type_id": "classes",
        "visibility_id": "classes",
    },
}

MIN_PATH_SIMILARITY = 0.8


def profile_master_tables(tables: Tables) -> DataFrame:
    """Return row, null and blank counts for each column of the eight master tables."""
    profiles = [
        profile_columns(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in MASTER_SCHEMAS
    ]
    return union_by_name(*profiles)


def find_dangling_foreign_keys(tables: Tables) -> DataFrame:
    """Return foreign key values that reference no row, with their row counts.

    All foreign key columns of a table are read in a single scan.
    """
    fk_dfs = []
    for table, columns in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{name}', '{target}', {name}" for name, target in columns.items()
        )
        stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, target, id)"
        fk_dfs.append(tables[table].selectExpr(f"'{table}' AS table_name", stack_expr))
    targets = {
        target for columns in FOREIGN_KEYS.values() for target in columns.values()
    }
    pk_dfs = [
        tables[target].selectExpr(
            f"'{target}' AS target", f"{tables[target].columns[0]} AS id"
        )
        for target in sorted(targets)
    ]
    references = union_by_name(*fk_dfs).where(~is_blank("id"))
    return (
        count_per_key(references, references.columns, "row_count")
        .join(union_by_name(*pk_dfs), ["target", "id"], "left_anti")
        .selectExpr("table_name", "column_name", "id AS missing_id", "row_count")
    )


def validate_end_dates(engagements: DataFrame, settings: Settings) -> DataFrame:
    """Classify each job's end date as 'missing', 'valid' or 'malformed', and add the days left."""
    status_rules = {
        "missing": is_blank("end_date"),
        "valid": col("end_day").isNotNull(),
    }
    return engagements.withColumn("end_day", parse_end_date("end_date")).select(
        "engagement_id",
        "end_date",
        first_match(status_rules, otherwise="malformed").alias("status"),
        "end_day",
        days_until("end_day", lit(settings.run_time)).alias("days_left"),
    )


def primary_job_conflicts(tables: Tables) -> DataFrame:
    """Return persons who have jobs but not exactly one primary job."""
    primary_ids = collect_list(when(col("is_primary"), col("engagement_id")))
    conflicts = (
        tables.engagements.where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(count("*").alias("jobs"), sort_array(primary_ids).alias("primary_ids"))
        .where("size(primary_ids) != 1")
    )
    return flag_match(
        conflicts, tables.manager_roles, "person_id", "holds_role"
    ).selectExpr(
        "person_id",
        "if(size(primary_ids) = 0, 'no_primary', 'several_primary') AS problem",
        "jobs",
        "primary_ids",
        "holds_role",
    )


def duplicate_person_groups(tables: Tables, settings: Settings) -> DataFrame:
    """Group persons transitively linked by a shared email or mobile and near-duplicate names."""
    email = when(is_email(settings), lower(trim("value")))
    mobile = when(is_mobile(settings), regexp_replace("value", "[^0-9]+", ""))
    contacts = (
        tables.addresses.select(
            col("person_id").alias("id"), email.alias("e"), mobile.alias("m")
        )
        .unpivot("id", ["e", "m"], "kind", "contact")
        .where("id IS NOT NULL AND contact != ''")
        .select("id", concat("kind", "contact").alias("group"))
        .distinct()
    )
    shared = semi_join(
        contacts, duplicate_key_counts(contacts, ["group"], "persons"), "group"
    )
    name = lower(trim(full_name("first_name", "last_name")))
    names = tables.persons.select(col("person_id").alias("id"), name.alias("text"))
    candidates = materialize(inner_join(shared, names.where("text != ''"), "id"))

    members = connected_components(build_near_duplicate_edges(candidates))
    with_sizes = lookup(
        members, count_per_key(members, ["group_id"], "group_size"), "group_id"
    )
    return with_sizes.selectExpr("id AS person_id", "group_id", "group_size")


def unknown_path_suggestions(tables: Tables) -> DataFrame:
    """Return account paths that match no unit, each with its best fuzzy match, if any."""
    unit_paths = materialize(
        tables.units.groupBy(normalize_text("path").alias("text"))
        .agg(F.min("unit_id").alias("id"))
        .where("text != ''")
    )
    unmatched = materialize(
        count_per_key(
            tables.accounts, [normalize_text("org_path").alias("text")], "account_count"
        )
        .where("text != ''")
        .join(unit_paths, "text", "left_anti")
    )
    best_matches = find_most_similar_text(
        unmatched.select("text"), unit_paths, MIN_PATH_SIMILARITY
    )
    return unmatched.join(best_matches, "text", "left").selectExpr(
        "text AS org_path", "account_count", "id AS unit_id", "similarity"
    )
