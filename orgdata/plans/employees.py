"""The employee directory: people with their paid jobs, units, managers and contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from orgdata.functions.text import (
    is_blank,
    is_one_of,
    null_if_empty,
    preferred_name,
    starts_with,
)
from orgdata.operators.joins import fan_out_by_kind, inner_join, semi_join
from orgdata.operators.nesting import nest_by_prefix
from orgdata.operators.ordering import top_n
from orgdata.operators.sets import union_by_name
from orgdata.plans.managers import nearest_manager_in_chain, build_staff_manager_chains
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize

NAME_FIELDS = ("first_name", "last_name", "is_manager")
JOB_FIELDS = (
    "engagement_id",
    "is_primary",
    "unit_id",
    "unit_name",
    "unit_path",
    "manager_id",
)
CONTACT_FIELDS = ("email", "phone", "mobile")
DIRECTORY_COLUMNS = ("person_id", *NAME_FIELDS, *JOB_FIELDS, *CONTACT_FIELDS)
RECORD_FIELDS = (*NAME_FIELDS, *CONTACT_FIELDS, "engagements")


def primary_first(flag: Column) -> Column:
    """Return an ascending sort key that orders true, then false, then null."""
    return when(flag, 0).when(~flag, 1).otherwise(2)


def is_email(settings: Settings) -> Column:
    return col("type_id") == settings.email_type_id


def is_phone(settings: Settings) -> Column:
    return col("type_id") == settings.phone_type_id


def is_mobile(settings: Settings) -> Column:
    return is_one_of("type_title", [settings.mobile_title])


def phone_column_filters(settings: Settings) -> dict[str, Column]:
    """Return the address filters for the directory's ``phone`` and ``mobile`` columns."""
    is_internal = col("visibility_id") == settings.internal_visibility_id
    return {"phone": is_phone(settings) & is_internal, "mobile": is_mobile(settings)}


def primary_email(tables: Tables, settings: Settings) -> DataFrame:
    """Return each person's first email in sort order and the count of distinct ``candidates``."""
    return (
        tables.addresses.where(is_email(settings) & ~is_blank("value"))
        .where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(F.min("value").alias("email"), count_distinct("value").alias("candidates"))
    )


def names_in_use(persons: DataFrame) -> DataFrame:
    """Return each person's first and last name, using the preferred value of each when set."""
    return persons.select(
        "person_id",
        preferred_name("preferred_first", "first_name").alias("first_name"),
        preferred_name("preferred_last", "last_name").alias("last_name"),
    )


def with_manager_flag(persons: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``is_manager``: 1 for the holder of a role that has a level title, otherwise 0."""
    managers = roles.where("level_title IS NOT NULL").selectExpr(
        "person_id", "1 AS is_manager"
    )
    return persons.join(managers.distinct(), "person_id", "left").fillna(
        {"is_manager": 0}
    )


def with_contacts(
    persons: DataFrame, addresses: DataFrame, settings: Settings
) -> DataFrame:
    """Add the primary ``email``, and a row for each combination of ``phone`` and ``mobile``."""
    phone_filters = phone_column_filters(settings)
    contact_filters = {
        "email": is_email(settings) & ~is_blank("value"),
        **phone_filters,
    }
    labels = array(
        *[when(condition, name) for name, condition in contact_filters.items()]
    )
    contacts = addresses.select("person_id", explode(labels).alias("kind"), "value")
    email = expr("min(if(kind = 'email', value, NULL)) AS email")
    matched_contacts = contacts.where("kind IS NOT NULL")
    return fan_out_by_kind(
        persons, matched_contacts, "person_id", list(phone_filters), email
    )


def paid_jobs(tables: Tables, settings: Settings) -> DataFrame:
    return tables.engagements.where(is_one_of("type_title", settings.paid_types))


def admin_units(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``unit_id``, ``unit_name`` and ``unit_path`` for units in the administrative tree."""
    units = tables.units.where(starts_with("path", settings.admin_prefix))
    return units.selectExpr("unit_id", "name AS unit_name", "path AS unit_path")


def employee_directory(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per paid job in the administrative tree, phone number and mobile number."""
    persons = with_manager_flag(names_in_use(tables.persons), tables.manager_roles)
    person_contacts = with_contacts(persons, tables.addresses, settings)
    # Join units last to avoid shuffling their long paths with every job row.
    jobs = inner_join(paid_jobs(tables, settings), person_contacts, "person_id")
    return _join_directory_units(jobs, build_directory_units(tables, settings)).select(
        *DIRECTORY_COLUMNS
    )


def build_directory_preview(
    tables: Tables, settings: Settings, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of the flat directory, with their ``position``.

    Every eligible job produces at least one row, so only the first ``limit`` jobs are enriched.
    """
    admin_jobs = inner_join(
        paid_jobs(tables, settings), admin_units(tables, settings), "unit_id"
    )
    eligible = inner_join(admin_jobs, tables.persons, "person_id")
    job_order = ["person_id", primary_first(col("is_primary")), "engagement_id"]
    projected = eligible.select(
        "person_id", "is_primary", "engagement_id", "unit_id", "type_title"
    )
    first_jobs = materialize(projected.orderBy(*job_order).limit(limit))
    filtered = filter_tables_by_persons(
        tables.replace(engagements=first_jobs), first_jobs
    )
    return top_n(
        employee_directory(filtered, settings), [*job_order, "phone", "mobile"], limit
    )


def filter_tables_by_persons(tables: Tables, persons: DataFrame) -> Tables:
    """Filter the persons, engagements and addresses tables to the given persons."""
    names = ("persons", "engagements", "addresses")
    filtered = {name: semi_join(tables[name], persons, "person_id") for name in names}
    return tables.replace(**filtered)


def build_employee_records(
    tables: Tables, settings: Settings, lines: DataFrame | None = None
) -> DataFrame:
    """Build one directory record per person with an ``engagements`` array, primary job first.

    Equivalent to nesting the flat directory, but avoids the fan-out of jobs by phone numbers. Pass
    ``lines`` to reuse an earlier result of ``build_staff_manager_chains``.
    """
    entries = build_job_entries(
        tables.engagements, build_directory_units(tables, settings, lines), settings
    )
    return assemble_records(build_person_details(tables, settings), entries)


def build_person_details(tables: Tables, settings: Settings) -> DataFrame:
    """Return every person with all directory record fields except ``engagements``."""
    persons = with_manager_flag(names_in_use(tables.persons), tables.manager_roles)
    return persons.join(
        _first_contacts(tables.addresses, settings), "person_id", "left"
    )


def build_directory_units(
    tables: Tables, settings: Settings, lines: DataFrame | None = None
) -> DataFrame:
    """Join ``admin_units`` to their manager chains."""
    lines = build_staff_manager_chains(tables, settings) if lines is None else lines
    return admin_units(tables, settings).join(lines, "unit_id")


def build_job_entries(
    jobs: DataFrame, units: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``person_id`` and an ``entry`` struct for each paid job in ``units``.

    ``units`` is the output of ``build_directory_units``.
    """
    fields = [
        name if name == "is_primary" else null_if_empty(name).alias(name)
        for name in JOB_FIELDS
    ]
    joined = _join_directory_units(
        jobs.where(is_one_of("type_title", settings.paid_types)), units
    )
    return joined.select("person_id", struct(*fields).alias("entry"))


def assemble_records(details: DataFrame, entries: DataFrame) -> DataFrame:
    """Build records for persons in both ``build_person_details`` and ``build_job_entries``."""
    return _join_job_lists(details, _collect_job_entries(entries))


def update_records(
    records: DataFrame, details: DataFrame, changed: DataFrame, entries: DataFrame
) -> DataFrame:
    """Rebuild records for persons in ``changed``, replacing jobs in ``job_ids`` with ``entries``.

    Persons with no remaining jobs are omitted.
    """
    joined = changed.join(
        records.select("person_id", "engagements"), "person_id", "left"
    ).join(_collect_job_entries(entries), "person_id", "left")
    unchanged = expr(
        "filter(engagements, e -> NOT array_contains(job_ids, nvl(e.engagement_id, '')))"
    )
    merged = flatten(array_compact(array(unchanged, "entries"))).alias("entries")
    return _join_job_lists(
        details, joined.select("person_id", merged).where("size(entries) > 0")
    )


def _collect_job_entries(entries: DataFrame) -> DataFrame:
    """Collect each person's ``entries`` into an array.

    Repartitions first, because partial aggregation before the shuffle would only add a sort.
    """
    by_person = entries.repartition("person_id").groupBy("person_id")
    return by_person.agg(collect_list("entry").alias("entries"))


def _join_job_lists(details: DataFrame, job_lists: DataFrame) -> DataFrame:
    def with_sort_key(entry: Column) -> Column:
        return struct(
            primary_first(entry["is_primary"]).alias("place"), entry.alias("entry")
        )

    sorted_entries = sort_array(transform("entries", with_sort_key))["entry"]
    records = details.join(job_lists, "person_id").withColumn(
        "engagements", sorted_entries
    )
    return records.select("person_id", *RECORD_FIELDS)


def _join_directory_units(jobs: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join jobs to ``build_directory_units`` rows, adding unit name, path and manager."""
    joined = inner_join(jobs, units, "unit_id")
    return joined.withColumn("manager_id", nearest_manager_in_chain()["manager_id"])


def _first_contacts(addresses: DataFrame, settings: Settings) -> DataFrame:
    """Return each person's primary email and lowest-sorting phone and mobile (nulls first)."""
    value = col("value")
    email = F.min(when(is_email(settings) & ~is_blank(value), value)).alias("email")
    phone_aggs = [
        F.min(when(condition, struct(value)))["value"].alias(name)
        for name, condition in phone_column_filters(settings).items()
    ]
    contacts = addresses.where(
        is_email(settings) | is_phone(settings) | is_mobile(settings)
    )
    return contacts.groupBy("person_id").agg(email, *phone_aggs)


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the records 'added', 'changed' or 'removed' between ``before`` and ``after``."""
    record = struct(*RECORD_FIELDS)
    old = before.select("person_id", record.alias("old"))
    new = after.select("person_id", record.alias("new"))
    kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed = old.join(new, "person_id", "full").where("old IS DISTINCT FROM new")
    return changed.selectExpr(f"{kind} AS change_kind", "person_id", "new.*")


def public_phone_book(tables: Tables, settings: Settings) -> DataFrame:
    """Return employees with public phone or mobile numbers, listing only their public numbers."""
    is_public = (col("visibility_id") == settings.public_visibility_id) & ~is_blank(
        "value"
    )
    filters = {"phones": is_phone(settings), "mobiles": is_mobile(settings)}
    phone_aggs = [
        sort_array(collect_set(when(condition, col("value")))).alias(name)
        for name, condition in filters.items()
    ]
    public_numbers = tables.addresses.where(
        is_public & (filters["phones"] | filters["mobiles"])
    )

    job_order = struct(primary_first(col("is_primary")), "engagement_id")
    primary_units = (
        inner_join(
            paid_jobs(tables, settings), admin_units(tables, settings), "unit_id"
        )
        .groupBy("person_id")
        .agg(min_by(null_if_empty("unit_name"), job_order).alias("unit_name"))
    )
    employees = names_in_use(tables.persons).join(primary_units, "person_id")
    return employees.join(
        public_numbers.groupBy("person_id").agg(*phone_aggs), "person_id"
    )


def person_overview(tables: Tables) -> DataFrame:
    """Return one record per person with their job units, managed units and contacts.

    The arrays are independent, so their source rows are unioned before the join to person names,
    avoiding a Cartesian product per person.
    """
    sources = {
        "units": (tables.engagements, ["unit_id", "is_primary"]),
        "managed_units": (tables.manager_roles, ["unit_id", "level_title"]),
        "contacts": (tables.addresses, ["type_title", "value"]),
    }
    prefixed = [
        table.select(
            "person_id", *[col(name).alias(f"{prefix}@{name}") for name in fields]
        )
        for prefix, (table, fields) in sources.items()
    ]
    entries = union_by_name(tables.persons.select("person_id"), *prefixed)
    names = tables.persons.select("person_id", "first_name", "last_name")
    flat = inner_join(names, entries, "person_id").withColumnRenamed(
        "person_id", "uuid"
    )
    return nest_by_prefix(flat)


def filter_by_keys(df: DataFrame, key_column: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key_column`` matches a ``key`` in ``keys_df``, which may be any size."""
    join_keys = keys_df.select(col("key").alias(key_column))
    return semi_join(df, join_keys, key_column).select(*df.columns)
