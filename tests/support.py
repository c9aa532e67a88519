"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orgdata.settings import DEMO
from orgdata.sources.schemas import SCHEMAS
from orgdata.sources.tables import Tables


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(name, records):
    """Create an Arrow input table from dicts, filling omitted columns with null."""
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def make_tables(spark, **records):
    """Create input tables from lists of dicts. Omitted tables are empty."""
    return Tables(
        spark,
        lambda name: spark.createDataFrame(
            make_arrow_table(name, records.get(name, [])), SCHEMAS[name]
        ),
    )


def write_tables(data_dir, records):
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def job(engagement_id, person_id="p", unit_id="u", **changed):
    """Build a primary job record that passes all validation rules by default."""
    return {
        "engagement_id": engagement_id,
        "person_id": person_id,
        "unit_id": unit_id,
        "job_number": "00001",
        "is_primary": True,
        "type_title": DEMO.monthly_type,
        **changed,
    }


def role(role_id, person_id="p", unit_id="u", **changed):
    """Build a manager role record that passes all validation rules by default."""
    return {
        "role_id": role_id,
        "person_id": person_id,
        "unit_id": unit_id,
        "type_id": DEMO.manager_type_id,
        "level_id": "level",
        "level_title": "Leder",
        **changed,
    }


def unit(unit_id, parent_id=None, **changed):
    return {
        "unit_id": unit_id,
        "parent_id": parent_id,
        "name": unit_id.upper(),
        "path": f"Demo Kommune\\{unit_id}",
        "level_title": "NY2-niveau",
        **changed,
    }


def with_staff_responsibility(*roles):
    """Build records for both manager tables, assigning staff responsibility to every role."""
    responsibility_id = DEMO.staff_responsibility_id
    return {
        "manager_roles": list(roles),
        "manager_responsibilities": [
            {"role_id": r["role_id"], "class_id": responsibility_id} for r in roles
        ],
    }


def make_change(change_id, change_type, offset_hours, state, hours_late=0):
    """Build a change event that occurs ``offset_hours`` after the snapshot."""
    changed_at = DEMO.run_time + timedelta(hours=offset_hours)
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=hours_late),
        **state,
    }


def run_duckdb(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _hashable(value):
    if isinstance(value, dict):
        return tuple(map(_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def to_multiset(data, *columns):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        map(_hashable, table.select(columns or table.column_names).to_pylist())
    )


def assert_rows(actual, expected):
    _assert_multisets_equal(to_multiset(actual), Counter(expected))


def assert_same_result(actual, expected):
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    _assert_multisets_equal(to_multiset(actual), to_multiset(expected))


def _assert_multisets_equal(actual, expected):
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"unexpected: {extra}\nmissing: {missing}"


def parts(output_dir):
    """Return the bytes of each part file in an output directory, sorted by file name."""
    return [path.read_bytes() for path in sorted(Path(output_dir).glob("part-*"))]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_once(monkeypatch, target, method_name, on_call=1, *, after=False):
    """Make one call of a method raise ``Stopped``, instead of or right after running it."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, wrapper)
