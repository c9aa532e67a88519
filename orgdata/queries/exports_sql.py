"""DuckDB SQL for the expected contents of the files written by ``orgdata.queries.exports``."""

from orgdata.plans.employees import DIRECTORY_COLUMNS, JOB_FIELDS
from orgdata.queries.directory_sql import EMPLOYEE_DIRECTORY, EMPLOYEE_DIRECTORY_NESTED
from orgdata.queries.sql_terms import IS_ADMIN, JOB_COLUMNS, normalize_text

_NAME_COLUMNS = ["first_name", "last_name", "preferred_first", "preferred_last"]


def _as_text(column: str) -> str:
    if column == "is_primary":
        return (
            "CASE is_primary WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END"
        )
    return f"coalesce({column}::VARCHAR, '')"


def xml_text(column: str) -> str:
    valid_xml_chars = r"\t\n\r -\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}"
    return f"regexp_replace({_as_text(column)}, '[^{valid_xml_chars}]', '', 'g')"


def _csv_field(column: str) -> str:
    return f"""'"' || replace({_as_text(column)}, '"', '""') || '"'"""


EMPLOYEE_EXPORT_JOB = f"""
SELECT format, person_id, if(format = 'json', 1, count(*)) AS records,
    count(DISTINCT engagement_id) AS jobs
FROM (SELECT *, unnest(['csv', 'json', 'xml']) AS format FROM ({EMPLOYEE_DIRECTORY}))
GROUP BY format, person_id
"""

EMPLOYEE_CSV_EXPORT = f"""
SELECT person_id, concat_ws(';', {", ".join(map(_csv_field, DIRECTORY_COLUMNS))}) AS record
FROM ({EMPLOYEE_DIRECTORY})
"""

EMPLOYEE_JSON_EXPORT = f"""
SELECT *,
    ['uuid', 'first_name', 'last_name', 'is_manager', 'email', 'phone', 'mobile', 'engagements']
        AS members,
    list_sum([
        {" + ".join(f"(job.{field} IS NOT NULL)::INT" for field in JOB_FIELDS)}
        FOR job IN engagements
    ])::BIGINT AS job_members
FROM ({EMPLOYEE_DIRECTORY_NESTED})
"""

EMPLOYEE_XML_EXPORT = f"""
SELECT {", ".join(f"{xml_text(column)} AS {column}" for column in DIRECTORY_COLUMNS)}
FROM ({EMPLOYEE_DIRECTORY})
"""

JSON_EXPORT_FLAT = (
    f"SELECT *, string_split('{JOB_COLUMNS}', ', ') AS members FROM engagements"
)

XML_EXPORT_KEY_ATTRIBUTE = f"""
SELECT person_id, {", ".join(f"{xml_text(column)} AS {column}" for column in _NAME_COLUMNS)},
    {_NAME_COLUMNS} AS children
FROM persons
"""

_AREA = normalize_text(r"split_part(path, '\', 2)")

SHARDED_DOCUMENT_EXPORT = f"""
SELECT format, area,
    row_number() OVER (
        PARTITION BY format, area ORDER BY jobs.person_id NULLS FIRST, jobs.engagement_id
    ) AS position,
    {", ".join(
        f"nullif(if(format = 'xml', {xml_text(column)}, {column}), '') AS {column}"
        for column in ("engagement_id", "person_id", "job_number")
    )},
    format != 'json' AS has_bom
FROM (
    SELECT *, coalesce(nullif({_AREA}, ''), '-') AS area, unnest(['csv', 'json', 'xml']) AS format
    FROM engagements JOIN units USING (unit_id) WHERE {IS_ADMIN}
) jobs
"""
