"""CSV, JSON and XML export queries. Each query writes its files and reads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    json_object_keys,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
)

from orgdata.functions.text import null_if_empty
from orgdata.jobs.export import (
    AREA_LIST_COLUMNS,
    ExportSettings,
    export_area_lists,
    run_export,
)
from orgdata.operators.sets import union_by_name
from orgdata.plans.employees import DIRECTORY_COLUMNS, build_employee_records
from orgdata.settings import DEMO
from orgdata.sinks.documents import write_documents
from orgdata.sinks.formats import Json, Xml
from orgdata.sources.csv_files import read_csv_records, read_quoted_csv
from orgdata.sources.documents import (
    read_json_objects,
    read_sharded_documents,
    read_xml_elements,
)
from orgdata.sources.schemas import string_schema
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize, new_work_folder


def _run_employee_export(
    spark: SparkSession, data_dir: str, export_settings: ExportSettings
) -> tuple[str, DataFrame]:
    """Run the employee export and return its output directory and flat DataFrame."""
    output_dir = new_work_folder(spark, "employee-export")
    return output_dir, run_export(
        Tables.from_folder(spark, data_dir), DEMO, output_dir, export_settings
    )


def employee_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directory in all three formats and count records and engagements per person."""
    export_settings = ExportSettings()
    output_dir, flat_df = _run_employee_export(spark, data_dir, export_settings)
    csv_df = read_quoted_csv(spark, f"{output_dir}/csv", string_schema(flat_df.columns))
    id_schema = "uuid string, engagements array<struct<engagement_id: string>>"
    json_df = read_json_objects(spark, f"{output_dir}/json", id_schema).select(
        "record.*"
    )
    id_columns = ["uuid", "engagements@engagement_id"]
    xml_df = read_xml_elements(
        spark, f"{output_dir}/xml", id_columns, export_settings.xml
    ).select("record.*")

    id_array_expr = "array(`engagements@engagement_id`) AS jobs"
    records_df = union_by_name(
        csv_df.selectExpr("'csv' AS format", "uuid", id_array_expr),
        json_df.selectExpr(
            "'json' AS format", "uuid", "engagements.engagement_id AS jobs"
        ),
        xml_df.selectExpr("'xml' AS format", "uuid", id_array_expr),
    )
    exploded_df = records_df.selectExpr(
        "format", "uuid AS person_id", "posexplode(jobs) AS (place, job)"
    )
    # Use collect_set because a distinct count would shuffle twice. Each set is no larger than
    # the person's JSON record.
    count_structs = [
        struct(
            lit(fmt).alias("format"),
            expr(f"count_if(format = '{fmt}' AND place = 0) AS records"),
            expr(f"bigint(size(collect_set(if(format = '{fmt}', job, NULL)))) AS jobs"),
        )
        for fmt in export_settings.entries
    ]
    per_person_df = exploded_df.groupBy("person_id").agg(
        array(*count_structs).alias("counts")
    )
    counts_df = per_person_df.select("person_id", inline("counts")).where("records > 0")
    return counts_df.select("format", "person_id", "records", "jobs")


def employee_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat directory as CSV and return the raw text of each record."""
    output_dir, _ = _run_employee_export(
        spark, data_dir, ExportSettings(json=None, xml=None)
    )
    first_field = regexp_extract("record", r'\A"((?:[^"]++|"")*+)"', 1)
    person_id = replace(first_field, lit('""'), lit('"')).alias("person_id")
    return read_csv_records(spark, f"{output_dir}/csv").select(person_id, "record")


def employee_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directory as nested JSON and return each parsed object with its keys."""
    records_df = materialize(
        build_employee_records(Tables.from_folder(spark, data_dir), DEMO)
    )
    records_df = records_df.withColumnRenamed("person_id", "uuid")
    path = new_work_folder(spark, "json")
    write_documents(records_df, path, Json(), order_by=["uuid"])
    engagements_expr = (
        "from_json(text, 'engagements array<map<string, string>>').engagements"
    )
    json_df = read_json_objects(spark, path, records_df.schema).selectExpr(
        "record.*",
        "json_object_keys(text) AS members",
        f"aggregate({engagements_expr}, 0L, (total, entry) -> total + size(entry)) AS job_members",
    )
    return json_df.withColumnRenamed("uuid", "person_id")


def employee_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat directory as XML and return the text of each row's child elements."""
    export_settings = ExportSettings(csv=None, json=None)
    output_dir, flat_df = _run_employee_export(spark, data_dir, export_settings)
    xml_df = read_xml_elements(
        spark, f"{output_dir}/xml", flat_df.columns, export_settings.xml
    )
    return xml_df.select("record.*").toDF(*DIRECTORY_COLUMNS)


def json_export_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export engagements as flat JSON, preserving nulls, and return each object with its keys."""
    engagements_df = Tables.from_folder(spark, data_dir).engagements
    path = new_work_folder(spark, "jobs-json")
    write_documents(engagements_df, path, Json())
    json_df = read_json_objects(spark, path, engagements_df.schema)
    return json_df.select("record.*", json_object_keys("text").alias("members"))


def xml_export_key_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export persons as XML with the ID as an attribute and return each element's content."""
    persons_df = Tables.from_folder(spark, data_dir).persons
    path = new_work_folder(spark, "persons-xml")
    xml_format = Xml(row_tag="Person", key_attribute=True)
    write_documents(persons_df, path, xml_format)
    child_tags = regexp_extract_all("text", lit(r"<([^/\s>]+)>")).alias("children")
    return read_xml_elements(spark, path, persons_df.columns, xml_format).select(
        "record.*", child_tags
    )


def sharded_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export engagements sharded by top-level area in three formats and return the records."""
    output_dir = new_work_folder(spark, "area-lists")
    export_area_lists(Tables.from_folder(spark, data_dir), DEMO, output_dir)
    records_df = read_sharded_documents(spark, output_dir, AREA_LIST_COLUMNS)
    value_columns = [null_if_empty(name).alias(name) for name in AREA_LIST_COLUMNS]
    return records_df.select(
        "format", col("shard").alias("area"), "position", *value_columns, "has_bom"
    )
