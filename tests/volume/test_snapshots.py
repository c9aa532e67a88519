"""Test that merging and diffing job tables shuffles full rows only for changed jobs."""

from pyspark.sql.functions import col

from orgdata.operators import sifting
from orgdata.plans.changes import get_current_jobs, diff_snapshots
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize
from orgdata.storage.state import KeyedTable
from tests.support import assert_rows, to_multiset, make_df, job, make_tables


def test_unchanged_jobs_are_not_shuffled_as_full_rows(spark, staff_dir, shuffled_kb):
    tables = Tables.from_folder(spark, staff_dir)
    current_df = get_current_jobs(tables.engagements, tables.engagement_changes)
    _, merge_kb = shuffled_kb(lambda: current_df)
    snapshot_df = materialize(current_df)
    diff_df, diff_kb = shuffled_kb(
        lambda: diff_snapshots(tables.engagements, snapshot_df)
    )

    assert to_multiset(diff_df, "change_type") == {
        ("insert",): 10,
        ("update",): 10,
        ("delete",): 10,
    }
    assert merge_kb < 100
    assert diff_kb < 1000


def test_diff_distinguishes_values_that_are_ambiguous_when_concatenated(spark):
    values = [
        (None, ""),
        ("", None),
        ("a,1:b", None),
        ("a", "b"),
        (None, None),
        ("", ""),
    ]
    before_df, after_df = (
        make_tables(
            spark,
            engagements=[
                job(str(i), job_class_id=a, job_title=b)
                for i, (a, b) in enumerate(rows)
            ],
        ).engagements
        for rows in (values, values[1:] + values[:1])
    )
    assert_rows(
        diff_snapshots(before_df, after_df).select("change_type"), [("update",)] * 6
    )


def test_prefiltered_table_is_exact_despite_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "sift_above_bytes", 0)
    monkeypatch.setattr(sifting, "_WORD_NUMBER_BITS", 1)
    schema, expected = "key long, value int", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for value, keys in enumerate(
        [[None, *range(400)], range(30), [None, *range(20, 40)]]
    ):
        deleted_keys = [value * 3, value * 3 + 25, value + 100]
        expected = {
            key: old for key, old in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(keys, value)
        updates_df = make_df(spark, schema, [(key, value) for key in keys])
        table.upsert(
            updates_df, replacing=make_df(spark, "key long", zip(deleted_keys))
        )

    assert_rows(table.read(), list(expected.items()))
    lookup_keys_df = spark.range(0, 200, 3).select(col("id").cast("int").alias("key"))
    expected_matches = [
        (key, expected[key]) for key in range(0, 200, 3) if key in expected
    ]
    assert_rows(table.read_matching(lookup_keys_df), expected_matches)
