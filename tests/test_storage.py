"""Tests for persisted state and the shared scratch folder for intermediate tables."""

from datetime import date
from types import SimpleNamespace

import pytest

from orgdata.storage.files import Location
from orgdata.storage.replacement import ReplaceableFolder
from orgdata.storage.scratch import materialize, get_shared_folder, short_lived_scratch
from orgdata.storage.state import AppendTable, CommitLog, KeyedTable, RunArchive
from tests.support import Stopped, assert_rows, make_df, inject_failure_once

SCHEMA = "k string, v int"


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    steps = [
        ([("a", 1), (None, 1), ("b", 1)], [], {"a": 1, None: 1, "b": 1}),
        ([(None, 2)], [None, "a"], {None: 2, "b": 1}),
        ([("a", 3)], ["b"], {None: 2, "a": 3}),
        ([("c", 4)], [None], {"a": 3, "c": 4}),
    ]
    for upserts, replaced_keys, expected in steps:
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_patches=2)
        table.upsert(
            make_df(spark, SCHEMA, upserts),
            make_df(spark, "k string", zip(replaced_keys)),
        )
        assert_rows(table.read(), list(expected.items()))
    assert len(table.folders) == 1


def test_small_patches_are_compacted_without_rewriting_base_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_patches=1)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS k", "hash(id) AS v"))
    (base_folder,) = table.folders
    table.upsert(
        make_df(spark, SCHEMA, [("1", 1), ("2", 1)]),
        make_df(spark, "k string", [("3",)]),
    )
    table.upsert(make_df(spark, SCHEMA, [("2", 2), (None, 2)]))

    assert len(table.folders) == 2 and table.folders[0] == base_folder
    keys_df = make_df(spark, "k string", zip(["1", "2", "3", None]))
    assert_rows(table.read_matching(keys_df), [("1", 1), ("2", 2), (None, 2)])
    assert table.read().count() == 20_000


def numbered_rows(spark, start, end):
    return spark.range(start, end).selectExpr("string(id) AS k", "hash(id) AS v")


@pytest.mark.parametrize("rows", [20_000, 100_000])
def test_point_lookup_scan_size_is_bounded_regardless_of_table_size(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], bucket_bytes=16_000)
    table.upsert(numbered_rows(spark, 0, rows))

    lookup_df = numbered_rows(spark, 7, 8)
    matched_df = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).read_matching(
        lookup_df
    )
    assert matched_df.collect() == lookup_df.collect() and table.read().count() == rows
    assert (
        sum(Location(spark, file).size() for file in matched_df.inputFiles()) < 32_000
    )


def test_bucket_count_grows_with_table_size(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], max_patches=1, bucket_bytes=16_000
    )
    table.upsert(numbered_rows(spark, 0, 1))
    initial_buckets = table.notes["buckets"]
    table.upsert(numbered_rows(spark, 1, 20_000))
    table.upsert(numbered_rows(spark, 20_000, 40_000))

    assert len(table.folders) == 1 and table.notes["buckets"] > 2 * initial_buckets
    assert table.read_matching(numbered_rows(spark, 39_998, 40_002)).count() == 2
    assert table.read_matching(numbered_rows(spark, 0, 50_000)).count() == 40_000


def test_int_lookup_keys_match_bigint_table_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(100))
    for key in range(4):
        assert_rows(table.read_matching(make_df(spark, "id int", [(key,)])), [(key,)])


def test_interrupted_folder_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    def replace_with(text):
        with ReplaceableFolder(spark, f"{tmp_path}/kept").draft() as staging_dir:
            Location(spark, f"{staging_dir}/content").write_text(text)

    replace_with("first")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ReplaceableFolder, "_restore", lambda folder: None)
        inject_failure_once(patch, Location, "rename", on_call=2)
        replace_with("second")
    assert not (tmp_path / "kept").exists()

    ReplaceableFolder(spark, f"{tmp_path}/kept")
    assert (tmp_path / "kept" / "content").read_text() == "first"
    replace_with("third")
    assert (tmp_path / "kept" / "content").read_text() == "third"


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists() and outer_df.count() == 3


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, SCHEMA, [("a", 1)]), batch=0)
    inject_failure_once(monkeypatch, CommitLog, "commit")
    with pytest.raises(Stopped):
        table.append(make_df(spark, SCHEMA, [("b", 2)]), batch=1)

    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert reopened.notes == {"batch": 0}
    assert_rows(reopened.read(), [("a", 1)])


def test_append_table_compaction_preserves_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.merge_every = 2
    for i in range(5):
        table.append(make_df(spark, SCHEMA, [("a", i)]))

    assert len(table.folders) == 3
    assert_rows(table.read(), [("a", i) for i in range(5)])
    assert_rows(table.read_last_append(), [("a", 4)])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_log = CommitLog(spark, str(tmp_path))
    second_log = CommitLog(spark, str(tmp_path))
    first_log.commit([], {})
    with pytest.raises(FileExistsError):
        second_log.commit([], {})


def test_rerun_overwrites_only_its_run_date_even_when_empty(spark, tmp_path):
    monday = date(2024, 1, 15)
    tuesday = date(2024, 1, 16)
    archive = RunArchive(spark, str(tmp_path), "run_date date")
    archive.record(
        make_df(spark, archive.schema, [(monday,), (tuesday,)]), [monday, tuesday]
    )
    archive.record(make_df(spark, archive.schema, []), [tuesday])

    assert archive.run_dates == [monday, tuesday]
    assert_rows(archive.read(), [(monday,)])
    assert archive.read_run_before(date(2024, 2, 1)).isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
