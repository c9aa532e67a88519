"""Test that the join helpers match native Spark joins and split skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orgdata.operators import joins
from tests.support import assert_rows, to_multiset, make_df, physical_plan


@pytest.fixture
def sides(spark):
    left = make_df(spark, "k string, a int", [("x", 1), ("x", 1), ("y", 2), (None, 3)])
    right = make_df(spark, "k string, b int", [("x", 7), ("x", 8), ("z", 9), (None, 0)])
    return left, right


@pytest.mark.parametrize(
    ("join", "how"),
    [
        (joins.inner_join, "inner"),
        (joins.fan_out, "left"),
        (joins.semi_join, "left_semi"),
        (joins.anti_join, "left_anti"),
    ],
)
def test_matches_native_join(sides, join, how):
    left, right = sides
    assert to_multiset(join(left, right, "k")) == to_multiset(
        left.join(right, "k", how)
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_flag_match(sides, null_safe):
    flagged_df = joins.flag_match(*sides, "k", "found", null_safe=null_safe)
    assert_rows(
        flagged_df,
        [("x", 1, True), ("x", 1, True), ("y", 2, False), (None, 3, null_safe)],
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_repeat_rows_across_chunks(spark):
    counts_df = make_df(spark, "n long", [(None,), (1,), (3,), (65_536,), (140_000,)])
    result_df = joins.repeat_rows(counts_df, col("n")).groupBy("n").count()
    assert_rows(
        result_df, [(None, 1), (1, 1), (3, 3), (65_536, 65_536), (140_000, 140_000)]
    )


@pytest.fixture
def hot_rows(spark, set_conf):
    """Return a DataFrame with a third of its rows on one key, lowering AQE thresholds to match."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )


def count_skew_joins(df):
    checksum_df = df.agg(F.sum(F.hash(*df.columns)))
    checksum_df.collect()
    return physical_plan(checksum_df).split("== Initial Plan ==")[0].count("skew=true")


def test_skewed_key_is_split_in_chained_joins_to_aggregates(hot_rows):
    counts_df = hot_rows.groupBy("k").count()
    min_df = hot_rows.groupBy("k").agg(F.min("payload").alias("least"))

    assert (
        count_skew_joins(
            hot_rows.join(counts_df, "k", "left").join(min_df, "k", "left")
        )
        == 0
    )
    assert (
        count_skew_joins(
            joins.lookup(joins.lookup(hot_rows, counts_df, "k"), min_df, "k")
        )
        == 2
    )


def test_skewed_key_on_right_side_is_split(spark, hot_rows):
    keys_df = spark.range(60_000).toDF("k")

    assert count_skew_joins(keys_df.join(hot_rows, "k", "left")) == 0
    assert count_skew_joins(joins.fan_out(keys_df, hot_rows, "k")) == 1
