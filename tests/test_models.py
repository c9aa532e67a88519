"""Tests for model quality on held-out rows and model behaviour with minimal training data."""

import random

import numpy as np
import pytest

from orgdata.models import job_exit
from orgdata.models.manager_level import train_manager_level_model
from orgdata.models.outliers import unusual_registrations
from orgdata.models.staffing import cluster_units_by_staffing
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables
from tests.support import assert_rows, job, make_tables, role, unit


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables.from_folder(spark, f"{data_root}/sf0.01")


def test_single_class_training_data_gives_constant_predictions(spark, tmp_path):
    roles = [
        role("r9"),
        role("r0", level_title="Chef"),
        role("r8", None, None, level_title=" "),
    ]
    small_tables = make_tables(
        spark, manager_roles=roles, engagements=[job("e9"), job("e0", end_date="?")]
    )

    levels_df = train_manager_level_model(small_tables, f"{tmp_path}/levels")
    assert_rows(levels_df.select("predicted", "confidence"), [("leder", 1.0)] * 3)
    exits_df = job_exit.train_job_exit_model(small_tables, DEMO, f"{tmp_path}/exits")
    assert_rows(exits_df.select("score"), [(0.0,)] * 2)


def test_within_cluster_variance_is_at_most_half_of_total(tables):
    units = cluster_units_by_staffing(tables, DEMO).toPandas()
    share_cols = ["monthly_share", "hourly_share", "primary_share"]
    within_sq_dev = (
        units[share_cols] - units.groupby("cluster")[share_cols].transform("mean")
    ) ** 2
    total_sq_dev = (units[share_cols] - units[share_cols].mean()) ** 2

    assert within_sq_dev.to_numpy().sum() <= total_sq_dev.to_numpy().sum() / 2
    assert set(units.cluster) <= set(range(5))
    assert units.groupby(share_cols).cluster.nunique().max() == 1


def test_injected_outliers_get_the_highest_scores(spark):
    jobs = [job(f"e{n}", job_class_id="k", job_title="Pædagog") for n in range(64)]
    jobs.append(job("wrong title", job_class_id="k", job_title="Direktør"))
    roles = [*[role(f"r{n}") for n in range(16)], role("wrong level", level_id="other")]
    tables_with_outliers = make_tables(
        spark, units=[unit("u")], engagements=jobs, manager_roles=roles
    )

    scores_df = unusual_registrations(tables_with_outliers)
    assert scores_df.count() == len(jobs) + len(roles)
    assert_rows(
        scores_df.where("score > 0").select(
            "registration_id", "score", "attribute", "usual_value"
        ),
        [
            ("wrong title", 6.0, "job_title", "pædagog"),
            ("wrong level", 4.0, "level_id", "level"),
        ],
    )
