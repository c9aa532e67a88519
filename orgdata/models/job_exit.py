"""Predict which jobs will end within four weeks."""

from __future__ import annotations

from typing import Any

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, struct

from orgdata.functions.dates import days_until, parse_end_date
from orgdata.functions.dn import split_path
from orgdata.functions.rules import first_match, holds
from orgdata.functions.text import normalize_text
from orgdata.models.classifier import Classifier, split_by_id
from orgdata.operators.joins import lookup
from orgdata.plans.changes import CHANGE_ORDER, is_delete
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize, materialize_with_metrics

HORIZON_DAYS = 28

_FEATURES = ("ending", "job_type", "ending_by_type", "is_primary", "tree")


def build_job_features(tables: Tables, settings: Settings) -> DataFrame:
    """Build each job's features as of the run time, without using the change feed."""
    days_left = col("days_left")
    end_date_buckets = {
        "unknown": days_left.isNull(),
        "past": days_left < 0,
        "within the horizon": days_left <= HORIZON_DAYS,
        "within a year": days_left <= 365,
    }
    end_date_bucket = first_match(end_date_buckets, otherwise="open")
    job_type = normalize_text("type_title")
    unit_roots = tables.units.select(
        "unit_id", normalize_text(split_path("path")[0]).alias("tree")
    )
    return (
        lookup(tables.engagements, unit_roots, "unit_id")
        .withColumn(
            "days_left", days_until(parse_end_date("end_date"), lit(settings.run_time))
        )
        .select(
            "engagement_id",
            end_date_bucket.alias("ending"),
            job_type.alias("job_type"),
            concat_ws(" / ", end_date_bucket, job_type).alias("ending_by_type"),
            "is_primary",
            "tree",
        )
    )


def score_jobs(features: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the predicted exit probability, to the output of ``build_job_features``."""
    scored_df = classifier.with_probabilities(features)
    return scored_df.withColumn("score", classifier.probability_of("true")).drop(
        "probabilities"
    )


def apply_job_exit_model(tables: Tables, settings: Settings, path: str) -> DataFrame:
    """Score every job with the model saved at ``path``."""
    scored_df = score_jobs(
        build_job_features(tables, settings), Classifier.load(tables.spark, path)
    )
    return scored_df.select("engagement_id", "score")


def train_job_exit_model(tables: Tables, settings: Settings, path: str) -> DataFrame:
    """Train and save the model, then score every job.

    A job is labelled as exited if its latest change feed event is a delete.
    """
    outcomes = tables.engagement_changes.groupBy("engagement_id").agg(
        max_by(is_delete(), struct(*CHANGE_ORDER)).alias("exited")
    )
    jobs = build_job_features(tables, settings).join(outcomes, "engagement_id", "left")
    label_cols = {"exited": holds("exited"), "split": split_by_id("engagement_id")}
    jobs = materialize(jobs.withColumns(label_cols))

    train_df = jobs.where("split = 'train'")
    classifier = Classifier.fit(train_df, _FEATURES, expr("string(exited)"), path)
    scored_df, counts = materialize_with_metrics(
        score_jobs(jobs, classifier).select(
            "engagement_id", "exited", "split", "score"
        ),
        test_rows=expr("count_if(split = 'test')"),
        test_exits=expr("count_if(split = 'test' AND exited)"),
    )
    classifier.publish({**counts, "area_under_roc": _area_under_roc(scored_df, counts)})
    return scored_df


def _area_under_roc(scored_df: DataFrame, counts: dict[str, Any]) -> float | None:
    if not 0 < counts["test_exits"] < counts["test_rows"]:
        return None
    test_df = scored_df.where("split = 'test'").selectExpr(
        "score", "double(exited) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
