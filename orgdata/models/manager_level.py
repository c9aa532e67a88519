"""Predict missing levels for manager roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    col,
    count,
    min_by,
    struct,
    when,
)

from orgdata.functions.dn import split_path
from orgdata.functions.text import normalize_text, null_if_empty
from orgdata.models.classifier import Classifier, size_band, split_by_id
from orgdata.operators.grouping import count_per_key
from orgdata.operators.joins import lookup
from orgdata.plans.employees import primary_first
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize, materialize_with_metrics

_FEATURES = ("depth", "unit_level", "subunits", "staff", "holder_title")


def with_role_features(roles: DataFrame, tables: Tables) -> DataFrame:
    """Add the unit's hierarchy depth, level and size, and the role holder's primary job title."""
    child_counts = count_per_key(
        tables.units, [col("parent_id").alias("unit_id")], "children"
    )
    unit_features = (
        tables.units.join(child_counts, "unit_id", "left")
        .join(count_per_key(tables.engagements, ["unit_id"], "jobs"), "unit_id", "left")
        .select(
            "unit_id",
            array_size(split_path("path")).cast("string").alias("depth"),
            normalize_text("level_title").alias("unit_level"),
            size_band("children").alias("subunits"),
            size_band("jobs").alias("staff"),
        )
    )
    job_sort_key = struct(primary_first(col("is_primary")), "engagement_id")
    holder_titles = tables.engagements.groupBy("person_id").agg(
        min_by(normalize_text("job_title"), job_sort_key).alias("holder_title")
    )
    return lookup(lookup(roles, unit_features, "unit_id"), holder_titles, "person_id")


def predict_levels(features: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the ``predicted`` level and its ``confidence`` to the ``with_role_features`` output."""
    prediction_cols = {
        "predicted": classifier.likeliest(),
        "confidence": array_max("probabilities"),
    }
    return (
        classifier.with_probabilities(features)
        .withColumns(prediction_cols)
        .drop("probabilities")
    )


def apply_manager_level_model(tables: Tables, path: str) -> DataFrame:
    """Predict every role's level with the model saved at ``path``."""
    features = with_role_features(tables.manager_roles, tables)
    predictions = predict_levels(features, Classifier.load(tables.spark, path))
    return predictions.select("role_id", "predicted", "confidence")


def train_manager_level_model(tables: Tables, path: str) -> DataFrame:
    """Train on roles that have a level title, save the model, and predict every role's level."""
    label = null_if_empty(normalize_text("level_title"))
    label_cols = {"level": label, "split": split_by_id("role_id", label)}
    roles = tables.manager_roles.withColumns(label_cols).drop("level_id", "level_title")
    roles = materialize(with_role_features(roles, tables))
    classifier = Classifier.fit(
        roles.where("split = 'train'"), _FEATURES, col("level"), path
    )

    test_label = when(col("split") == "test", col("label"))
    majority_class = classifier.classes[0] if classifier.classes else None
    predictions, metrics = materialize_with_metrics(
        predict_levels(roles, classifier).selectExpr(
            "role_id", "level AS label", "split", "predicted", "confidence"
        ),
        test_rows=count(test_label),
        accuracy=avg((test_label == col("predicted")).cast("int")),
        baseline_accuracy=avg((test_label == majority_class).cast("int")),
    )
    classifier.publish(metrics)
    return predictions
