"""Clustering of units by staffing mix for peer comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, var_pop

from orgdata.functions.text import is_one_of
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize_with_metrics

CLUSTERS = 5

# Restart k-means with a new seed while the fraction of unexplained variance exceeds this threshold.
_GOOD_ENOUGH = 0.45
_STARTS = 5


def cluster_units_by_staffing(tables: Tables, settings: Settings) -> DataFrame:
    """Return each staffed unit's monthly, hourly and primary job shares, and its ``cluster``."""
    conditions = {
        "monthly_share": is_one_of("type_title", [settings.monthly_type]),
        "hourly_share": is_one_of("type_title", [settings.hourly_type]),
        "primary_share": col("is_primary"),
    }
    shares = tables.engagements.groupBy("unit_id").agg(
        *[
            (count_if(cond) / count("*")).alias(name)
            for name, cond in conditions.items()
        ]
    )
    shares, metrics = materialize_with_metrics(
        shares.join(tables.units.select("unit_id"), "unit_id"),
        spread=count("*") * sum(var_pop(name) for name in conditions),
    )
    if not metrics["spread"]:
        return shares.withColumn("cluster", lit(0))

    points = shares.withColumn("features", array_to_vector(array(*conditions)))
    models = []
    for seed in range(_STARTS):
        models.append(
            KMeans(k=CLUSTERS, seed=seed, tol=0.005, predictionCol="cluster").fit(
                points
            )
        )
        if models[-1].summary.trainingCost <= _GOOD_ENOUGH * metrics["spread"]:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
