"""Peer-group outlier scoring for roles and jobs, to find errors that validation rules miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    regexp_replace,
    struct,
)

from orgdata.functions.dn import split_path
from orgdata.functions.text import normalize_text, null_if_empty
from orgdata.operators.grouping import count_per_key
from orgdata.operators.joins import flag_match, inner_join, lookup
from orgdata.operators.sets import union_by_name
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize

_MISSING = "(missing)"

# Maps each scored attribute to the attribute that defines its peer group.
_JOB_CHECKS = {
    "job_title": "job_class_id",
    "type_title": "tree",
    "tree": "type_title",
    "job_number_shape": "type_title",
    "end_date_shape": "type_title",
}
_ROLE_CHECKS = {
    "level_title": "unit_level",
    "level_id": "level_title",
    "type_id": "level_title",
    "tree": "level_title",
    "responsibilities": "level_title",
    "holder_has_job": "level_title",
}


def unusual_registrations(tables: Tables) -> DataFrame:
    """Return the outlier ``score`` and top contributing attribute for each job and manager role.

    An attribute's score is log2 of the frequency ratio of the peer group's mode (``usual_value``)
    to the row's ``value``: 0 for the mode, about 10 for a one-in-a-thousand value. The row's score
    is the sum of its attribute scores.
    """
    units = tables.units.select(
        "unit_id",
        split_path("path")[0].alias("tree"),
        col("level_title").alias("unit_level"),
    )
    jobs = lookup(tables.engagements, units, "unit_id")
    for name in ("job_number", "end_date"):
        jobs = jobs.withColumn(f"{name}_shape", regexp_replace(name, "[0-9]", "9"))
    responsibilities = tables.manager_responsibilities.distinct()
    counts_per_role = count_per_key(responsibilities, ["role_id"], "responsibilities")
    roles = lookup(
        tables.manager_roles.join(counts_per_role, "role_id", "left"), units, "unit_id"
    )
    roles = flag_match(roles, tables.engagements, "person_id", "holder_has_job")

    return union_by_name(
        _score_outliers(jobs, "job", "engagement_id", _JOB_CHECKS),
        _score_outliers(roles, "role", "role_id", _ROLE_CHECKS),
    )


def _score_outliers(
    df: DataFrame, kind: str, id_col: str, checks: dict[str, str]
) -> DataFrame:
    """Score each distinct attribute combination once, then join the scores back to the rows."""
    attributes = sorted({*checks, *checks.values()})
    profiles = materialize(count_per_key(df, attributes, "rows"))
    observations = profiles.select("*", _explode_checks(checks))

    peer_keys = ["attribute", "peer_group"]
    value_counts = observations.groupBy(*peer_keys, "value").agg(
        F.sum("rows").alias("alike")
    )
    peer_stats = value_counts.groupBy(*peer_keys).agg(
        F.sum("alike").alias("peers"), F.max(struct("alike", "value")).alias("usual")
    )
    value_scores = inner_join(value_counts, peer_stats, peer_keys).selectExpr(
        "*", "log2(usual.alike / alike) AS surprise", "usual.value AS usual_value"
    )
    details = struct(
        "surprise", "attribute", "value", "usual_value", "peer_group", "peers"
    )
    scores = (
        inner_join(observations, value_scores, [*peer_keys, "value"])
        .groupBy(*attributes)
        .agg(
            F.round(F.sum("surprise"), 3).alias("score"), F.max(details).alias("worst")
        )
    )
    scored = lookup(df, materialize(scores), attributes, null_safe=True)
    identifiers = lit(kind).alias("kind"), col(id_col).alias("registration_id")
    return scored.select(*identifiers, "score", "worst.*").drop("surprise")


def _explode_checks(checks: dict[str, str]) -> Column:
    """Generate one (``attribute``, ``peer_group``, ``value``) row per check."""
    entries = [
        struct(
            lit(attribute).alias("attribute"),
            concat(lit(f"{peer_col} = "), _as_category(peer_col)).alias("peer_group"),
            _as_category(attribute).alias("value"),
        )
        for attribute, peer_col in checks.items()
    ]
    return inline(array(*entries))


def _as_category(name: str) -> Column:
    return coalesce(
        null_if_empty(normalize_text(col(name).cast("string"))), lit(_MISSING)
    )
