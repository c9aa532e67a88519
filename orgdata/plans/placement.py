"""Reconcile the account directory with the organisation: plan moves, creations and removals.

Plans are computed from snapshots; no live directory is modified. Names are compared
case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    when,
)

from orgdata.functions.dn import (
    ancestor_dns,
    depth_below,
    display_segments,
    first_component,
    is_descendant_of,
    parent_dn,
    path_segments,
    path_to_dn,
    sanitize_name,
    segments_to_dn,
)
from orgdata.functions.rules import first_match
from orgdata.operators.joins import flag_match, inner_join, lookup
from orgdata.operators.sets import union_by_name
from orgdata.settings import Settings
from orgdata.storage.scratch import materialize

CONTAINER_CLASS = "organizationalUnit"

NO_MOVE_ACTIONS = ("skip_no_org", "skip_inactive", "already_placed")
MOVE_ACTIONS = ("move_to_inactive", "move", "create_and_move")
PLAN_COLUMNS = ("account_id", "action", "parent_dn", "target_dn", "destination_dn")


def is_container() -> Column:
    return lower("object_class") == CONTAINER_CLASS.lower()


def container_keys(objects: DataFrame) -> DataFrame:
    """Return the lowercase DN of every container as the join key ``container``."""
    return objects.where(is_container()).select(lower("dn").alias("container"))


def search(entries: DataFrame, base_dn: str, *, one_level: bool = False) -> DataFrame:
    """Filter entries to descendants of ``base_dn``, or to its direct children if ``one_level``."""
    if one_level:
        return entries.where(lower(parent_dn("dn")) == base_dn.lower())
    return entries.where(is_descendant_of("dn", base_dn))


def with_targets(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Add each account's current ``parent_dn`` and the ``target_dn`` derived from its path."""
    return accounts.withColumns(
        {
            "parent_dn": parent_dn("dn"),
            "target_dn": path_to_dn("org_path", settings.root_dn),
        }
    )


def plan_account_placement(
    accounts: DataFrame, objects: DataFrame, settings: Settings
) -> DataFrame:
    """Add each account's ``action``, its ``destination_dn`` if it moves, and its ``final_dn``.

    Accounts outside the root have a null action.
    """
    dn_keys = {"parent": lower("parent_dn"), "container": lower("target_dn")}
    targets = with_targets(accounts, settings).withColumns(dn_keys)
    flagged = flag_match(targets, container_keys(objects), "container", "target_exists")

    parent = col("parent")
    is_disabled = ~col("enabled")
    action_rules = {
        "skip_no_org": col("target_dn").isNull(),
        "skip_inactive": is_disabled & (parent == settings.inactive_dn.lower()),
        "move_to_inactive": is_disabled & (parent == settings.root_dn.lower()),
        "already_placed": parent == col("container"),
        "move": col("target_exists"),
    }
    in_scope = is_descendant_of("dn", settings.root_dn)
    action = when(in_scope, first_match(action_rules, otherwise="create_and_move"))
    destination = when(col("action") == "move_to_inactive", settings.inactive_dn).when(
        col("action").isin(*MOVE_ACTIONS), col("target_dn")
    )
    moved_dn = concat(first_component("dn"), lit(","), "destination_dn")
    return (
        flagged.withColumn("action", action)
        .withColumn("destination_dn", destination)
        .withColumn("final_dn", coalesce(moved_dn, "dn"))
        .drop(*dn_keys, "target_exists")
    )


def placement_plan(
    accounts: DataFrame, objects: DataFrame, settings: Settings
) -> DataFrame:
    """Apply ``plan_account_placement`` to the accounts under the root."""
    return plan_account_placement(search(accounts, settings.root_dn), objects, settings)


def find_missing_containers(
    plan: DataFrame, objects: DataFrame, settings: Settings
) -> DataFrame:
    """Return the containers to create before the planned moves, including ancestors.

    DNs are returned in lowercase.
    """
    paths = plan.where("action = 'create_and_move'").select("org_path").distinct()
    levels = paths.select(
        path_segments("org_path").alias("segments"),
        posexplode(display_segments("org_path")).alias("place", "display_name"),
    )
    depth = col("place") + 1
    required_containers = levels.select(
        lower(segments_to_dn(F.slice("segments", 1, depth), settings.root_dn)).alias(
            "container"
        ),
        depth.alias("depth"),
        "display_name",
    )
    return (
        required_containers.groupBy("container")
        .agg(F.min("display_name").alias("display_name"), F.min("depth").alias("depth"))
        .join(container_keys(objects), "container", "left_anti")
        .select(
            col("container").alias("dn"),
            parent_dn("container").alias("parent_dn"),
            sanitize_name("display_name").alias("name"),
            "display_name",
            "depth",
        )
    )


def find_empty_containers(
    accounts: DataFrame, objects: DataFrame, settings: Settings
) -> DataFrame:
    """Return the containers under the root that recursively pruning empty ones would remove.

    No iteration is needed: a container is pruned only if none of its descendants must be retained.
    """
    dn_key = lower("dn")
    is_protected = (dn_key == settings.inactive_dn.lower()) | dn_key.contains(
        settings.spared_pattern.lower()
    )
    is_removable = is_container() & ~is_protected
    retained = accounts.select("dn").unionByName(
        objects.where(~is_removable).select("dn")
    )
    parents = retained.select(parent_dn(dn_key).alias("parent")).distinct()
    non_empty = parents.select(
        explode(_with_ancestors("parent")).alias("container")
    ).distinct()
    return (
        search(objects.where(is_removable), settings.root_dn)
        .join(non_empty, dn_key == col("container"), "left_anti")
        .select("dn", "name", depth_below("dn", settings.root_dn).alias("depth"))
    )


def container_scope_counts(accounts: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the entries in each container's one-level and subtree search scopes.

    Entries are pre-aggregated by parent, so only one row per container is exploded to ancestors.
    """
    entries = accounts.selectExpr("dn", "true AS is_account", "enabled").unionByName(
        objects.selectExpr("dn", "false AS is_account"), allowMissingColumns=True
    )
    counts_by_parent = entries.groupBy(parent_dn(lower("dn")).alias("parent")).agg(
        expr("count_if(is_account) AS accounts"),
        expr("count_if(NOT is_account) AS objects"),
        expr("count_if(NOT enabled) AS disabled"),
    )
    exploded_ancestors = posexplode(_with_ancestors("parent")).alias(
        "distance", "container"
    )
    totals = (
        counts_by_parent.select("*", exploded_ancestors)
        .groupBy("container")
        .agg(
            expr("sum(if(distance = 0, accounts, 0)) AS direct_accounts"),
            expr("sum(if(distance = 0, objects, 0)) AS direct_objects"),
            F.sum("accounts").alias("subtree_accounts"),
            F.sum("disabled").alias("subtree_disabled"),
        )
    )
    containers = objects.where(is_container()).select(
        "dn", lower("dn").alias("container")
    )
    return containers.join(totals, "container", "left").drop("container").fillna(0)


def _with_ancestors(dn: str) -> Column:
    return concat(array(dn), ancestor_dns(dn))


def container_name_collisions(units: DataFrame, settings: Settings) -> DataFrame:
    """Return units whose paths map to the same container, which would mix their accounts."""
    target = lower(path_to_dn("path", settings.root_dn)).alias("target_dn")
    targets = materialize(units.select("unit_id", "path", target))
    duplicate_targets = (
        targets.groupBy("target_dn")
        .agg(count("*").alias("unit_count"), count_distinct("path").alias("spellings"))
        .where("unit_count > 1")
    )
    collisions = inner_join(targets, duplicate_targets, "target_dn")
    return collisions.select(*targets.columns, "unit_count", "spellings")


def cancel_conflicting_moves(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """Cancel ``plan_account_placement`` moves to a DN that exists or that another move targets.

    A DN counts as taken even if its account is moving away, so the remaining moves can be applied
    in any order. Cancelled moves get the action ``held``, with the requested DN in ``wanted_dn``
    and the reason in ``held_for``.
    """
    is_move = col("destination_dn").isNotNull()
    existing = union_by_name(plan.select("dn"), objects.select("dn")).withColumn(
        "moves", lit(False)
    )
    requested = plan.where(is_move).selectExpr("final_dn AS dn", "true AS moves")
    conflicts = (
        union_by_name(existing, requested)
        .groupBy(lower("dn").alias("claim"))
        .agg(
            expr("count_if(moves) AS movers"), expr("count_if(NOT moves) AS residents")
        )
        .where("movers > 0 AND movers + residents > 1")
        .selectExpr(
            "claim", "if(residents > 0, 'name_taken', 'name_wanted_twice') AS clash"
        )
    )
    has_conflict = is_move & col("clash").isNotNull()
    flagged = lookup(plan.withColumn("claim", lower("final_dn")), conflicts, "claim")
    updates = {
        "action": when(has_conflict, "held").otherwise(col("action")),
        "destination_dn": when(~has_conflict, col("destination_dn")),
        "final_dn": when(has_conflict, col("dn")).otherwise(col("final_dn")),
        "wanted_dn": when(has_conflict, col("final_dn")),
        "held_for": when(has_conflict, col("clash")),
    }
    return flagged.withColumns(updates).drop("claim", "clash")


def find_move_conflicts(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the moves from ``plan_account_placement`` that would create a duplicate DN."""
    accounts = plan.selectExpr(
        "account_id",
        "login",
        "lower(final_dn) AS final_dn",
        "destination_dn IS NOT NULL AS moves",
    )
    accounts = materialize(accounts)
    object_dns = objects.selectExpr("lower(dn) AS final_dn", "false AS moves")
    conflicts = (
        accounts.select("final_dn", "moves")
        .unionByName(object_dns)
        .groupBy("final_dn")
        .agg(
            expr("count_if(moves) AS movers"), expr("count_if(NOT moves) AS residents")
        )
        .where("movers > 0 AND movers + residents > 1")
    )
    conflicting_moves = inner_join(accounts.where("moves"), conflicts, "final_dn")
    return conflicting_moves.select(
        "account_id", "login", "final_dn", "movers", "residents"
    )
