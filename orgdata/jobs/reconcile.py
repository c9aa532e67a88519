"""Directory reconciliation: create missing containers, move accounts, remove empty containers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, lower, when

from orgdata.jobs.steps import run_concurrently, step
from orgdata.operators.sets import union_by_name
from orgdata.plans.changes import get_current_jobs
from orgdata.plans.ownership import accounts_with_fresh_paths
from orgdata.plans.placement import (
    CONTAINER_CLASS,
    MOVE_ACTIONS,
    NO_MOVE_ACTIONS,
    find_empty_containers,
    cancel_conflicting_moves,
    is_container,
    find_missing_containers,
    plan_account_placement,
    placement_plan,
)
from orgdata.settings import Settings
from orgdata.sinks.ldif import change_file_layout, change_file_order
from orgdata.sinks.single_files import check_file_names, write_single_files
from orgdata.sinks.tables import (
    check_no_unexpected_files,
    check_no_input_overwrite,
    write_table,
)
from orgdata.sources.schemas import SCHEMAS
from orgdata.sources.tables import Tables, table_path
from orgdata.storage.deliveries import Delivery
from orgdata.storage.scratch import materialize

CHANGE_FILE = "changes.ldif"
HELD_MOVES = "held_moves"


@dataclass(frozen=True)
class Reconciliation:
    """The result of one run: every account's placement and the containers to create and remove."""

    objects: DataFrame
    placed: DataFrame
    created: DataFrame
    removed: DataFrame

    @classmethod
    def plan(
        cls,
        tables: Tables,
        settings: Settings,
        account_filter: Column | None = None,
        *,
        hold_clashes: bool = False,
    ) -> Reconciliation:
        """Plan placement for all or the filtered accounts. Cleanup always covers the whole tree.

        With ``hold_clashes``, a move with a name conflict is held back and creates no container.
        """
        accounts = tables.accounts
        objects = tables.directory_objects
        is_selected = lit(True) if account_filter is None else account_filter
        placed_df = union_by_name(
            plan_account_placement(accounts.where(is_selected), objects, settings),
            accounts.where(~is_selected).withColumn("final_dn", col("dn")),
        )
        placed_df = materialize(placed_df.drop("parent_dn", "target_dn"))
        if hold_clashes:
            placed_df = materialize(cancel_conflicting_moves(placed_df, objects))
        # A created container always has a moved account below it, so it can never be empty.
        removed_df = find_empty_containers(
            placed_df.selectExpr("final_dn AS dn"), objects, settings
        )
        results = run_concurrently(
            tables.spark,
            {
                "find missing": lambda: materialize(
                    find_missing_containers(placed_df, objects, settings)
                ),
                "find empty": lambda: materialize(removed_df),
            },
        )
        return cls(objects, placed_df, results["find missing"], results["find empty"])

    def change_plan(self) -> DataFrame:
        """Return the sorted operations: creates (parents first), moves, removals (deepest first).

        Apply them by ``phase`` and then ``wave``. Operations within a wave are independent.
        """
        return self.orders().orderBy("phase", "wave", "dn", "account_id")

    def orders(self) -> DataFrame:
        """Return the operations of ``change_plan``, unsorted."""
        creates_df = self.created.selectExpr(
            "1 AS phase",
            "depth AS wave",
            "'create' AS operation",
            "dn",
            "name",
            "display_name",
        )
        moves_df = self.placed.where("destination_dn IS NOT NULL").selectExpr(
            "2 AS phase",
            "0 AS wave",
            "'move' AS operation",
            "dn",
            "account_id",
            "destination_dn",
        )
        removals_df = self.removed.selectExpr(
            "3 AS phase", "-depth AS wave", "'remove' AS operation", "dn"
        )
        return union_by_name(creates_df, moves_df, removals_df)

    def accounts_after(self) -> DataFrame:
        return self.placed.withColumn("dn", col("final_dn")).select(
            *SCHEMAS["accounts"].names
        )

    def objects_after(self) -> DataFrame:
        created_df = self.created.withColumn("object_class", lit(CONTAINER_CLASS))
        retained_df = self.objects.join(self.removed, "dn", "left_anti")
        return retained_df.unionByName(created_df.select(*self.objects.columns))

    def outcomes(self) -> DataFrame:
        """Return the final lowercase DN and outcome of every account, object and new container."""
        accounts_df = self.placed.selectExpr(
            "'account' AS kind",
            "account_id",
            "final_dn AS dn",
            "if(destination_dn IS NULL, 'kept', 'moved') AS outcome",
        )
        objects_df = self.objects.join(self.removed, "dn", "left").select(
            when(is_container(), "container").otherwise("other").alias("kind"),
            "dn",
            expr("if(depth IS NULL, 'kept', 'removed') AS outcome"),
        )
        created_df = self.created.selectExpr(
            "'container' AS kind", "dn", "'created' AS outcome"
        )
        return union_by_name(accounts_df, objects_df, created_df).withColumn(
            "dn", lower("dn")
        )

    def summary(self) -> DataFrame:
        """Return a ``total`` per ``metric``: accounts per action, moves, creates and removals."""
        action = col("action")
        account_counts_df = self.placed.agg(
            count(action).alias("accounts"),
            *[
                count_if(action == name).alias(name)
                for name in NO_MOVE_ACTIONS + MOVE_ACTIONS
            ],
            count("destination_dn").alias("accounts_moved"),
        )
        created_count_df = self.created.agg(count("*").alias("containers_created"))
        removed_count_df = self.removed.agg(count("*").alias("containers_removed"))
        totals = (account_counts_df, created_count_df, removed_count_df)
        return union_by_name(
            *[df.unpivot([], None, "metric", "total") for df in totals]
        )


def run_reconcile(
    tables: Tables,
    settings: Settings,
    output: str,
    login: str | None = None,
    account_id: str | None = None,
) -> Reconciliation:
    """Write the ``change_plan``, the ``summary`` and the two resulting tables under ``output``.

    If ``login`` is given, only that account is placed; ``account_id`` disambiguates accounts that
    share a login. ``output`` can be the input directory of the next run, but not of this one.
    """
    table_names = ("accounts", "directory_objects")
    check_no_input_overwrite(
        [tables[name] for name in table_names],
        [table_path(output, name) for name in table_names],
    )
    account_filter = (
        None if login is None else _select_account(tables.accounts, login, account_id)
    )
    with step("plan changes"):
        result = Reconciliation.plan(tables, settings, account_filter)
    outputs = {
        f"{output}/change_plan": result.change_plan(),
        f"{output}/summary": result.summary(),
        table_path(output, "accounts"): result.accounts_after(),
        table_path(output, "directory_objects"): result.objects_after(),
    }
    run_concurrently(
        tables.spark,
        {
            f"write {path}": partial(write_table, df, path)
            for path, df in outputs.items()
        },
    )
    return result


def run_change_file(
    tables: Tables, settings: Settings, output: str, file_name: str = CHANGE_FILE
) -> None:
    """Publish the creates, moves and removals as one LDIF file in ``output``, ready for import.

    Moves that the directory would reject are excluded and written to the ``held_moves`` table. The
    file and table replace those of the previous run together, even when there are no changes.
    """
    spark = tables.spark
    with step("check output"):
        check_file_names(spark, output, [file_name], taken=[HELD_MOVES])
        check_no_unexpected_files(spark, f"{output}/{HELD_MOVES}")
    with step("plan changes"):
        result = Reconciliation.plan(tables, settings, hold_clashes=True)
        operations_df = materialize(result.orders())
    held_df = result.placed.where("action = 'held'")
    held_df = held_df.select("account_id", "login", "dn", "wanted_dn", "held_for")
    with step("publish"), Delivery(spark, output).draft(
        [file_name, HELD_MOVES]
    ) as staging_dir:
        file_layouts = {f"{staging_dir}/{file_name}": change_file_layout()}
        writes = {
            "write change file": partial(
                write_single_files, operations_df, file_layouts, change_file_order()
            ),
            "write held moves": partial(
                held_df.write.parquet, f"{staging_dir}/{HELD_MOVES}"
            ),
        }
        run_concurrently(spark, writes)


def _select_account(accounts: DataFrame, login: str, account_id: str | None) -> Column:
    account_filter = lower("login") == login.lower()
    if account_id is not None:
        account_filter &= col("account_id") == account_id
    match_count = accounts.where(account_filter).count()
    if match_count != 1:
        raise LookupError(
            f"expected one account with the login {login!r}, found {match_count}"
        )
    return account_filter


def run_placement_from_jobs(
    tables: Tables, settings: Settings, output: str
) -> DataFrame:
    """Refresh each account's path from its owner's current primary job, and plan the moves.

    Writes the refreshed accounts and the ``placement_plan`` under ``output``, and returns the plan.
    """
    check_no_input_overwrite([tables.accounts], [table_path(output, "accounts")])
    jobs_df = get_current_jobs(tables.engagements, tables.engagement_changes)
    with step("refresh paths"):
        accounts_df = accounts_with_fresh_paths(
            tables.replace(engagements=jobs_df), settings
        )
        accounts_df = write_table(accounts_df, table_path(output, "accounts"))
    with step("write plan"):
        plan_df = placement_plan(accounts_df, tables.directory_objects, settings)
        return write_table(plan_df, f"{output}/placement_plan")
