"""Streaming placement of incoming accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orgdata.operators.sets import union_by_name
from orgdata.plans.placement import find_missing_containers, placement_plan
from orgdata.settings import Settings
from orgdata.storage.scratch import materialize
from orgdata.storage.state import AppendTable
from orgdata.streaming.batches import process_available_batches

ORDER_SCHEMA = "order_type string, subject string, destination_dn string, batch bigint, phase int, wave int"


def keep_placement_orders(
    accounts: DataFrame, directory_objects: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Append a 'move' order per misplaced account, and one 'create' order per missing container.

    ``directory_objects`` is the initial directory snapshot. When orders are executed by ``batch``,
    ``phase`` and ``wave``, every container is created before its children and before any moves
    into it. Returns all orders.
    """
    spark = directory_objects.sparkSession
    orders = AppendTable(spark, f"{folder}/orders", ORDER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        plan = placement_plan(batch_df, directory_objects, settings)
        plan = materialize(
            plan.select("account_id", "org_path", "action", "destination_dn"), spark
        )
        requested_dns = (
            orders.read().where("order_type = 'create'").selectExpr("subject AS dn")
        )
        missing_containers = find_missing_containers(
            plan, directory_objects, settings
        ).join(requested_dns, "dn", "left_anti")
        create_orders = missing_containers.selectExpr(
            "'create' AS order_type",
            "dn AS subject",
            "parent_dn AS destination_dn",
            "1 AS phase",
            "depth AS wave",
        )
        move_orders = plan.where("destination_dn IS NOT NULL").selectExpr(
            "'move' AS order_type",
            "account_id AS subject",
            "lower(destination_dn) AS destination_dn",
            "2 AS phase",
            "0 AS wave",
        )
        new_orders = union_by_name(create_orders, move_orders).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        orders.append(new_orders, batch=batch_id)

    process_available_batches(accounts, folder, orders, process_batch)
    return orders.read()
