"""Exactly-once micro-batch writes from streams to committed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from orgdata.storage.scratch import short_lived_scratch
from orgdata.storage.state import AppendTable, CommitLog

BatchHandler = Callable[[DataFrame, int], None]


def is_batch_committed(table: CommitLog, batch_id: int) -> bool:
    return batch_id <= table.notes.get("batch", -1)


def append_once(table: AppendTable, df: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, batch=batch_id)


def process_available_batches(
    stream: DataFrame,
    folder: str,
    target: CommitLog,
    handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch not yet committed to ``target``."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(target, batch_id):
            # Spark only updates its state store when the batch is consumed.
            batch_df.write.save(format="noop", mode="append")
        else:
            with short_lived_scratch(target.spark):
                handler(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch_once)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    which stays the same when the batch is replayed.
    """
    timestamped = stream.withColumn("_seen", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        expr("min(_seen) = max(_seen) AS _is_first")
    )
    return flagged.where("_is_first").drop("_is_first")
