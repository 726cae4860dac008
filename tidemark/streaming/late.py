"""Late impressions and clicks, kept beside the attribution stream.

A stream-stream join drops rows behind its watermark without a word. This
stream stores the few columns needed to tell which rows those are. Whether a
message was late depends on what the broker had before it, which a lagging
partition may deliver in a later micro-batch, so lateness is decided over the
stored events, not within a batch.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changelog import json_changes
from tidemark.operators.lateness import late_events
from tidemark.sinks.tables import read_table, write_batch
from tidemark.streaming.positions import unseen_messages

EVENT = T.StructType([T.StructField("id", T.LongType()), T.StructField("ads_id", T.StringType())])
EVENTS, LATE = "events", "late"


def start_event_stream(logs: DataFrame, inputs: Mapping[str, str], folder: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start storing the events of both logs; ``inputs`` maps topics to 'impressions' and 'clicks'."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = json_changes(unseen_messages(batch, batch_id, checkpoint), EVENT,
                               keep=("topic", "partition", "offset", "timestamp"), dedup=False)
        name = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(name)) for topic, name in inputs.items()])
        events = changes.where(F.col("op").isin("c", "r") & F.col("ts").isNotNull()).select(
            name.alias("input"), "partition", "offset", "timestamp", "after.id", "after.ads_id", "ts")
        write_batch(events, os.path.join(folder, EVENTS), batch_id)

    return (logs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the late rows among the events stored so far to their own table and return it."""
    table = os.path.join(folder, LATE)
    write_batch(late_events(read_table(spark, os.path.join(folder, EVENTS))), table, 0)
    return read_table(spark, table)
