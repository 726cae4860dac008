"""Streaming deduplication of impressions by id.

Each micro-batch appends the first delivery that it holds of every impression
id. Reading the table takes the first over all batches, so neither a late
delivery nor one in an unexpected order is lost or counted twice, and the
stream keeps no state that grows with the ids seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.operators.changelog import json_changes
from tidemark.sinks.tables import read_table, write_batch

COLUMNS = ("id", "ads_id", "placement", "ts")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per ``id`` the row with the least time, partition and offset; no time ranks last."""
    order = F.struct(F.col("ts").isNull(), "ts", "partition", "offset")
    row = F.struct(*[c for c in deliveries.columns if c != "id"])
    return deliveries.groupBy("id").agg(F.min_by(row, order).alias("row")).select("id", "row.*")


def start_unique_impressions(impression_log: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start appending impressions to ``table_path``; read it with :func:`unique_impressions`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = json_changes(batch, catalog.IMPRESSIONS, keep=("partition", "offset"), dedup=False)
        events = (changes.where(F.col("op").isin("c", "r") & F.col("after.id").isNotNull())
                  .select("after.id", "after.ads_id", "after.placement", "ts", "partition", "offset"))
        write_batch(first_deliveries(events), table_path, batch_id)

    return (impression_log.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def unique_impressions(spark: SparkSession, table_path: str) -> DataFrame:
    """First delivery of each impression id so far: ``id, ads_id, placement, ts``."""
    return first_deliveries(read_table(spark, table_path)).select(*COLUMNS)
