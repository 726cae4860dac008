"""Freshness kept up to date while the change logs stream in.

Each micro-batch merges the greatest change time it holds per topic with those
that the batch before it left, and writes the result under its own id (so a
re-run batch replaces its own rows). The cost of a batch does not grow with the
number of earlier ones.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.functions.envelope import millis_to_timestamp
from tidemark.functions.frames import OK
from tidemark.operators.changelog import avro_envelopes, json_envelopes
from tidemark.operators.quality import freshness_check
from tidemark.sinks.tables import batch_path, write_batch

MAX_CAPTURED_TABLES = 100_000


def latest_change_times(batch: DataFrame, schemas: Mapping[int, str],
                        formats: Mapping[str, str]) -> DataFrame:
    """Per topic, the greatest change time among messages that decode (Avro)
    or parse (JSON) with a time. ``formats`` maps topic to 'avro' or 'json'."""
    avro_topics = [t for t, f in formats.items() if f == "avro"]
    json_topics = [t for t, f in formats.items() if f == "json"]
    avro = avro_envelopes(batch.where(F.col("topic").isin(avro_topics)), schemas, catalog.KEY,
                          keep=("topic",), dedup=False)
    avro = avro.where((F.col("status") == OK) & F.col("reason").isNull()).select(
        "topic", F.col("env.ts_ms").alias("ts_ms"))
    parsed = json_envelopes(batch.where(F.col("topic").isin(json_topics)), catalog.KEY,
                            keep=("topic",), dedup=False).select("topic", F.col("env.ts_ms").alias("ts_ms"))
    both = avro.unionByName(parsed).where(F.col("ts_ms").isNotNull())
    return both.groupBy("topic").agg(F.max(millis_to_timestamp("ts_ms")).alias("latest_ts"))


def start_freshness_stream(log_stream: DataFrame, captured_tables: DataFrame,
                           schemas: Callable[[], Mapping[int, str]], as_of: dt.datetime,
                           folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; the freshness table is ``<folder>/freshness`` (one
    snapshot per micro-batch, the latest being current)."""
    spark: SparkSession = log_stream.sparkSession
    # The listing of captured tables is configuration: one row per table.
    listed = captured_tables.select("topic", "value_format").limit(MAX_CAPTURED_TABLES + 1).collect()
    if len(listed) > MAX_CAPTURED_TABLES:
        raise ValueError(f"more than {MAX_CAPTURED_TABLES} captured tables listed")
    formats = {r["topic"]: r["value_format"] for r in listed}
    latest_path = os.path.join(folder, "latest_times")
    result_path = os.path.join(folder, "freshness")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_change_times(batch, schemas(), formats)
        if batch_id > 0:  # batches are numbered without gaps
            before = spark.read.schema(latest.schema).parquet(batch_path(latest_path, batch_id - 1))
            latest = latest.unionByName(before).groupBy("topic").agg(F.max("latest_ts").alias("latest_ts"))
        write_batch(latest, latest_path, batch_id)
        merged = spark.read.schema(latest.schema).parquet(batch_path(latest_path, batch_id))
        write_batch(freshness_check(captured_tables, merged, as_of), result_path, batch_id)

    writer = (log_stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def current_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """The freshness rows of the most recent micro-batch."""
    table = spark.read.parquet(os.path.join(folder, "freshness"))
    last = table.agg(F.max("batch_id").alias("b"))
    return table.join(last, table["batch_id"] == last["b"]).drop("batch_id", "b")
