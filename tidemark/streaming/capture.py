"""All captured tables in one stream, each with a change log of its own.

The messages of a micro-batch are written once, split by topic; each table then
reads its own topic's folder alone. What the batch held is counted from these files
and from the quarantine, so the counts stay right when tasks are repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.envelope import change_row_columns, is_json
from tidemark.operators.changelog import json_envelopes
from tidemark.session import exists, remove_folder, work_path
from tidemark.sinks.changelog import write_avro_change_log
from tidemark.sinks.console import show_batch
from tidemark.sinks.tables import batch_path, fan_out, read_table, write_batch
from tidemark.sources.message_log import MESSAGE_SCHEMA
from tidemark.streaming.positions import unseen_messages

Sink = Callable[[DataFrame, int], None]

HEALTH_TABLE, HEALTH = "capture_health", "topic string, messages long, tombstones long, bad_messages long"
FAILURE_TABLE, FAILURE = "capture_failures", "topic string, batch long"


def start_capture_stream(log_stream: DataFrame, captured_tables: DataFrame, row_schemas: Mapping[str, T.StructType],
                         schemas: Callable[[], Mapping[int, str]], folder: str, checkpoint: str,
                         sink_of: Callable[[str], Sink] | None = None, console: bool = False,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every listed table's messages to ``<folder>/<table>_cdc``.

    ``captured_tables`` gives each table's topic and value format (avro or
    json), ``row_schemas`` its columns. Frames that do not decode go to
    ``<folder>/<table>_quarantine``. ``sink_of`` may name one more sink for each
    table, such as a JDBC writer. Messages of a listed table without a row
    schema stop the stream; a table without messages needs none. For each
    micro-batch and topic, :func:`capture_health` sums what was read, rejected and
    written, and the attempts to write that failed.
    """
    spark = log_stream.sparkSession
    # One row per captured table.
    listed = captured_tables.select("table_name", "topic", "value_format").collect()

    def capture(messages: DataFrame, table, batch_id: int) -> None:
        row, path = row_schemas[table.table_name], f"{folder}/{table.table_name}_cdc"
        extra = sink_of(f"{table.table_name}_cdc") if sink_of else None
        if table.value_format == "avro":
            write_avro_change_log(messages, schemas(), table.topic, row, path, f"{folder}/{table.table_name}_quarantine",
                                  batch_id, dedup=False, console=console, extra_sink=extra)
            return
        rows = json_envelopes(messages, row, keep=(), dedup=False).select(*change_row_columns("env", row))
        fan_out(rows, [lambda df: write_batch(df, path, batch_id)] + [lambda df: show_batch(df, batch_id)] * console
                + [lambda df: extra(df, batch_id)] * (extra is not None))

    def quarantined(table, batch_id: int) -> int:
        if table.value_format != "avro":
            return 0
        return spark.read.parquet(batch_path(f"{folder}/{table.table_name}_quarantine", batch_id)).count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = work_path(spark, "capture-batches", uuid.uuid4().hex)
        json_topic = F.col("topic").isin([table.topic for table in listed if table.value_format == "json"])
        (unseen_messages(batch, batch_id, checkpoint)
         .withColumns({"tombstone": F.col("value").isNull(), "bad_json": json_topic & F.col("value").isNotNull() & ~is_json("value")})
         .write.partitionBy("topic").parquet(staged))
        present: dict[str, tuple] = {}
        try:
            messages = spark.read.schema(MESSAGE_SCHEMA).parquet(staged)
            # One row per captured table.
            present = {row.topic: (row.messages, row.tombstones, row.bad) for row in
                       spark.read.schema("topic string, tombstone boolean, bad_json boolean").parquet(staged).groupBy("topic")
                       .agg(F.count(F.lit(1)).alias("messages"), F.count_if("tombstone").alias("tombstones"),
                            F.count_if("bad_json").alias("bad")).collect()}
            missing = [t.table_name for t in listed if t.topic in present and t.table_name not in row_schemas]
            if missing:
                raise ValueError(f"captured tables without a row schema: {', '.join(missing)}")
            for table in listed:
                # The first batch creates the tables, with or without messages.
                if table.topic in present or (batch_id == 0 and table.table_name in row_schemas):
                    capture(messages.where(F.col("topic") == table.topic), table, batch_id)
            formats = {table.topic: table for table in listed}
            counted = [(topic, n, tombstones, bad + quarantined(formats[topic], batch_id)) for topic, (n, tombstones, bad) in present.items()]
            write_batch(spark.createDataFrame(counted, HEALTH).coalesce(1), f"{folder}/{HEALTH_TABLE}", batch_id)
        except Exception:
            if present:
                failed = spark.createDataFrame([(topic, batch_id) for topic in present], FAILURE)
                failed.coalesce(1).write.mode("append").parquet(f"{folder}/{FAILURE_TABLE}")
            raise
        finally:
            remove_folder(spark, staged)

    wanted = log_stream.where(F.col("topic").isin([table.topic for table in listed]))
    return (wanted.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def capture_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: messages, each counted once, of which tombstones, bad and good ones; and failed writes.

    Good are all messages that are neither tombstones nor bad.
    """
    health = read_table(spark, f"{folder}/{HEALTH_TABLE}", T.StructType.fromDDL(HEALTH)).withColumn("failed_writes", F.lit(0))
    if exists(spark, f"{folder}/{FAILURE_TABLE}"):
        failures = spark.read.schema(FAILURE).parquet(f"{folder}/{FAILURE_TABLE}").select("topic", F.lit(1).alias("failed_writes"))
        health = health.unionByName(failures, allowMissingColumns=True)
    total = {name: F.coalesce(F.sum(name), F.lit(0)).cast("long") for name in ("messages", "tombstones", "bad_messages", "failed_writes")}
    return (health.groupBy("topic").agg(*[column.alias(name) for name, column in total.items()])
            .select("topic", "messages", "tombstones", "bad_messages",
                    (F.col("messages") - F.col("tombstones") - F.col("bad_messages")).alias("good_messages"), "failed_writes"))


def captured_rows(spark: SparkSession, folder: str, row_schemas: Mapping[str, T.StructType]) -> DataFrame:
    """The change logs of all tables as one: ``table_name``, ``op``, ``row_values`` (as text), ``ts``."""
    def rows(name: str, row: T.StructType) -> DataFrame:
        schema = T.StructType([T.StructField("op", T.StringType()), *row.fields, T.StructField("ts", T.TimestampType())])
        return read_table(spark, f"{folder}/{name}_cdc", schema).select(
            F.lit(name).alias("table_name"), "op", F.array(*[F.col(f.name).cast("string") for f in row.fields]).alias("row_values"), "ts")

    return reduce(DataFrame.unionByName, [rows(name, row) for name, row in row_schemas.items()])
