"""Message logs: tables and streams with the columns of a Kafka source.

Every change topic arrives as rows of ``key, value, topic, partition, offset,
timestamp, timestampType``. The same reader serves a Kafka subscription, a
folder of landed Parquet files read as a stream, or a Parquet dump read in
batch; every operator downstream only sees the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a dumped message log (Parquet) in batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_message_log(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or glob) of landed Parquet message files as a stream.

    New files are picked up in arrival order; the checkpoint of the consuming
    query records which files were read, so a restart resumes after them.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str,
                         topics: list[str], starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = False,
                         extra_options: dict | None = None) -> DataFrame:
    """Subscribe to change topics on Kafka (needs the Kafka connector on the
    classpath). Starts from the earliest offset so the snapshot is included;
    gaps left by compaction or retention do not stop the stream unless asked."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: rows with the same topic, partition and offset are
    repeated reads of one message (identical copies), so any one is kept.

    This is a shuffle on the message id, which spreads evenly because only a
    handful of copies share an id. Streams apply it to each micro-batch; see
    :func:`tidemark.streaming.positions.unseen_messages` for copies across them.
    """
    # Copies are rare, so combining them before the shuffle saves nothing;
    # marking the first row of each id after the shuffle costs one sort
    # instead of the two an aggregate over binary payloads needs.
    by_id = Window.partitionBy(*MESSAGE_ID).orderBy(F.col("offset"))
    return (log.withColumn("_later_copy", F.lag(F.lit(True)).over(by_id).isNotNull())
            .where(~F.col("_later_copy")).drop("_later_copy"))


def route_topic(log: DataFrame, topic: str | Column) -> DataFrame:
    """Keep one topic's messages; the name must match exactly."""
    return log.where(F.col("topic") == topic)


def topic_of_table(captured_tables: DataFrame, table_name: str) -> str:
    """The topic a captured table is published on.

    ``captured_tables`` is a small fixed listing (one row per captured table),
    so the single matching row is fetched to the driver.
    """
    rows = (captured_tables.where(F.col("table_name") == table_name)
            .select("topic").limit(2).collect())
    if len(rows) != 1:
        raise LookupError(f"table {table_name!r} is not listed once in captured tables")
    return rows[0]["topic"]
