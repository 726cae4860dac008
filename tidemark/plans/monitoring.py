"""Health and volume monitors of a change-capture deployment."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.functions.envelope import millis_to_timestamp
from tidemark.functions.frames import OK, TOMBSTONE
from tidemark.operators import decode, logs, sketches
from tidemark.operators.changelog import avro_envelopes, json_envelopes
from tidemark.operators.discovery import json_fields, schema_document
from tidemark.operators.schemas import compatibility_report
from tidemark.plans.inputs import Inputs, job_folder
from tidemark.sinks.tables import read_table, write_batch
from tidemark.sources.message_log import distinct_messages
from tidemark.sources.registry import bounded_registry


def _all_logs(inputs: Inputs, columns=("key", "value", "topic", "partition", "offset",
                                       "timestamp")) -> DataFrame:
    return logs.union_logs([inputs.change_frames().select(*columns),
                            inputs.impression_events().select(*columns),
                            inputs.click_events().select(*columns)])


def record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro message log with repeated reads removed, written to its own table."""
    deduped = distinct_messages(Inputs(spark, tables_dir).change_frames())
    table = os.path.join(job_folder(spark, "change_frames_dedup"), "change_frames_dedup")
    write_batch(deduped, table, 0)
    return read_table(spark, table).select("topic", "partition", "offset", "key", "value",
                                           "timestamp", "timestampType")


def log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro log compacted by topic and key, deleted keys dropped."""
    return logs.compact(Inputs(spark, tables_dir).change_frames())


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset runs per topic partition across the three logs."""
    return logs.offset_gaps(_all_logs(Inputs(spark, tables_dir), ("topic", "partition", "offset")))


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, offset range, tombstones and share per topic partition."""
    log = _all_logs(Inputs(spark, tables_dir), ("topic", "partition", "offset", "value"))
    # Only whether a value is NULL matters, so payloads are emptied before the shuffle.
    return logs.partition_load(distinct_messages(log.withColumn("value", F.substring("value", 1, 0))))


def hot_keys_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest message keys per topic of the Avro log."""
    return logs.top_keys(distinct_messages(Inputs(spark, tables_dir).change_frames()), 10)


def redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages sent again at a new offset."""
    log = Inputs(spark, tables_dir).change_frames()
    # Payloads are compared by digest, so none is shuffled.
    return logs.redeliveries(distinct_messages(log.withColumns({c: F.sha2(c, 256) for c in ("key", "value")})))


def approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: exact message count and an HLL estimate of distinct keys."""
    log = distinct_messages(_all_logs(Inputs(spark, tables_dir), ("topic", "partition", "offset", "key")))
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                    sketches.approx_distinct("key").alias("approx_keys"))


def _avro_ops(inputs: Inputs) -> DataFrame:
    """Decodable Avro messages: topic, partition, offset, timestamp, op, ts_ms.

    Repeated reads go once payloads have been reduced to these few columns.
    """
    env = avro_envelopes(inputs.change_frames(), inputs.schema_map(), catalog.KEY, dedup=False)
    return distinct_messages(env.where((F.col("status") == OK) & F.col("reason").isNull())
                             .select("topic", "partition", "offset", "timestamp",
                                     F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms")))


def _json_ops(log: DataFrame) -> DataFrame:
    env = json_envelopes(log, catalog.KEY, keep=("topic", "partition", "offset", "timestamp"), dedup=False)
    return distinct_messages(env.select("topic", "partition", "offset", "timestamp",
                                        F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms")))


def change_ops(inputs: Inputs) -> DataFrame:
    """Every decoded or parsed message of the three logs with its op and ts."""
    out = logs.union_logs([_avro_ops(inputs), _json_ops(inputs.impression_events()),
                           _json_ops(inputs.click_events())])
    return out.withColumn("ts", millis_to_timestamp("ts_ms"))


def change_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, UTC hour and op."""
    ops = change_ops(Inputs(spark, tables_dir)).where(F.col("op").isNotNull() & F.col("ts").isNotNull())
    return (ops.groupBy("topic", F.date_trunc("hour", "ts").alias("hour"), "op")
            .agg(F.count(F.lit(1)).alias("messages")))


def capture_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: broker append time minus change time, with exact nearest-rank
    median and 99th percentile.

    The percentiles are found from the distinct lag values and their counts
    (lags are whole milliseconds, so their number is bounded by the range of
    lags, not by the number of messages).
    """
    ops = change_ops(Inputs(spark, tables_dir)).where(F.col("ts").isNotNull())
    lag_ms = F.unix_millis("timestamp") - F.unix_millis("ts")
    # Every statistic comes from one histogram of (topic, lag) counts.
    hist = ops.groupBy("topic", lag_ms.alias("lag_ms")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic").orderBy("lag_ms")
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("topic")))

    def nearest_rank(percent: int) -> Column:
        # the smallest lag with at least percent% of the lags at or below it:
        # cum / total >= percent / 100, in integers to avoid rounding
        reached = F.col("cum") * F.lit(100) >= F.col("total") * F.lit(percent)
        return F.min(F.when(reached, F.col("lag_ms"))) / 1000.0

    return cum.groupBy("topic").agg(
        F.sum("n").alias("messages"), (F.min("lag_ms") / 1000.0).alias("min_lag_s"),
        (F.sum(F.col("lag_ms").cast("double") * F.col("n")) / F.sum("n") / 1000.0).alias("avg_lag_s"),
        nearest_rank(50).alias("p50_lag_s"), nearest_rank(99).alias("p99_lag_s"),
        (F.max("lag_ms") / 1000.0).alias("max_lag_s"))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input and arrival hour: messages, those later than the allowed
    lateness behind the greatest change time already seen, and the worst lag."""
    from tidemark.operators.lateness import LATENESS, lateness_report
    inputs = Inputs(spark, tables_dir)
    parts = []
    for name, log in (("impressions", inputs.impression_events()), ("clicks", inputs.click_events())):
        ops = _json_ops(log).withColumn("ts", millis_to_timestamp("ts_ms")).where(F.col("ts").isNotNull())
        parts.append(ops.select(F.lit(name).alias("input"), "timestamp", "ts",
                                F.lit(int(LATENESS[name].total_seconds() * 1_000_000)).alias("lateness_us")))
    return lateness_report(logs.union_logs(parts))


def freshness(spark: SparkSession, tables_dir: str,
              as_of: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Freshness test per captured table, written to a data-quality table."""
    from tidemark.operators.quality import freshness_check
    inputs = Inputs(spark, tables_dir)
    latest = (change_ops(inputs).where(F.col("ts").isNotNull())
              .groupBy("topic").agg(F.max("ts").alias("latest_ts")))
    result = freshness_check(inputs.captured_tables(), latest, as_of)
    table = os.path.join(job_folder(spark, "freshness"), "freshness")
    write_batch(result, table, 0)
    return read_table(spark, table).select("table_name", "latest_ts", "lag_minutes",
                                           "max_age_minutes", "passed")


def schema_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writer-schema versions used per topic, with first and last broker time."""
    inputs = Inputs(spark, tables_dir)
    log = inputs.change_frames().select("topic", "partition", "offset", "timestamp", "value")
    framed = distinct_messages(decode.with_frame_parts(log).where(F.col("status") == OK)
                               .select("topic", "partition", "offset", "timestamp", "schema_id"))
    usage = framed.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    registry = bounded_registry(inputs.writer_schemas().select(
        F.col("id").alias("r_id"), F.col("subject"), F.col("version")))
    cond = (usage["schema_id"] == registry["r_id"]) & (
        registry["subject"] == F.concat(usage["topic"], F.lit("-value")))
    return (usage.join(registry, cond, "left")
            .select("topic", "schema_id", "subject", "version", "messages", "first_seen", "last_seen"))


def schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each schema version can read data of the previous version."""
    return compatibility_report(Inputs(spark, tables_dir).writer_schemas())


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values per captured column."""
    from tidemark.operators.quality import null_profile
    from tidemark.operators.changelog import avro_change_log
    inputs = Inputs(spark, tables_dir)
    schemas = inputs.schema_map()
    parts = []
    for table, row in (("customers", catalog.CUSTOMERS_TEXT), ("addresses", catalog.ADDRESSES_TEXT)):
        log = avro_change_log(inputs.change_frames(), schemas, inputs.topic(table), row)
        parts.append(null_profile(log.where(F.col("op").isin("c", "r", "u")), table,
                                  [f.name for f in row.fields]))
    return logs.union_logs(parts)


def key_mismatch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages whose key is bad or disagrees with the image id."""
    inputs = Inputs(spark, tables_dir)
    schemas = inputs.schema_map()
    env = avro_envelopes(inputs.change_frames(), schemas, catalog.KEY,
                         keep=("topic", "partition", "offset", "key"))
    good = env.where((F.col("status") == OK) & F.col("reason").isNull())
    image_id = F.when(F.col("env.op") == "d", F.col("env.before.id")).otherwise(F.col("env.after.id"))
    keyed = decode.decode_keys(good.select("topic", "partition", "offset", "key",
                                           image_id.alias("image_id")), schemas, reader=catalog.KEY)
    key_id = F.col("key_json")["id"]
    checked = keyed.select("topic", "partition", "offset", key_id.alias("key_id"), "image_id")
    problem = (F.when(F.col("key_id").isNull(), F.lit("bad_key"))
               .when(~F.col("key_id").eqNullSafe(F.col("image_id")), F.lit("mismatch")))
    return (checked.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("topic", "partition", "offset", "key_id", "image_id", "problem"))


def delete_tombstone_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes without a following tombstone and tombstones without a preceding delete."""
    inputs = Inputs(spark, tables_dir)
    env = avro_envelopes(inputs.change_frames().where(F.col("key").isNotNull()),
                         inputs.schema_map(), catalog.KEY,
                         keep=("topic", "partition", "offset", "key"), dedup=False)
    decodable_delete = ((F.col("status") == OK) & F.col("reason").isNull()
                        & (F.col("env.op") == "d"))
    messages = distinct_messages(env.select(
        "topic", "key", "partition", "offset", (F.col("status") == TOMBSTONE).alias("is_tombstone"),
        F.coalesce(decodable_delete, F.lit(False)).alias("is_delete")))
    return logs.delete_tombstone_pairs(messages)


def sampled_change_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = 20260302) -> DataFrame:
    """A reproducible Bernoulli sample of the customers change log."""
    from tidemark.operators.changelog import avro_change_log
    from tidemark.operators.sampling import bernoulli_sample
    inputs = Inputs(spark, tables_dir)
    # The draw depends on a message's position alone, so only drawn ones are decoded.
    sample = bernoulli_sample(inputs.change_frames(), ["topic", "partition", "offset"], fraction, seed)
    return avro_change_log(sample, inputs.schema_map(), inputs.topic("customers"), catalog.CUSTOMERS_TEXT)


def quarantine_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Avro topic and broker hour: frames, tombstones, decoded frames,
    failures by reason and the failed share -- the alert signal for a
    producer writing frames the registry cannot explain."""
    inputs = Inputs(spark, tables_dir)
    frames = distinct_messages(
        decode.decode_frames(inputs.change_frames(), inputs.schema_map(), keep=("topic", "partition", "offset", "timestamp"))
        .select("topic", "partition", "offset", "timestamp", "status", "reason"))
    failed = F.col("reason").isNotNull()
    counts = [F.count(F.lit(1)).alias("frames"),
              F.count(F.when(F.col("status") == TOMBSTONE, F.lit(1))).alias("tombstones"),
              F.count(F.when((F.col("status") == OK) & ~failed, F.lit(1))).alias("decoded")]
    counts += [F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in decode.FAILURE_REASONS]
    counts.append(F.count(F.when(failed, F.lit(1))).alias("_failed"))
    hourly = frames.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(*counts)
    return (hourly.withColumn("failed_share", F.col("_failed") / F.col("frames")).drop("_failed"))


def json_topic_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types found in the JSON topics. Table ``topic_schemas`` gets a
    schema document of each topic, with which it can be read typed."""
    inputs = Inputs(spark, tables_dir)
    folder = job_folder(spark, "json_topic_schema")
    json_fields(inputs.impression_events().unionByName(inputs.click_events())).write.parquet(f"{folder}/fields")
    fields = spark.read.parquet(f"{folder}/fields")
    topics = [row.topic for row in fields.select("topic").distinct().collect()]
    documents = [(topic, schema_document(fields, topic)) for topic in topics]
    spark.createDataFrame(documents, "topic string, document string").write.parquet(f"{folder}/topic_schemas")
    return fields
