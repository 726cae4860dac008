"""Frame-level and decoding jobs over the Avro message log.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.functions.frames import OK
from tidemark.operators import decode
from tidemark.operators.changelog import avro_changes, json_envelopes
from tidemark.plans.inputs import Inputs, job_folder
from tidemark.sinks.tables import fan_out, read_table, write_batch
from tidemark.sources.message_log import distinct_messages, route_topic
from tidemark.sources.typed_topic import read_typed_topic


def frame_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every message frame: tombstone, too_short, bad_magic or ok."""
    return distinct_messages(decode.validate_frames(Inputs(spark, tables_dir).change_frames()))


def frame_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writer-schema id and body of every well-framed message."""
    log = distinct_messages(Inputs(spark, tables_dir).change_frames())
    return decode.split_frames(log)


def schema_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-framed message with its registered writer schema, or found=false."""
    inputs = Inputs(spark, tables_dir)
    split = decode.split_frames(distinct_messages(inputs.change_frames()))
    return decode.resolve_schemas(split, inputs.writer_schemas()).select(
        "topic", "partition", "offset", "schema_id", "schema", "found")


def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message as JSON text of its record, in writer field order."""
    inputs = Inputs(spark, tables_dir)
    log = distinct_messages(inputs.change_frames())
    decoded = decode.decode_frames(log, inputs.schema_map(), keep=("topic", "partition", "offset"))
    return (decoded.where((F.col("status") == OK) & F.col("reason").isNull())
            .select("topic", "partition", "offset", "schema_id", "record_json"))


def avro_mixed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers messages of both schema versions read with one reader schema
    that includes the optional phone field (NULL where the writer lacked it)."""
    inputs = Inputs(spark, tables_dir)
    changes = avro_changes(inputs.change_frames(), inputs.schema_map(), catalog.CUSTOMERS,
                           topic=inputs.topic("customers"), keep=("partition", "offset"))
    return changes.select("partition", "offset", "schema_id", "op",
                          *[F.col("after")[f.name].alias(f.name) for f in catalog.CUSTOMERS.fields],
                          "ts")


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the whole Avro log once: decodable records flow on to their own
    table and every non-NULL message that cannot be decoded goes, with the
    first failing reason, to the quarantine table, which is returned."""
    inputs = Inputs(spark, tables_dir)
    log = distinct_messages(inputs.change_frames())
    decoded = decode.decode_frames(log, inputs.schema_map(),
                                   keep=("topic", "partition", "offset", "value"))
    folder = job_folder(spark, "frames_quarantine")
    records_path = os.path.join(folder, "decoded_frames")
    quarantine_path = os.path.join(folder, "frames_quarantine")
    fan_out(decoded, [
        lambda b: write_batch(b.where((F.col("status") == OK) & F.col("reason").isNull())
                              .select("topic", "partition", "offset", "schema_id", "record_json"),
                              records_path, 0),
        lambda b: write_batch(b.where(F.col("reason").isNotNull())
                              .select("topic", "partition", "offset", "reason", "value"),
                              quarantine_path, 0),
    ])
    return read_table(spark, quarantine_path).select("topic", "partition", "offset", "reason", "value")


def topic_routing(spark: SparkSession, tables_dir: str, table_name: str = "addresses") -> DataFrame:
    """One captured table's raw messages, picked out of the mixed log by topic."""
    inputs = Inputs(spark, tables_dir)
    log = route_topic(inputs.change_frames(), inputs.topic(table_name))
    return distinct_messages(log).select("partition", "offset", "key", "value", "timestamp")


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions JSON envelopes parsed with before and after images."""
    env = json_envelopes(Inputs(spark, tables_dir).impression_events(), catalog.IMPRESSIONS,
                         keep=("partition", "offset"))
    return env.select("partition", "offset", F.col("env.op").alias("op"),
                      F.col("env.ts_ms").alias("ts_ms"), F.col("env.before").alias("before"),
                      F.col("env.after").alias("after"))


# Schema document a caller passes for the clicks topic, in Spark's JSON form.
CLICKS_SCHEMA_DOCUMENT = {
    "type": "struct",
    "fields": [
        {"name": "op", "type": "string", "nullable": True, "metadata": {}},
        {"name": "ts_ms", "type": "long", "nullable": True, "metadata": {}},
        {"name": "after", "type": {"type": "struct", "fields": [
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "ads_id", "type": "string", "nullable": True, "metadata": {}},
        ]}, "nullable": True, "metadata": {}},
    ],
}


def typed_topic_source(spark: SparkSession, tables_dir: str,
                       schema_document: dict | None = None) -> DataFrame:
    """Clicks messages read with a caller-supplied JSON schema document."""
    typed = read_typed_topic(distinct_messages(Inputs(spark, tables_dir).click_events()),
                             schema_document or CLICKS_SCHEMA_DOCUMENT)
    return typed.select("partition", "offset", "key_text", "op", "ts_ms",
                        F.col("after.id").alias("id"), F.col("after.ads_id").alias("ads_id"))
