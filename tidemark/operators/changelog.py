"""Change logs: one row per change message, ``op``, the row image, ``ts``.

The same functions serve batch and streaming inputs; the topic and the reader
row schema are arguments, so no table needs code of its own.

By default a delete keeps the captured convention: its row columns are NULL
(it has no after image) and a tombstone gives one all-NULL row. With
``keyed_deletes`` a delete carries its before image, and ``drop_tombstones``
removes tombstones -- the form that state rebuilding needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (change_row_columns, envelope_schema, millis_to_timestamp,
                                         parse_envelope, parsed_once, with_json_record)
from tidemark.functions.fitting import can_fit
from tidemark.functions.frames import OK, TOMBSTONE
from tidemark.operators.decode import decode_frames
from tidemark.sources.message_log import distinct_messages, route_topic

POSITION = ("topic", "partition", "offset", "timestamp")


def avro_envelopes(log: DataFrame, schemas: Mapping[int, str], row_schema: T.StructType,
                   topic: str | None = None, keep: tuple[str, ...] = POSITION,
                   dedup: bool = True, reader_schema: str | None = None) -> DataFrame:
    """Decode a log's Avro frames and parse them with the reader envelope, or by
    Avro's schema resolution where the envelope's ``reader_schema`` is given.

    Output: ``keep`` columns, ``status``, ``schema_id``, ``reason`` (why a
    frame failed, else NULL) and ``env`` (the parsed envelope; NULL for
    tombstones and failures).
    """
    if topic is not None:
        log = route_topic(log, topic)
    if dedup:
        log = distinct_messages(log)
    envelope = envelope_schema(row_schema)
    if reader_schema is not None or can_fit(envelope):
        decoded = decode_frames(log, schemas, keep=keep, reader=envelope, reader_schema=reader_schema)
        return decoded.select(*keep, "status", "schema_id", "reason", F.col("record_json").alias("env"))
    decoded = decode_frames(log, schemas, keep=keep)
    return decoded.select(*keep, "status", "schema_id", "reason",
                          parsed_once(parse_envelope("record_json", row_schema)).alias("env"))


def avro_changes(log: DataFrame, schemas: Mapping[int, str], row_schema: T.StructType,
                 topic: str | None = None, keep: tuple[str, ...] = POSITION,
                 dedup: bool = True, reader_schema: str | None = None) -> DataFrame:
    """Decodable, non-tombstone messages as flat change records:
    ``keep`` columns, ``schema_id, op, ts_ms, ts, before, after``."""
    env = avro_envelopes(log, schemas, row_schema, topic, keep, dedup, reader_schema)
    return (env.where((F.col("status") == OK) & F.col("reason").isNull())
            .select(*keep, "schema_id", F.col("env.op").alias("op"),
                    F.col("env.ts_ms").alias("ts_ms"),
                    millis_to_timestamp("env.ts_ms").alias("ts"),
                    F.col("env.before").alias("before"), F.col("env.after").alias("after")))


def avro_change_log(log: DataFrame, schemas: Mapping[int, str], topic: str,
                    row_schema: T.StructType, keyed_deletes: bool = False,
                    drop_tombstones: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The append-only change log of one Avro topic.

    Bad frames give no row (see :func:`tidemark.operators.decode.quarantine`
    for where they go); a message redelivered at another offset gives another
    row.
    """
    env = avro_envelopes(log, schemas, row_schema, topic,
                         keep=tuple(dict.fromkeys(("topic", "partition", "offset") + keep)))
    good = F.col("reason").isNull()
    if drop_tombstones:
        good = good & (F.col("status") != TOMBSTONE)
    return env.where(good).select(*keep, *change_row_columns("env", row_schema, keyed_deletes))


def json_envelopes(log: DataFrame, row_schema: T.StructType,
                   keep: tuple[str, ...] = POSITION, dedup: bool = True,
                   exact_types: bool = True) -> DataFrame:
    """Parse UTF-8 JSON change envelopes; ``env`` is NULL for invalid JSON."""
    if dedup:
        log = distinct_messages(log)
    text = F.col("value").cast("string")
    return with_json_record(log, text, envelope_schema(row_schema), "env", exact_types).select(*keep, "env")


def json_change_log(log: DataFrame, row_schema: T.StructType, keyed_deletes: bool = False,
                    drop_tombstones: bool = False, keep: tuple[str, ...] = (),
                    exact_types: bool = False) -> DataFrame:
    """The append-only change log of a JSON topic, one row per message. Numbers
    read into text columns keep their digits unless ``exact_types``."""
    if drop_tombstones:
        log = log.where(F.col("value").isNotNull())
    env = json_envelopes(log, row_schema, keep=keep, exact_types=exact_types)
    return env.select(*keep, *change_row_columns("env", row_schema, keyed_deletes))


def json_changes(log: DataFrame, row_schema: T.StructType,
                 keep: tuple[str, ...] = POSITION, dedup: bool = True) -> DataFrame:
    """JSON messages as flat change records, every message kept:
    ``keep`` columns, ``op, ts_ms, ts, before, after``."""
    env = json_envelopes(log, row_schema, keep=keep, dedup=dedup)
    return env.select(*keep, F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
                      millis_to_timestamp("env.ts_ms").alias("ts"),
                      F.col("env.before").alias("before"), F.col("env.after").alias("after"))
