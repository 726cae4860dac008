"""Frame validation, header split, writer-schema resolution and Avro decoding.

Validation and the header split are built-in expressions. Decoding a body is
the only step Spark cannot express natively; it runs as one ``mapInArrow``
stage that receives Arrow batches of ``schema_id, body`` plus whatever columns
the caller kept, compiles each writer schema once per task, reads all bodies of
a schema field by field, and appends
``record_json`` and ``decode_error``. Passed-through columns are handed back
as the same Arrow arrays, so only the body is touched in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.pandas.types import to_arrow_type

from tidemark.functions import avro
from tidemark.functions.columnar import NotColumnar, compile_columns
from tidemark.functions.fitting import compile_fitter
from tidemark.functions.resolution import compile_resolved
from tidemark.session import ship_package
from tidemark.functions.frames import (BAD_MAGIC, HEADER_BYTES, OK, TOO_SHORT, frame_body,
                                       frame_schema_id, frame_status)
from tidemark.sources.registry import bounded_registry, schemas_by_id

UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

# Reasons a non-NULL frame cannot be decoded, in the order they are checked.
FAILURE_REASONS = (TOO_SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)
ERRORS = [None, UNKNOWN_SCHEMA, BAD_BODY]

BodyReader = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[pa.Array, np.ndarray]]


def with_frame_parts(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status``, and for well-framed values ``schema_id`` and ``body``."""
    status = frame_status(value)
    ok = status == F.lit(OK)
    return (log.withColumn("status", status)
            .withColumn("schema_id", F.when(ok, frame_schema_id(value)))
            .withColumn("body", F.when(ok, frame_body(value))))


def validate_frames(log: DataFrame) -> DataFrame:
    """Per message: tombstone, too_short, bad_magic or ok."""
    return log.select("topic", "partition", "offset", frame_status("value").alias("status"))


def split_frames(log: DataFrame) -> DataFrame:
    """Well-framed messages with their writer-schema id and body bytes."""
    ok = frame_status("value") == F.lit(OK)
    return log.where(ok).select("topic", "partition", "offset",
                                frame_schema_id("value").alias("schema_id"),
                                frame_body("value").alias("body"))


def resolve_schemas(split: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Attach each frame's writer schema text by id; ``found`` flags misses.

    The registry is deduplicated by id, so every frame keeps exactly one row,
    and broadcast after its size is checked (it grows with schema versions,
    not with the log), so the log itself is never shuffled.
    """
    registry = bounded_registry(schemas_by_id(writer_schemas).withColumnRenamed("id", "schema_id"))
    return (split.join(registry, "schema_id", "left")
            .withColumn("found", F.col("schema").isNotNull()))


def _string_type_like(arrow_type: pa.DataType) -> pa.DataType:
    large = pa.types.is_large_binary(arrow_type) or pa.types.is_large_string(arrow_type)
    return pa.large_string() if large else pa.string()


def _body_slices(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buffer that holds all bodies, and where each begins and ends in it."""
    _, offsets, data = bodies.buffers()
    wide = pa.types.is_large_binary(bodies.type)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[bodies.offset: bodies.offset + len(bodies) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), ends[:-1], ends[1:]


def _reader_of(schema_text: str, reader: T.StructType | None, value_type: pa.DataType, reader_schema: str | None) -> BodyReader:
    """The reader of a registered schema: by column, or body by body where that
    does not apply. With an invalid schema, no body decodes."""
    if reader_schema is None:
        try:
            return compile_columns(schema_text, reader)
        except NotColumnar:
            pass
    try:
        if reader_schema is not None:
            read, render = compile_resolved(schema_text, reader_schema), lambda record: record
        else:
            read, render = avro.compile_schema(schema_text), avro.to_json if reader is None else compile_fitter(reader)
    except avro.AvroSchemaError:
        return lambda data, starts, ends: (pa.nulls(len(starts), value_type), np.ones(len(starts), bool))

    def read_bodies(data, starts, ends):
        values, bad = [None] * len(starts), np.zeros(len(starts), bool)
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            try:
                values[i] = render(read(data[start:end].tobytes()))
            except avro.AvroDecodeError:
                bad[i] = True
        return pa.array(values, value_type), bad

    return read_bodies


def decode_avro(df: DataFrame, schemas: Mapping[int, str], id_col: str = "schema_id",
                body_col: str = "body", json_col: str = "record_json",
                error_col: str = "decode_error", body_offset: int = 0,
                reader: T.StructType | None = None, reader_schema: str | None = None) -> DataFrame:
    """Decode ``body_col`` (from byte ``body_offset`` on) with the writer schema
    named by ``id_col``.

    Appends ``json_col`` (the record as JSON text) and ``error_col``
    ('unknown_schema' or 'bad_body'); both are NULL where the body or the id
    is NULL. ``schemas`` is the size-checked registry map from
    :func:`tidemark.sources.registry.schema_map`. Keep only the columns needed
    downstream before calling: every kept column crosses into Python. Passing
    a whole frame with ``body_offset`` avoids sending its body twice.

    With a ``reader`` struct type the record is fitted to it directly (see
    :mod:`tidemark.functions.fitting`) and ``json_col`` holds that struct
    instead of JSON text. With a ``reader_schema`` (Avro schema text) records are
    read as that schema instead, by Avro's schema resolution, and ``reader`` is its
    Spark type (see :mod:`tidemark.functions.resolution`).
    """
    ship_package()
    # Shipped once per executor, not with every task.
    shared = df.sparkSession.sparkContext.broadcast({int(k): v for k, v in schemas.items()})
    names = df.columns
    id_index, body_index = names.index(id_col), names.index(body_col)
    out_type = reader if reader is not None else T.StringType()
    out_schema = T.StructType(df.schema.fields + [
        T.StructField(json_col, out_type), T.StructField(error_col, T.StringType())])
    arrow_type = to_arrow_type(reader) if reader is not None else None

    value_type = arrow_type if arrow_type is not None else pa.string()

    def run(batches):
        registry = shared.value
        readers: dict[int, BodyReader] = {}
        for batch in batches:
            ids, bodies = batch.column(id_index), batch.column(body_index)
            known = pc.and_(ids.is_valid(), bodies.is_valid()).to_numpy(zero_copy_only=False)
            numbers = ids.fill_null(-1).to_numpy(zero_copy_only=False)
            data, starts, ends = _body_slices(bodies)
            order, found = [], []
            errors = np.zeros(len(ids), np.int64)  # places in ERRORS
            for schema_id in np.unique(numbers[known]).tolist():
                rows = np.flatnonzero(known & (numbers == schema_id))
                if schema_id not in registry:
                    errors[rows] = ERRORS.index(UNKNOWN_SCHEMA)
                    continue
                if schema_id not in readers:
                    readers[schema_id] = _reader_of(registry[schema_id], reader, value_type, reader_schema)
                values, bad = readers[schema_id](data, starts[rows] + body_offset, ends[rows])
                errors[rows[bad]] = ERRORS.index(BAD_BODY)
                order.append(rows)
                found.append(values)
            place = np.full(len(ids), -1)
            if order:
                place[np.concatenate(order)] = np.arange(sum(map(len, order)))
            missing = (place < 0) | (errors > 0)
            records = pa.concat_arrays([*found, pa.nulls(1, value_type)]).take(pa.array(np.maximum(place, 0), mask=missing))
            string_type = _string_type_like(bodies.type)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, records if reader is not None else records.cast(string_type),
                 pa.array(ERRORS, string_type).take(pa.array(errors))],
                names=[*batch.schema.names, json_col, error_col])

    return df.mapInArrow(run, out_schema)


def decode_frames(log: DataFrame, schemas: Mapping[int, str],
                  keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
                  reader: T.StructType | None = None, reader_schema: str | None = None) -> DataFrame:
    """Validate, split and decode every message of a log in one pass.

    Output: ``keep`` columns, ``status``, ``schema_id``, ``record_json`` (JSON
    text, or the record fitted to ``reader``) and ``reason`` -- NULL for
    tombstones and decoded frames, otherwise the first failing check of
    :data:`FAILURE_REASONS`.
    """
    status = frame_status("value")
    parts = log.select(*keep, *([] if "value" in keep else ["value"]), status.alias("status"),
                       F.when(status == F.lit(OK), frame_schema_id("value")).alias("schema_id"))
    decoded = decode_avro(parts, schemas, body_col="value", body_offset=HEADER_BYTES, reader=reader,
                          reader_schema=reader_schema)
    reason = (F.when(F.col("status").isin(TOO_SHORT, BAD_MAGIC), F.col("status"))
              .otherwise(F.col("decode_error")))
    return decoded.select(*keep, "status", "schema_id", "record_json", reason.alias("reason"))


def quarantine(log: DataFrame, schemas: Mapping[int, str]) -> DataFrame:
    """Every non-NULL message that fails to decode, with its reason and raw value."""
    decoded = decode_frames(log, schemas, keep=("topic", "partition", "offset", "value"))
    return (decoded.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


def decode_keys(df: DataFrame, schemas: Mapping[int, str], key: str = "key",
                json_col: str = "key_json", error_col: str = "key_error",
                reader: T.StructType | None = None) -> DataFrame:
    """Decode framed Avro keys like values; ``key_json`` (JSON text, or the key
    fitted to ``reader``) is NULL when the key is NULL, badly framed or does
    not decode."""
    status = frame_status(key)
    ok = status == F.lit(OK)
    parts = df.withColumn("_key_id", F.when(ok, frame_schema_id(key)))
    decoded = decode_avro(parts, schemas, id_col="_key_id", body_col=key,
                          json_col=json_col, error_col=error_col, body_offset=HEADER_BYTES,
                          reader=reader)
    return (decoded.withColumn(error_col, F.when(ok, F.col(error_col)).otherwise(status))
            .drop("_key_id"))
