"""Avro bodies read under a newer schema, against the Apache Avro Java library."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tidemark.functions.avro import AvroDecodeError, AvroSchemaError
from tidemark.functions.resolution import compile_resolved, parse_schema, spark_type
from test_avro import _java_encode


def java_read(spark, writer: str, reader: str, body: bytes):
    """The record as JSON, or None if it does not decode."""
    avro = spark.sparkContext._jvm.org.apache.avro
    parsed = [avro.Schema.Parser().parse(text) for text in (writer, reader)]
    decoder = avro.io.DecoderFactory.get().binaryDecoder(body, None)
    try:
        record = avro.generic.GenericDatumReader(*parsed).read(None, decoder)
        return json.loads(record.toString()) if decoder.isEnd() else None
    except Exception:
        return None


def as_json(value, node):
    """A resolved value as the Java library writes it."""
    if node["type"] == "union":
        return None if value is None else as_json(value, next(b for b in node["branches"] if b["type"] != "null"))
    if node["type"] == "record":
        return {f["name"]: as_json(value[f["name"]], f["type"]) for f in node["fields"]}
    if node["type"] == "array":
        return [as_json(item, node["items"]) for item in value]
    if node["type"] == "map":
        return {key: as_json(item, node["values"]) for key, item in value}
    return value.decode("latin-1") if isinstance(value, bytes) else value


def ours(writer: str, reader: str, body: bytes):
    try:
        return as_json(compile_resolved(writer, reader)(body), parse_schema(reader))
    except (AvroDecodeError, AvroSchemaError):
        return None


def record(*fields) -> str:
    return json.dumps({"type": "record", "name": "Row", "namespace": "made.up", "fields": list(fields)})


ITEM = {"type": "record", "name": "Item", "fields": [{"name": "sku", "type": "string"}, {"name": "n", "type": "int"}]}
NEW_ITEM = {"type": "record", "name": "Item", "fields": [{"name": "gift", "type": "boolean", "default": True},
                                                         {"name": "article", "aliases": ["sku"], "type": "string"}]}
COLOUR = {"type": "enum", "name": "Colour", "symbols": ["RED", "GREEN"]}
NEW_COLOUR = {"type": "enum", "name": "Colour", "symbols": ["GREEN", "OTHER"], "default": "OTHER"}
CASES = [  # fields written, the record as Avro JSON, fields read
    ([{"name": "a", "type": "int"}, {"name": "gone", "type": {"type": "map", "values": ITEM}}, {"name": "b", "type": "float"}],
     {"a": 7, "gone": {"x": {"sku": "s", "n": 1}}, "b": 1.5}, [{"name": "b", "type": "double"}, {"name": "a", "type": "double"}]),
    ([{"name": "items", "type": {"type": "array", "items": ITEM}}, {"name": "last", "type": "Item"}],
     {"items": [{"sku": "é", "n": 1}, {"sku": "", "n": 2}], "last": {"sku": "z", "n": 3}},
     [{"name": "last", "type": NEW_ITEM}, {"name": "items", "type": {"type": "array", "items": "Item"}}]),
    ([{"name": "c", "type": COLOUR}, {"name": "d", "type": "Colour"}], {"c": "RED", "d": "GREEN"}, [{"name": "c", "type": NEW_COLOUR}, {"name": "d", "type": "Colour"}]),
    ([{"name": "u", "type": ["null", "int", "string"]}], {"u": {"int": 5}}, [{"name": "u", "type": ["null", "long"]}]),
    ([{"name": "u", "type": ["null", "int", "string"]}], {"u": {"string": "x"}}, [{"name": "u", "type": ["null", "long"]}]),
    ([{"name": "u", "type": "int"}], {"u": 5}, [{"name": "u", "type": ["null", "long"]}, {"name": "new", "type": ["null", "string"], "default": None},
                                                {"name": "m", "type": {"type": "map", "values": "int"}, "default": {"k": 1}}]),
    ([{"name": "u", "type": ["null", "int"]}], {"u": None}, [{"name": "u", "type": "int"}]),
    ([{"name": "s", "type": "string"}], {"s": "x"}, [{"name": "s", "type": "int"}]),
    ([{"name": "s", "type": "string"}], {"s": "x"}, [{"name": "t", "type": "string"}]),
]


@pytest.mark.parametrize("written,value,read", CASES)
def test_records_read_as_another_schema_equal_the_java_library(spark, written, value, read):
    writer, reader = record(*written), record(*read)
    body = _java_encode(spark, writer, json.dumps(value))
    assert ours(writer, reader, body) == java_read(spark, writer, reader, body)


def test_all_shipments_read_as_the_newest_schema_equal_the_java_library(spark, small_dir):
    def table(name):
        return f"read_parquet('{os.path.join(small_dir, name + '.parquet')}')"

    def plain(schema):  # without logical types, whose values have no common JSON form
        if isinstance(schema, dict):
            return {key: plain(part) for key, part in schema.items() if key != "logicalType"}
        return [plain(part) for part in schema] if isinstance(schema, list) else schema

    listed = duckdb.sql(f"SELECT id, schema FROM {table('shipment_schemas')} WHERE subject LIKE '%-value' ORDER BY version").fetchall()
    schemas = {number: json.dumps(plain(json.loads(text))) for number, text in listed}
    newest, found = schemas[listed[-1][0]], 0
    for (value,) in duckdb.sql(f"SELECT DISTINCT value FROM {table('shipment_frames')} WHERE octet_length(value) > 5").fetchall():
        writer = schemas.get(int.from_bytes(value[1:5], "big"))
        if value[0] == 0 and writer:
            expected = java_read(spark, writer, newest, value[5:])
            assert ours(writer, newest, value[5:]) == expected
            found += expected is not None
    assert found > 100


def test_logical_types_have_spark_types_and_values():
    number = {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}
    schema = record({"name": "n", "type": number}, {"name": "d", "type": {"type": "int", "logicalType": "date"}},
                    {"name": "t", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}]})
    assert spark_type(parse_schema(schema)).simpleString() == "struct<n:decimal(4,2),d:date,t:timestamp>"
    read = compile_resolved(schema, schema)
    assert str(read(b"\x02\xff\x01\x02\x02")["n"]) == "-0.01" and read(b"\x02\xff\x01\x02\x02")["t"] == 1000
    assert read(b"\x04\x7f\xff\x01\x00") == {"n": None, "d": -1, "t": None}  # more digits than declared
