"""The Avro body reader: golden frames, failures, and agreement with the
Apache Avro Java library that ships with Spark."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tidemark.functions.avro import AvroDecodeError, compile_schema

ENVELOPE_V1 = json.dumps({"type": "record", "name": "Envelope", "fields": [
    {"name": "before", "type": ["null", {"type": "record", "name": "Value", "fields": [
        {"name": "id", "type": "int"}, {"name": "first_name", "type": "string"},
        {"name": "last_name", "type": "string"}, {"name": "email", "type": "string"}]}]},
    {"name": "after", "type": ["null", "Value"]},
    {"name": "op", "type": "string"},
    {"name": "ts_ms", "type": ["null", "long"]}]})


def test_golden_create_and_delete():
    read = compile_schema(ENVELOPE_V1)
    create = read(bytes.fromhex("000000000100020204416c04426f06614062026302f6d18fa59863")[5:])
    assert create == {"before": None, "after": {"id": 1, "first_name": "Al", "last_name": "Bo",
                                                "email": "a@b"}, "op": "c", "ts_ms": 1704067200123}
    delete = read(bytes.fromhex("0000000001020204416c04426f0661406200026402c0f996a59863")[5:])
    assert delete["op"] == "d" and delete["after"] is None
    assert delete["before"]["id"] == 1 and delete["ts_ms"] == 1704067260000


@pytest.mark.parametrize("body", ["02", "", "0202", "000000"])
def test_truncated_or_short_bodies_fail(body):
    with pytest.raises(AvroDecodeError):
        compile_schema(ENVELOPE_V1)(bytes.fromhex(body))


def test_trailing_bytes_fail():
    body = bytes.fromhex("000000000100020204416c04426f06614062026302f6d18fa59863")[5:] + b"\x00"
    with pytest.raises(AvroDecodeError):
        compile_schema(ENVELOPE_V1)(body)


def _java_encode(spark, schema_text: str, avro_json: str) -> bytes:
    """Encode with the Java Avro library from Avro's JSON encoding."""
    jvm = spark.sparkContext._jvm
    avro = jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(schema_text)
    datum = avro.generic.GenericDatumReader(schema).read(
        None, avro.io.DecoderFactory.get().jsonDecoder(schema, avro_json))
    out = jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().binaryEncoder(out, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    encoder.flush()
    return bytes(out.toByteArray())


def test_rich_schema_against_java_encoder(spark):
    schema = json.dumps({"type": "record", "name": "R", "namespace": "t", "fields": [
        {"name": "flag", "type": "boolean"},
        {"name": "n", "type": "int"},
        {"name": "big", "type": "long"},
        {"name": "f", "type": "float"},
        {"name": "d", "type": "double"},
        {"name": "color", "type": {"type": "enum", "name": "Color", "symbols": ["RED", "GREEN"]}},
        {"name": "tags", "type": {"type": "array", "items": "string"}},
        {"name": "attrs", "type": {"type": "map", "values": "long"}},
        {"name": "inner", "type": {"type": "record", "name": "Inner", "fields": [
            {"name": "x", "type": ["null", "double"]}]}},
        {"name": "again", "type": "t.Inner"},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "raw", "type": "bytes"},
    ]})
    avro_json = json.dumps({
        "flag": True, "n": -7, "big": -(2 ** 62), "f": 1.5, "d": 0.1,
        "color": "GREEN", "tags": ["a", "ü", ""], "attrs": {"k": 3},
        "inner": {"x": {"double": 2.25}}, "again": {"x": None}, "day": 19723,
        "raw": "\u0001ÿ"})
    body = _java_encode(spark, schema, avro_json)
    value = compile_schema(schema)(body)
    assert value == {"flag": True, "n": -7, "big": -(2 ** 62), "f": 1.5, "d": 0.1, "color": "GREEN",
                     "tags": ["a", "ü", ""], "attrs": {"k": 3}, "inner": {"x": 2.25},
                     "again": {"x": None}, "day": "2024-01-01", "raw": "Af8="}


def test_negative_block_counts():
    # Array of two longs written as one block with a negative count and byte size.
    schema = json.dumps({"type": "array", "items": "long"})
    body = bytes([0x03, 0x04, 0x02, 0x04, 0x00])  # count -2, size 2, items 1 and 2, end
    assert compile_schema(schema)(body) == [1, 2]


def test_log_frames_agree_with_java_reader(spark, small_dir):
    """Every well-framed message of the test log decodes to the same record
    as the Java library's reader, and fails exactly when it fails."""
    jvm = spark.sparkContext._jvm
    avro = jvm.org.apache.avro
    con = duckdb.connect()
    schemas = dict(con.execute(
        f"SELECT id, min(schema) FROM read_parquet('{os.path.join(small_dir, 'writer_schemas.parquet')}') GROUP BY id"
    ).fetchall())
    frames = con.execute(
        f"SELECT value FROM read_parquet('{os.path.join(small_dir, 'change_frames.parquet')}') "
        "WHERE value IS NOT NULL AND octet_length(value) > 5").fetchall()
    checked = 0
    for (value,) in frames:
        if value[0] != 0:
            continue
        sid = int.from_bytes(value[1:5], "big")
        if sid not in schemas:
            continue
        body = value[5:]
        java_schema = avro.Schema.Parser().parse(schemas[sid])
        try:
            decoder = avro.io.DecoderFactory.get().binaryDecoder(body, None)
            record = avro.generic.GenericDatumReader(java_schema).read(None, decoder)
            java_ok = decoder.isEnd()
            java_value = json.loads(record.toString()) if java_ok else None
        except Exception:
            java_ok, java_value = False, None
        try:
            ours = compile_schema(schemas[sid])(body)
        except AvroDecodeError:
            ours = None
        assert (ours is not None) == java_ok
        if java_ok:
            assert ours == java_value
            checked += 1
    assert checked > 100


def test_faulty_values_stay_in_their_frame():
    # Made-up bodies: a date past year 9999, and an array that claims 2^40 nulls.
    def number(n):
        n, out = n << 1, bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))

    assert compile_schema('{"type":"int","logicalType":"date"}')(number(2**30)) == 2**30
    with pytest.raises(AvroDecodeError):
        compile_schema('{"type":"array","items":"null"}')(number(2**40) + b"\0")


def test_nested_record_may_lose_a_field():
    from tidemark.operators.schemas import compare_versions
    inner = '{"type":"record","name":"Inner","fields":[%s]}'
    outer = '{"type":"record","name":"Outer","fields":[{"name":"x","type":%s}]}'
    a, b = '{"name":"a","type":"int"}', '{"name":"b","type":"int"}'
    both, one = outer % (inner % f"{a},{b}"), outer % (inner % a)
    assert compare_versions(both, one)[0] and not compare_versions(one, both)[0]
