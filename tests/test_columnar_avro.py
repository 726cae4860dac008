"""Reading Avro bodies by column gives what reading them one by one gives."""

from __future__ import annotations

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tests.replay import registry
from tidemark.functions.avro import AvroDecodeError, compile_schema, to_json
from tidemark.functions.columnar import NotColumnar, compile_columns
from tidemark.functions.fitting import compile_fitter

RICH = """{"type": "record", "name": "a.Row", "fields": [
  {"name": "id", "type": "long"}, {"name": "small", "type": ["null", "int"]}, {"name": "on", "type": "boolean"},
  {"name": "weight", "type": ["double", "null", "string"]}, {"name": "half", "type": "float"},
  {"name": "inner", "type": ["null", {"type": "record", "name": "Inner", "fields": [
    {"name": "name", "type": "string"}, {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["x", "y\\u00e9"]}}]}]},
  {"name": "again", "type": ["null", "Inner"]}]}"""
INNER = "struct<kind:string,name:string,absent:int>"
WANTED = [None, f"id int, small string, on boolean, weight double, half float, inner {INNER}, again string",
          "id string, on string, small double, weight string, inner bigint, missing struct<a:int>", "again struct<name:boolean>"]


def number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    n &= 2**64 - 1
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


def text(value: str) -> bytes:
    return number(len(value.encode())) + value.encode()


def rich_body(rng: random.Random) -> bytes:
    words = ["", "plain", 'quo"te\\', "\n\x01", "é漢😀", "x" * 300]
    inner = lambda: b"\0" if rng.random() < 0.3 else number(1) + text(rng.choice(words)) + number(rng.randrange(2))
    weight = rng.choice([number(0) + struct.pack("<d", rng.choice([1.5, -0.0, 1e300])), number(1), number(2) + text(rng.choice(words))])
    return (number(rng.choice([0, -1, 2**31, 2**63 - 1, -2**63, rng.getrandbits(40)])) + rng.choice([b"\0", number(1) + number(-2**31)])
            + bytes([rng.randrange(2)]) + weight + struct.pack("<f", 0.1) + inner() + inner())


def check(schema: str, wanted: str | None, bodies: list[bytes]) -> int:
    """Compare both readers; returns how many bodies decode."""
    reader = None if wanted is None else T.StructType.fromDDL(wanted)
    read, render = compile_schema(schema), to_json if reader is None else compile_fitter(reader)
    expected = []
    for body in bodies:
        try:
            expected.append((render(read(body)),))
        except AvroDecodeError:
            expected.append(None)
    ends = np.cumsum([0, *map(len, bodies)])
    values, bad = compile_columns(schema, reader)(np.frombuffer(b"".join(bodies), np.uint8), ends[:-1], ends[1:])
    assert bad.tolist() == [e is None for e in expected]
    good = pa.array([e[0] for e in expected if e], pa.string() if reader is None else to_arrow_type(reader))
    assert repr(values.filter(pa.array(~bad)).to_pylist()) == repr(good.to_pylist())  # NaN is unequal to itself
    return len(good)


@pytest.mark.parametrize("wanted", WANTED)
def test_rich_rows_whole_and_damaged(spark, wanted):
    rng = random.Random(5)
    bodies = [rich_body(rng) for _ in range(400)]
    assert check(RICH, wanted, bodies) == 400
    damaged = []
    for body in bodies:
        body = bytearray(body)
        for _ in range(rng.randint(0, 2)):
            body[rng.randrange(len(body))] = rng.choice([0, 1, 2, 0x7F, 0x80, 0xFF, rng.randrange(256)])
        damaged.append(bytes(body[: rng.choice([None, None, rng.randrange(len(body))])]) + rng.choice([b"", b"", b"\0"]))
    assert 20 < check(RICH, wanted, damaged + [b"", b"\x80" * 12, b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x02"]) < 390


def test_frames_of_the_log(spark, log_dir):
    """Every frame of the message log, as JSON text and fitted to a part of the envelope."""
    schemas = registry(log_dir)
    frames = [bytes(r[0]) for r in spark.read.parquet(f"{log_dir}/change_frames.parquet").select("value").collect() if r[0]]
    seen = 0
    for schema_id, schema in schemas.items():
        bodies = [f[5:] for f in frames if len(f) > 5 and f[0] == 0 and int.from_bytes(f[1:5], "big") == schema_id]
        for wanted in (None, "op string, ts_ms long, after struct<id:string,email:string,weight:double>"):
            seen += check(schema, wanted, bodies)
    assert seen > 1.9 * len([f for f in frames if len(f) > 5]) * 0.99


@pytest.mark.parametrize("schema", ['{"type":"array","items":"int"}', '{"type":"int","logicalType":"date"}', "[", '"odd"', '{"type":"map"}'])
def test_other_schemas_are_left_to_the_reader_of_single_bodies(schema):
    with pytest.raises(NotColumnar):
        compile_columns(schema, None)
