"""Fitting decoded values to a reader schema agrees with reading the same
record as JSON text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.avro import to_json
from tidemark.functions.fitting import can_fit, compile_fitter

READER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("n", T.IntegerType()), T.StructField("w", T.DoubleType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("inner", T.StructType([T.StructField("x", T.LongType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.LongType())),
])

RECORDS = [
    {"id": 1, "name": "a", "n": 3, "w": 1.5, "ok": True, "inner": {"x": 2}, "tags": ["p"], "attrs": {"k": 1}},
    {"id": "1", "name": 12, "n": 2 ** 40, "w": 7, "ok": 1, "inner": 5, "tags": "no", "attrs": []},
    {"name": {"nested": [1, 2.5]}, "extra": 1, "w": -0.0},
    {"id": -(2 ** 63), "name": True, "w": 1e300, "inner": {}},
    {"id": None, "name": None, "inner": None},
    {"name": "ünïcødé   \"quoted\""},
]


def test_fitter_matches_json_reading(spark):
    fit = compile_fitter(READER)
    texts = spark.createDataFrame([(to_json(r),) for r in RECORDS], "t string")
    via_json = [r["v"] for r in texts.select(F.from_json("t", READER).alias("v")).collect()]
    for record, parsed in zip(RECORDS, via_json):
        assert fit(record) == (parsed.asDict(recursive=True) if parsed is not None else None)


def test_unsupported_types_fall_back():
    assert can_fit(READER)
    assert not can_fit(T.StructType([T.StructField("t", T.TimestampType())]))
    assert json.dumps(compile_fitter(T.StringType())(1.0)) == '"1.0"'
