"""JSON envelopes are fitted to the reader schema field by field."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tidemark.functions.envelope import string_row_schema
from tidemark.operators.changelog import json_change_log
from tidemark.sources.message_log import MESSAGE_SCHEMA

CASES = [
    ('{"op":"c","ts_ms":1000,"after":{"id":1001,"extra":1}}', ("c", "1001", dt.datetime(1970, 1, 1, 0, 0, 1))),
    ('{"op":"u","ts_ms":2000,"before":{"id":1},"after":{"id":2}}', ("u", "2", dt.datetime(1970, 1, 1, 0, 0, 2))),
    ('{"op":"d","ts_ms":3000,"before":{"id":2},"after":null}', ("d", None, dt.datetime(1970, 1, 1, 0, 0, 3))),
    ('{"op":"c","ts_ms":"x","after":{"ID":1}}', ("c", None, None)),
    ('{oops', (None, None, None)),
    (None, (None, None, None)),
]


def _log(spark, values):
    rows = [(None, v.encode() if v is not None else None, "t", 0, i, dt.datetime(2024, 1, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_envelope_cases(spark):
    log = _log(spark, [c[0] for c in CASES])
    out = json_change_log(log, string_row_schema("id"), keep=("offset",)).orderBy("offset").collect()
    assert [(r["op"], r["id"], r["ts"]) for r in out] == [c[1] for c in CASES]


def test_keyed_deletes_and_tombstones(spark):
    log = _log(spark, [c[0] for c in CASES])
    out = json_change_log(log, string_row_schema("id"), keyed_deletes=True, drop_tombstones=True,
                          keep=("offset",)).orderBy("offset").collect()
    assert len(out) == len(CASES) - 1
    assert (out[2]["op"], out[2]["id"]) == ("d", "2")


def test_typed_reader_wrong_type_is_null(spark):
    row = T.StructType([T.StructField("id", T.LongType()), T.StructField("ads_id", T.StringType())])
    log = _log(spark, ['{"op":"c","ts_ms":5,"after":{"id":"7","ads_id":" Ad-1"}}'])
    out = json_change_log(log, row).collect()[0]
    assert out["id"] is None and out["ads_id"] == " Ad-1" and out["op"] == "c"


def test_json_is_read_strictly(spark):
    # Made-up faulty messages.
    row = T.StructType([T.StructField("id", T.LongType()), T.StructField("ads_id", T.StringType())])
    good = '{"op":"c","ts_ms":5,"after":{"id":7,"ads_id":%s}}'
    cases = [(good % '"x"', ("c", 7, "x")), (good % "42", ("c", 7, None)), (good % '{"a":1}', ("c", 7, None)),
             (good % '"x"' + " tail", (None,) * 3), (good % '"x"' + "]", (None,) * 3), ("{'op':'c'}", (None,) * 3),
             (good % '"x"' + "," + good % '"y"', (None,) * 3), ("", (None,) * 3), ("[1]", (None,) * 3)]
    out = json_change_log(_log(spark, [c[0] for c in cases]), row, keep=("offset",), exact_types=True)
    assert [(r["op"], r["id"], r["ads_id"]) for r in out.orderBy("offset").collect()] == [c[1] for c in cases]
