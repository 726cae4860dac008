"""Fields found in JSON topics. Single messages are made up."""

from __future__ import annotations

import datetime as dt
import json

from replay import messages
from tidemark.operators.discovery import fields_of, json_decoder, json_fields, schema_document
from tidemark.plans.monitoring import json_topic_schema
from tidemark.sources.message_log import MESSAGE_SCHEMA
from tidemark.sources.typed_topic import read_typed_topic


def test_types_and_paths_of_one_message():
    found = fields_of('{"a":{"B":1,"b":1.0,"é":[{"c":null},[true,2e3]]},"a.x":"","d":[],"d":{}}'.encode(), json_decoder())
    assert found == {("a", "object"), ("a.B", "integer"), ("a.b", "number"), ("a.é", "array"), ("a.é[]", "object"), ("a.é[].c", "null"),
                     ("a.é[]", "array"), ("a.é[][]", "boolean"), ("a.é[][]", "number"), ("a.x", "string"), ("d", "array"), ("d", "object")}
    for text in (b"", b"{", b'{"a":NaN}', b'{"a":1} x', b'"\xff"', b"5", b"[" * 100_000):
        assert fields_of(text, json_decoder()) == set()
    assert fields_of(b'{"n":' + b"9" * 10_000 + b"}", json_decoder()) == {("n", "integer")}


def test_documents_read_their_topic(spark):
    values = [{"id": 1, "ID": 2, "v": 1, "in": {"t": ["x"]}}, {"id": 3, "v": 2.5, "in": None}, {"id": "4", "v": None, "e": {}, "l": []}, None]
    rows = [(None, v and bytearray(json.dumps(v).encode()), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows * 2, MESSAGE_SCHEMA)
    document = schema_document(json_fields(log), "t")
    read = {r.offset: (r.id, r.v, r["in"] and r["in"].t) for r in read_typed_topic(log, document).collect()}
    assert read == {0: (1, 1.0, ["x"]), 1: (3, 2.5, None), 2: (None, None, None), 3: (None, None, None)}
    assert json_fields(log.limit(0)).count() == 0


def test_topics_against_a_plain_count(spark, log_dir):
    wanted, decoder = {}, json_decoder()
    for log in ("impression_events", "click_events"):
        for m in messages(log_dir, log):
            for path, kind in fields_of(m["value"] or b"", decoder):
                seen = wanted.setdefault((m["topic"], path, kind), [])
                seen.append(m["broker_us"])
    rows = json_topic_schema(spark, log_dir).selectExpr("*", "unix_micros(first_seen) as first", "unix_micros(last_seen) as last").collect()
    assert len(rows) == len(wanted)
    assert {(r.topic, r.path, r.json_type): (r.messages, r.first, r.last) for r in rows} == {
        key: (len(times), min(times), max(times)) for key, times in wanted.items()}
