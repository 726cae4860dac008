"""What a capture run records about its own micro-batches. All messages are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tidemark import catalog
from tidemark.functions.envelope import is_json
from tidemark.sources.message_log import MESSAGE_SCHEMA, stream_message_log
from tidemark.streaming.capture import capture_health, start_capture_stream


def test_values_that_are_one_json_text(spark):
    values = {b'{"a": 1}': True, b"5": True, b'["x"]': True, b'{"a": 1': False, b"": False, b"{} {}": False, b"1,2": False,
              b'"\xff"': False, b"nul": False, b"null": True}
    rows = spark.createDataFrame([(bytearray(v),) for v in values], "value binary").select("value", is_json("value").alias("ok"))
    assert {bytes(r.value): r.ok for r in rows.collect()} == values


def test_failed_writes_are_recorded_and_messages_count_once(spark, scratch):
    tables = spark.createDataFrame([("clicks", "t.clicks", "json")], "table_name string, topic string, value_format string")
    failures = [RuntimeError("made-up failure")]

    def sink(batch, batch_id):
        if batch_id == 1 and failures:
            raise failures.pop()

    def run(part, values):
        if values:
            rows = [(None, v and bytearray(v), "t.clicks", 0, offset, dt.datetime(2026, 3, 2), 0) for offset, v in values]
            spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/landing/{part}")
        start_capture_stream(stream_message_log(spark, f"{scratch}/landing/*"), tables, {"clicks": catalog.CLICKS}, dict,
                             f"{scratch}/tables", f"{scratch}/checkpoint", sink_of=lambda name: sink).awaitTermination()
        return [tuple(r) for r in capture_health(spark, f"{scratch}/tables").collect()]

    assert run(0, [(0, b'{"op":"c"}'), (1, b'{"op"'), (2, None), (2, None)]) == [("t.clicks", 3, 1, 1, 1, 0)]
    with pytest.raises(StreamingQueryException):
        run(1, [(2, None), (3, b'{"op":"u"}')])
    assert [tuple(r) for r in capture_health(spark, f"{scratch}/tables").collect()] == [("t.clicks", 3, 1, 1, 1, 1)]
    assert run(2, []) == [("t.clicks", 4, 1, 1, 2, 1)]
