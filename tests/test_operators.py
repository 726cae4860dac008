"""Smaller operators: neighbours in key order, sampling, schema evolution,
frames, and the JDBC sink."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from pyspark.sql import functions as F

from tidemark.functions.frames import frame_body, frame_schema_id, frame_status
from tidemark.operators.sampling import bernoulli_sample
from tidemark.operators.schemas import compare_versions
from tidemark.operators.sessions import with_session_start


def test_sessions_broadcast_nothing(spark, capsys):
    # Users have about as many busy hours as events: no table of them may go through the Spark driver.
    events = spark.range(2_000).select((F.col("id") % 300).alias("user"), F.timestamp_seconds(F.col("id") * 700).alias("ts"))
    found = with_session_start(events, "user", dt.timedelta(minutes=30))
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.where("session_start = ts").count() == found.count() == 2_000


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(200_000).withColumnRenamed("id", "x")
    a = bernoulli_sample(df, ["x"], 0.01, 42)
    b = bernoulli_sample(df.repartition(13), ["x"], 0.01, 42)
    assert sorted(r.x for r in a.collect()) == sorted(r.x for r in b.collect())
    n = a.count()
    assert abs(n - 2000) <= 4 * (2000 * 0.99) ** 0.5 + 1


def test_schema_evolution():
    v1 = json.dumps({"type": "record", "name": "V", "fields": [{"name": "id", "type": "long"}]})
    v2 = json.dumps({"type": "record", "name": "V", "fields": [
        {"name": "id", "type": "long"}, {"name": "phone", "type": ["null", "string"], "default": None}]})
    v3 = json.dumps({"type": "record", "name": "V", "fields": [
        {"name": "id", "type": "string"}, {"name": "email", "type": "string"}]})
    assert compare_versions(v1, v2) == (True, ["phone"], [])
    assert compare_versions(v2, v3) == (False, ["email"], ["phone"])


def test_frame_checks(spark):
    values = [None, b"", b"\x00\x00\x00\x00\x01", b"\x01\x00\x00\x00\x01\x00",
              b"\x00\xff\xff\xff\xff\x00", b"\x00\x00\x00\x00\x07\x02\x04"]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = df.select(frame_status("value").alias("s"),
                     F.when(frame_status("value") == "ok", frame_schema_id("value")).alias("id"),
                     F.when(frame_status("value") == "ok", frame_body("value")).alias("b")).collect()
    assert [r.s for r in rows] == ["tombstone", "too_short", "too_short", "bad_magic", "ok", "ok"]
    assert rows[4].id == 4294967295 and bytes(rows[4].b) == b"\x00"
    assert rows[5].id == 7 and bytes(rows[5].b) == b"\x02\x04"


def test_kafka_source_needs_the_connector(spark):
    import pytest

    from tidemark.sources.message_log import kafka_message_stream
    # Without the Kafka connector on the classpath the source cannot be found;
    # with it, the same call subscribes from the earliest offset.
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_message_stream(spark, "localhost:9", ["t"])
