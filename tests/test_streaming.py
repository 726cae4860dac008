"""Streaming jobs: late data under watermarks, and stream-equals-batch with a
restart, on small logs the tests land themselves."""

from __future__ import annotations

import datetime as dt
import json
import os
from tidemark.sources.message_log import MESSAGE_SCHEMA, stream_message_log
from tidemark.sources.registry import schema_map
from tidemark.streaming.dedup import start_unique_impressions, unique_impressions

DAY = dt.datetime(2024, 1, 1)


def _message(topic, offset, ident, ads_id, when):
    ts_ms = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    value = json.dumps({"before": None, "after": {"id": ident, "ads_id": ads_id}, "op": "c", "ts_ms": ts_ms})
    return (json.dumps({"id": ident}).encode(), value.encode(), topic, 0, offset, when, 0)


def _land_one(spark, folder, index, rows, topic):
    msgs = [_message(topic, index * 10 + j, ident, ad, DAY.replace(hour=h, minute=m))
            for j, (ident, ad, h, m) in enumerate(rows)]
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, f"b{index:03d}"))


def test_impressions_keep_their_first_delivery(spark, scratch):
    def msg(offset, ident, ts_ms, ads_id="ad-1", partition=0):
        # made-up impression envelopes; one delivery of id 2 has a quoted time
        value = json.dumps({"before": None, "op": "c", "ts_ms": ts_ms,
                            "after": {"id": ident, "ads_id": ads_id, "placement": "feed"}})
        return (None, value.encode(), "imp", partition, offset, DAY, 0)

    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    t = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    day = 86_400_000
    batches = [[msg(0, 1, t), msg(1, 2, "x"), msg(2, 1, t, "late")], [msg(3, 2, t + 5, "timed"), msg(4, 3, t + 9 * day)],
               [msg(5, 4, t + 9 * day)], [msg(6, 5, t - day), msg(7, 3, t, "earlier"), msg(0, 4, t + 9 * day, "later", 1)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(land, f"b{i}"))
        start_unique_impressions(stream_message_log(spark, os.path.join(land, "*")), out,
                                 os.path.join(scratch, "ckpt")).awaitTermination()
    found = {r.id: r.ads_id for r in unique_impressions(spark, out).collect()}
    assert found == {1: "ad-1", 2: "timed", 3: "earlier", 4: "ad-1", 5: "ad-1"}
