"""Late impressions and clicks, found by a stream, against a plain replay."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

from tidemark.operators.lateness import LATENESS, late_events
from tidemark.plans.inputs import Inputs
from tidemark.sinks.tables import read_table
from tidemark.sources.message_log import stream_message_log
from tidemark.streaming.late import EVENTS, late_rows, start_event_stream


def plain_late(events, lateness):
    """``events``: input, partition, offset, broker time, id, ads_id, ts."""
    arrived, at = {}, defaultdict(set)
    for name in LATENESS:
        own = sorted((e[3], e[6]) for e in events if e[0] == name)
        arrived[name] = [t for t, _ in own], list(accumulate((ts for _, ts in own), max))
    for name, *_, id_, ad, ts in events:
        at[name, ad].add((ts, -1 if id_ is None else id_))
    at = {key: sorted(t for t, _ in found) for key, found in at.items()}
    out, hour = set(), dt.timedelta(hours=1)
    for name, partition, offset, broker, id_, ad, ts in events:
        before = {n: bisect_left(arrived[n][0], broker) for n in LATENESS}
        if not all(before.values()):
            continue
        watermark = min(arrived[n][1][before[n] - 1] - lateness[n] for n in LATENESS)
        if ts < watermark:
            other, low = ("clicks", ts) if name == "impressions" else ("impressions", ts - hour)
            times = at.get((other, ad), []) if ad is not None else []
            out.add((name, partition, offset, id_, ad, ts, watermark, bisect_right(times, low + hour) - bisect_left(times, low)))
    return out


def test_late_rows_of_a_restarted_stream(spark, log_dir, scratch):
    inputs = Inputs(spark, log_dir)
    topics = {inputs.topic(name): name for name in LATENESS}
    logs = inputs.impression_events().unionByName(inputs.click_events())
    for part in ("offset % 2 = 0", "offset % 3 < 2"):  # messages come out of order, many of them twice
        logs.where(part).write.parquet(f"{scratch}/landing/{part.split()[2]}")
        start_event_stream(stream_message_log(spark, f"{scratch}/landing/*"), topics, scratch, f"{scratch}/checkpoint").awaitTermination()
    events = read_table(spark, f"{scratch}/{EVENTS}").select("input", "partition", "offset", "timestamp", "id", "ads_id", "ts")
    events = [tuple(r) for r in events.collect()]
    assert len(events) == len({e[:3] for e in events})
    assert {tuple(r) for r in late_rows(spark, scratch).collect()} == plain_late(events, LATENESS)
    # A watermark ahead of the events makes most of them late.
    strict = {"impressions": dt.timedelta(minutes=-50), "clicks": dt.timedelta(hours=-2)}
    found, expected = late_events(read_table(spark, f"{scratch}/{EVENTS}"), strict).collect(), plain_late(events, strict)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5
    assert any(r.matches for r in found)
