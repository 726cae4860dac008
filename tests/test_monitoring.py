"""Capture-health jobs against the plain-Python replay of the test logs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from replay import decode_avro, parse_json
from tidemark.plans import monitoring, state

EPOCH = dt.datetime(1970, 1, 1)


def _us(ts):
    return None if ts is None else int(round((ts - EPOCH).total_seconds() * 1_000_000))


@pytest.fixture(scope="module")
def avro(log_dir):
    return decode_avro(log_dir)


@pytest.fixture(scope="module")
def json_logs(log_dir):
    return {"impressions": parse_json(log_dir, "impression_events"),
            "clicks": parse_json(log_dir, "click_events")}


def _decoded_ops(avro, json_logs):
    rows = [(m["topic"], m["record"]["op"], m["record"]["ts_ms"], m["broker_us"])
            for m in avro if m["record"] is not None]
    for msgs in json_logs.values():
        rows += [(m["topic"], m["op"], m["ts_ms"], m["broker_us"]) for m in msgs]
    return rows


def test_change_volume_hourly(spark, log_dir, avro, json_logs):
    expected = Counter()
    for topic, op, ts_ms, _ in _decoded_ops(avro, json_logs):
        if op is not None and ts_ms is not None:
            expected[(topic, ts_ms // 3_600_000, op)] += 1
    got = {(r["topic"], _us(r["hour"]) // 3_600_000_000, r["op"]): r["messages"]
           for r in monitoring.change_volume_hourly(spark, log_dir).collect()}
    assert got == dict(expected)


def test_capture_lag_stats(spark, log_dir, avro, json_logs):
    lags = defaultdict(list)
    for topic, _, ts_ms, broker_us in _decoded_ops(avro, json_logs):
        if ts_ms is not None:
            lags[topic].append(broker_us // 1000 - ts_ms)
    for r in monitoring.capture_lag_stats(spark, log_dir).collect():
        values = sorted(lags[r["topic"]])
        n = len(values)
        assert r["messages"] == n
        assert r["min_lag_s"] == values[0] / 1000 and r["max_lag_s"] == values[-1] / 1000
        assert r["p50_lag_s"] == values[math.ceil(n * 0.5) - 1] / 1000
        assert r["p99_lag_s"] == values[math.ceil(n * 99 / 100) - 1] / 1000
        assert abs(r["avg_lag_s"] - sum(values) / n / 1000) < 1e-6


def test_late_rows(spark, log_dir, json_logs):
    lateness = {"impressions": 2 * 3_600_000_000, "clicks": 3 * 3_600_000_000}
    expected = {}
    for name, msgs in json_logs.items():
        timed = sorted((m["broker_us"], m["ts_ms"] * 1000) for m in msgs if m["ts_ms"] is not None)
        groups = defaultdict(lambda: [0, 0, None])
        best = None  # greatest ts among strictly earlier broker times
        i = 0
        while i < len(timed):
            j = i
            while j < len(timed) and timed[j][0] == timed[i][0]:
                j += 1
            for broker, ts in timed[i:j]:
                g = groups[broker // 3_600_000_000]
                g[0] += 1
                if best is not None:
                    g[1] += ts < best - lateness[name]
                    g[2] = max(g[2], best - ts) if g[2] is not None else best - ts
            for _, ts in timed[i:j]:
                best = ts if best is None else max(best, ts)
            i = j
        for hour, (n, late, behind) in groups.items():
            expected[(name, hour)] = (n, late, None if behind is None else behind / 1e6)
    got = {(r["input"], _us(r["arrival_hour"]) // 3_600_000_000):
           (r["messages"], r["late_messages"], r["max_behind_s"])
           for r in monitoring.late_row_report(spark, log_dir).collect()}
    assert got == expected


def test_key_mismatch(spark, log_dir, avro):
    from tidemark.functions.avro import compile_schema
    from replay import registry
    readers = {k: compile_schema(v) for k, v in registry(log_dir).items()}
    expected = set()
    for m in avro:
        rec = m["record"]
        if rec is None:
            continue
        image = rec["before"] if rec["op"] == "d" else rec["after"]
        image_id = image["id"] if image else None
        key_id = None
        k = m["key"]
        if k is not None and len(k) > 5 and k[0] == 0 and int.from_bytes(k[1:5], "big") in readers:
            try:
                key_id = readers[int.from_bytes(k[1:5], "big")](k[5:]).get("id")
            except Exception:
                key_id = None
        if key_id is None:
            expected.add((m["topic"], m["partition"], m["offset"], None, image_id, "bad_key"))
        elif key_id != image_id:
            expected.add((m["topic"], m["partition"], m["offset"], key_id, image_id, "mismatch"))
    got = {tuple(r) for r in monitoring.key_mismatch_check(spark, log_dir).collect()}
    assert got == expected


def test_column_profile(spark, log_dir, avro):
    columns = {"customers": ["id", "first_name", "last_name", "email"],
               "addresses": ["id", "customer_id", "street", "city", "state", "zip", "type"]}
    expected = {}
    for table, cols in columns.items():
        rows = [m["record"]["after"] for m in avro if m["record"] is not None
                and m["topic"].endswith("." + table) and m["record"]["op"] in ("c", "r", "u")]
        for c in cols:
            values = [None if r is None else (None if r.get(c) is None else str(r[c])) for r in rows]
            expected[(table, c)] = (len(values), sum(v is None for v in values),
                                    sum(v is not None and v.strip(" ") == "" for v in values),
                                    len({v for v in values if v is not None}))
    got = {(r["table_name"], r["column_name"]):
           (r["rows"], r["null_count"], r["blank_count"], r["distinct_count"])
           for r in monitoring.column_null_profile(spark, log_dir).collect()}
    assert got == expected


def test_duplicate_emails_and_validation(spark, log_dir):
    current = state.current_state_customers(spark, log_dir).collect()
    groups = defaultdict(list)
    for r in current:
        if r["email"] is not None:
            key = r["email"].strip().lower()
            if key:
                groups[key].append(r["id"])
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["email_key"]: list(r["ids"]) for r in state.duplicate_emails(spark, log_dir).collect()}
    assert got == expected
    import re
    rules = {"zip": re.compile(r"[0-9]{5}"), "state": re.compile(r"[A-Z]{2}")}
    addresses = state.current_state_addresses(spark, log_dir).collect()
    want = set()
    for a in addresses:
        for rule, pattern in rules.items():
            if a[rule] is None or not pattern.fullmatch(a[rule]):
                want.add((a["id"], rule, a[rule]))
        if a["type"] not in ("delivery", "invoice", "pickup"):
            want.add((a["id"], "type", a["type"]))
    assert {tuple(r) for r in state.address_validation(spark, log_dir).collect()} == want


def test_freshness(spark, log_dir, avro, json_logs):
    latest = {}
    for topic, _, ts_ms, _ in _decoded_ops(avro, json_logs):
        if ts_ms is not None:
            latest[topic] = max(latest.get(topic, ts_ms), ts_ms)
    rows = monitoring.freshness(spark, log_dir).collect()
    as_of = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert len(rows) == 5
    for r in rows:
        if r["latest_ts"] is None:
            assert r["passed"] is False
            continue
        ms = _us(r["latest_ts"]) // 1000
        assert ms in latest.values()
        assert abs(r["lag_minutes"] - (as_of - ms) / 60000) < 1e-9
        assert r["passed"] == (r["lag_minutes"] <= r["max_age_minutes"])


def test_quarantine_rate(spark, log_dir, avro):
    expected = defaultdict(Counter)
    for m in avro:
        key = (m["topic"], m["broker_us"] // 3_600_000_000)
        expected[key]["frames"] += 1
        reason = m["reason"]
        if reason == "tombstone":
            expected[key]["tombstones"] += 1
        elif reason is None:
            expected[key]["decoded"] += 1
        else:
            expected[key][reason] += 1
    rows = monitoring.quarantine_rate_hourly(spark, log_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[(r["topic"], _us(r["hour"]) // 3_600_000_000)]
        for col in ("frames", "tombstones", "decoded", "too_short", "bad_magic", "unknown_schema", "bad_body"):
            assert r[col] == want[col], col
        failed = sum(want[c] for c in ("too_short", "bad_magic", "unknown_schema", "bad_body"))
        assert abs(r["failed_share"] - failed / want["frames"]) < 1e-12
