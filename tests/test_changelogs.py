"""Change logs, decoding jobs and joins of rebuilt tables against the replay."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from replay import decode_avro, messages, parse_json
from tidemark.plans import changelogs, decoding, monitoring, state

EPOCH = dt.datetime(1970, 1, 1)


def _ts(ms):
    return None if ms is None else EPOCH + dt.timedelta(milliseconds=ms)


def _text(v):
    return None if v is None else str(v)


@pytest.fixture(scope="module")
def avro(log_dir):
    return decode_avro(log_dir)


def _topic_rows(avro, table):
    return [m for m in avro if m["topic"] == f"edge7.storefront.{table}"]


def test_customer_change_log(spark, log_dir, avro):
    expected = Counter()
    for m in _topic_rows(avro, "customers"):
        if m["reason"] == "tombstone":
            expected[(None,) * 6] += 1
        elif m["record"] is not None:
            rec, after = m["record"], m["record"]["after"] or {}
            expected[(rec["op"], _text(after.get("id")), after.get("first_name"), after.get("last_name"),
                      after.get("email"), _ts(rec["ts_ms"]))] += 1
    got = Counter(tuple(r) for r in changelogs.customer_change_log(spark, log_dir).collect())
    assert got == expected


def test_keyed_deletes(spark, log_dir, avro):
    expected = Counter()
    for m in _topic_rows(avro, "customers"):
        if m["record"] is not None:
            rec = m["record"]
            image = (rec["before"] if rec["op"] == "d" else rec["after"]) or {}
            expected[(rec["op"], _text(image.get("id")), image.get("first_name"), image.get("last_name"),
                      image.get("email"), _ts(rec["ts_ms"]))] += 1
    got = Counter(tuple(r) for r in changelogs.changelog_deletes(spark, log_dir).collect())
    assert got == expected


def test_products_typed(spark, log_dir, avro):
    expected = Counter()
    for m in _topic_rows(avro, "products"):
        if m["reason"] == "tombstone":
            expected[(None,) * 6] += 1
        elif m["record"] is not None:
            rec, after = m["record"], m["record"]["after"] or {}
            expected[(rec["op"], after.get("id"), after.get("name"), after.get("description"),
                      after.get("weight"), _ts(rec["ts_ms"]))] += 1
    got = Counter(tuple(r) for r in changelogs.product_change_log(spark, log_dir).collect())
    assert got == expected


def test_mixed_versions(spark, log_dir, avro):
    expected = set()
    for m in _topic_rows(avro, "customers"):
        if m["record"] is not None:
            rec, after = m["record"], m["record"]["after"] or {}
            expected.add((m["partition"], m["offset"], m["schema_id"], rec["op"], after.get("id"),
                          after.get("first_name"), after.get("last_name"), after.get("email"),
                          after.get("phone"), _ts(rec["ts_ms"])))
    got = {tuple(r) for r in decoding.avro_mixed_versions(spark, log_dir).collect()}
    assert got == expected


def test_quarantine(spark, log_dir, avro):
    expected = {(m["topic"], m["partition"], m["offset"], m["reason"], bytes(m["value"]))
                for m in avro if m["reason"] not in (None, "tombstone")}
    got = {(r[0], r[1], r[2], r[3], bytes(r[4])) for r in decoding.decode_quarantine(spark, log_dir).collect()}
    assert got == expected


def test_avro_decode_json(spark, log_dir, avro):
    import json
    expected = {(m["topic"], m["partition"], m["offset"]): m["record"] for m in avro if m["record"] is not None}
    rows = decoding.avro_decode(spark, log_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert json.loads(r["record_json"]) == expected[(r["topic"], r["partition"], r["offset"])]


def test_customer_addresses_and_orphans(spark, log_dir):
    customers = {r["id"]: r for r in state.current_state_customers(spark, log_dir).collect()}
    addresses = state.current_state_addresses(spark, log_dir).collect()
    by_customer = defaultdict(list)
    for a in addresses:
        by_customer[a["customer_id"]].append(a)
    expected = Counter()
    for cid, c in customers.items():
        found = by_customer.get(cid, [])
        for a in found:
            expected[(cid, a["id"])] += 1
        if not found:
            expected[(cid, None)] += 1
    got = Counter((r["customer_id"], r["address_id"]) for r in state.customer_addresses(spark, log_dir).collect())
    assert got == expected
    seen = {m["record"]["before" if m["record"]["op"] == "d" else "after"]["id"]
            for m in decode_avro(log_dir) if m["record"] is not None
            and m["topic"].endswith(".customers")
            and m["record"]["before" if m["record"]["op"] == "d" else "after"] is not None}
    want = {(a["id"], a["customer_id"], "deleted" if a["customer_id"] in seen else "never_seen")
            for a in addresses if a["customer_id"] not in customers}
    assert {tuple(r) for r in state.orphan_addresses(spark, log_dir).collect()} == want


def test_schema_version_usage(spark, log_dir, avro):
    con = duckdb.connect()
    subjects = con.execute(f"SELECT id, subject, version FROM read_parquet('{os.path.join(log_dir, 'writer_schemas.parquet')}')").fetchall()
    usage = defaultdict(list)
    for m in avro:
        if m["reason"] not in ("tombstone", "too_short", "bad_magic"):
            usage[(m["topic"], m["schema_id"])].append(m["broker_us"])
    got = {(r["topic"], r["schema_id"]): r for r in monitoring.schema_version_usage(spark, log_dir).collect()}
    assert set(got) == set(usage)
    for (topic, sid), times in usage.items():
        r = got[(topic, sid)]
        match = [(s, v) for i, s, v in subjects if i == sid and s == topic + "-value"]
        assert (r["subject"], r["version"]) == (match[0] if match else (None, None))
        assert r["messages"] == len(times)


def test_distinct_keys_estimate(spark, log_dir):
    exact = defaultdict(set)
    counts = Counter()
    for log in ("change_frames", "impression_events", "click_events"):
        for m in messages(log_dir, log):
            counts[m["topic"]] += 1
            if m["key"] is not None:
                exact[m["topic"]].add(bytes(m["key"]))
    for r in monitoring.approx_distinct_keys_per_topic(spark, log_dir).collect():
        assert r["messages"] == counts[r["topic"]]
        n = len(exact[r["topic"]])
        assert abs(r["approx_keys"] - n) <= 0.05 * n


def test_typed_topic_and_envelope(spark, log_dir):
    clicks = {(m["partition"], m["offset"]): m for m in parse_json(log_dir, "click_events")}
    for r in decoding.typed_topic_source(spark, log_dir).collect():
        m = clicks[(r["partition"], r["offset"])]
        after = m["after"] or {}
        assert (r["op"], r["ts_ms"]) == (m["op"], m["ts_ms"])
        ident = after.get("id")
        assert r["id"] == (ident if isinstance(ident, int) and not isinstance(ident, bool) else None)
        assert r["ads_id"] == (after.get("ads_id") if isinstance(after.get("ads_id"), str) else r["ads_id"])
        assert r["key_text"] == (None if m["key"] is None else m["key"].decode("utf-8"))
    imps = {(m["partition"], m["offset"]): m for m in parse_json(log_dir, "impression_events")}
    rows = decoding.envelope_parse(spark, log_dir).collect()
    assert len(rows) == len(imps)
    for r in rows:
        m = imps[(r["partition"], r["offset"])]
        assert (r["op"], r["ts_ms"]) == (m["op"], m["ts_ms"])


def test_sample_size(spark, log_dir):
    n = changelogs.customer_change_log(spark, log_dir).count()
    k = monitoring.sampled_change_audit(spark, log_dir).count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
