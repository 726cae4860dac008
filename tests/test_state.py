"""State rebuilding against a brute-force replay of the decoded test log."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from tidemark.functions.avro import AvroDecodeError, compile_schema
from tidemark.plans import state as plans

CUSTOMERS = "edge7.storefront.customers"


def _decoded(tables_dir, topic=CUSTOMERS):
    con = duckdb.connect()
    schemas = dict(con.execute(
        f"SELECT id, min(schema) FROM read_parquet('{os.path.join(tables_dir, 'writer_schemas.parquet')}') GROUP BY id"
    ).fetchall())
    readers = {k: compile_schema(v) for k, v in schemas.items()}
    rows = con.execute(
        f"""SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
            FROM read_parquet('{os.path.join(tables_dir, 'change_frames.parquet')}') WHERE topic = '{topic}'"""
    ).fetchall()
    out = []
    for p, o, v in rows:
        if v is None or len(v) <= 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in readers:
            continue
        try:
            rec = readers[sid](v[5:])
        except AvroDecodeError:
            continue
        image = rec["before"] if rec["op"] == "d" else rec["after"]
        out.append({"partition": p, "offset": o, "op": rec["op"], "ts_ms": rec["ts_ms"],
                    "image": image, "id": image["id"] if image else None, "schema_id": sid,
                    "before": rec["before"], "after": rec["after"]})
    return out


def _order(m):
    return (m["ts_ms"] is not None, m["ts_ms"] or 0, m["partition"], m["offset"])


def _ms(ts):
    return None if ts is None else int(round(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))


@pytest.fixture(scope="module")
def messages(log_dir):
    return _decoded(log_dir)


def _latest(messages, keep=lambda m: True):
    by_id = defaultdict(list)
    for m in messages:
        if m["id"] is not None and keep(m):
            by_id[m["id"]].append(m)
    return {k: max(v, key=_order) for k, v in by_id.items()}


def test_current_state(spark, log_dir, messages):
    expected = {k: (m["image"]["email"], m["image"].get("phone"), m["ts_ms"])
                for k, m in _latest(messages).items() if m["op"] in ("c", "r", "u")}
    got = {r["id"]: (r["email"], r["phone"], _ms(r["ts"]))
           for r in plans.current_state_customers(spark, log_dir).collect()}
    assert got == expected


def test_state_as_of(spark, log_dir, messages):
    cut = int(dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    expected = {k for k, m in _latest(messages, lambda m: m["ts_ms"] is not None and m["ts_ms"] <= cut).items()
                if m["op"] in ("c", "r", "u")}
    got = {r["id"] for r in plans.customer_state_as_of(spark, log_dir).collect()}
    assert got == expected


def test_validity_history(spark, log_dir, messages):
    by_id = defaultdict(dict)
    for m in messages:
        if m["id"] is None or m["ts_ms"] is None:
            continue
        key = (m["op"], m["ts_ms"], tuple(sorted((m["image"] or {}).items())))
        prev = by_id[m["id"]].get(key)
        if prev is None or (m["partition"], m["offset"]) < (prev["partition"], prev["offset"]):
            by_id[m["id"]][key] = m
    expected = []
    for ident, found in by_id.items():
        ordered = sorted(found.values(), key=_order)
        for i, m in enumerate(ordered):
            if m["op"] in ("c", "r", "u"):
                nxt = ordered[i + 1]["ts_ms"] if i + 1 < len(ordered) else None
                expected.append((ident, m["ts_ms"], nxt))
    got = [(r["id"], _ms(r["valid_from"]), _ms(r["valid_to"]))
           for r in plans.customer_scd2_history(spark, log_dir).collect()]

    def key(row):
        return tuple((x is None, x) for x in row)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_daily_sizes_match_as_of(spark, log_dir, messages):
    rows = plans.incremental_state_merge(spark, log_dir).collect()
    assert len(rows) == 14
    for r in rows[::5]:
        end = int(dt.datetime.combine(r["day"], dt.time(23, 59, 59, 999000), dt.timezone.utc).timestamp() * 1000)
        live = sum(1 for m in _latest(messages, lambda m: m["ts_ms"] is not None and m["ts_ms"] <= end).values()
                   if m["op"] in ("c", "r", "u"))
        assert r["live_customers"] == live


def test_resurrections(spark, log_dir, messages):
    by_id = defaultdict(list)
    for m in messages:
        if m["id"] is not None and m["ts_ms"] is not None:
            by_id[m["id"]].append(m)
    expected = {}
    for ident, ms in by_id.items():
        ms.sort(key=_order)
        deletes = [i for i, m in enumerate(ms) if m["op"] == "d"]
        if not deletes:
            continue
        later = [m for m in ms[deletes[0] + 1:] if m["op"] in ("c", "r")]
        if later:
            expected[ident] = (ms[deletes[0]]["ts_ms"], later[0]["ts_ms"], len(deletes))
    got = {r["id"]: (_ms(r["first_delete_ts"]), _ms(r["recreate_ts"]), r["deletes"])
           for r in plans.key_resurrections(spark, log_dir).collect()}
    assert got == expected


def test_update_diffs(spark, log_dir, messages):
    expected = set()
    for m in messages:
        if m["op"] != "u" or m["after"] is None:
            continue
        before = m["before"] or {}
        for column in ("first_name", "last_name", "email", "phone"):
            if column not in m["after"]:
                continue
            old, new = before.get(column), m["after"][column]
            if old != new:
                expected.add((m["partition"], m["offset"], m["after"]["id"], column, old, new))
    got = {(r["partition"], r["offset"], r["id"], r["column_name"], r["old_value"], r["new_value"])
           for r in plans.update_column_diffs(spark, log_dir).collect()}
    assert got == expected


def test_address_history_intervals(spark, log_dir):
    rows = plans.address_scd2_history(spark, log_dir).collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["id"]].append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_current"] for r in versions) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]
    # History leaves out changes without a time; so do the current rows here.
    current = {r["id"] for r in plans.current_state_addresses(spark, log_dir).collect()
               if r["ts"] is not None}
    open_versions = {i for i, vs in by_id.items() if any(r["is_current"] for r in vs)}
    assert current <= open_versions
