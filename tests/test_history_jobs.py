"""Net changes, lost changes, erasure, version joins and sessions against a
plain replay of the logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
import replay

from tidemark.plans import state

FIELDS = {"customers": ["id", "first_name", "last_name", "email", "phone"],
          "addresses": ["id", "customer_id", "street", "city", "state", "zip", "type"]}


def _ms(ts):
    return None if ts is None else round(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.fixture(scope="module")
def changes(log_dir):
    found = {"customers": [], "addresses": []}
    for m in replay.decode_avro(log_dir):
        table = m["topic"].rsplit(".", 1)[-1]
        if m["reason"] is None and table in found:
            r = m["record"]
            found[table].append(dict(m, op=r["op"], ts_ms=r["ts_ms"], before=r["before"], after=r["after"],
                                     image=r["before"] if r["op"] == "d" else r["after"]))
    return found


def _order(m):
    return m["ts_ms"] is not None, m["ts_ms"] or 0, m["partition"], m["offset"]


def _latest(messages):
    latest = {}
    for m in sorted(messages, key=_order):
        if m["image"] and m["image"]["id"] is not None:
            latest[m["image"]["id"]] = m
    return latest


def _table(messages, until_ms):
    rows = _latest(m for m in messages if m["ts_ms"] is not None and m["ts_ms"] < until_ms)
    return {k: tuple(m["image"].get(f) for f in FIELDS["customers"][1:]) for k, m in rows.items() if m["op"] != "d"}


def test_net_changes(spark, log_dir, changes):
    expected = set()
    for n in range(14):
        day = dt.date(2026, 3, 2) + dt.timedelta(days=n)
        start = _ms(dt.datetime.combine(day, dt.time()))
        old, new = _table(changes["customers"], start), _table(changes["customers"], start + 86_400_000)
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "insert" if key not in old else "delete" if key not in new else "update"
                expected.add((day, key, change, *(new.get(key) or old.get(key))))
    got = [tuple(r) for r in state.customer_net_changes(spark, log_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_lost_changes(spark, log_dir, changes):
    expected = set()
    for table, messages in changes.items():
        for m in messages:
            if m["op"] in ("u", "d") and m["before"]:
                if not any(o is not m and o["after"] and all(
                        o["after"][f] == m["before"][f] for f in o["after"].keys() & m["before"].keys())
                        for o in messages):
                    expected.add((table, m["partition"], m["offset"], m["before"]["id"], m["op"], m["ts_ms"]))
    got = [(*r[:5], _ms(r["ts"])) for r in state.lost_change_report(spark, log_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_deleted_customers_are_forgotten(spark, log_dir, changes):
    gone = {k for k, m in _latest(changes["customers"]).items() if m["op"] == "d"}
    expected = {}
    for table, messages in changes.items():
        for m in messages:
            image = m["image"] or {}
            owner = image.get("id" if table == "customers" else "customer_id")
            values = [None if owner in gone else image.get(f) for f in FIELDS[table] if f not in ("id", "customer_id")]
            expected[table, m["partition"], m["offset"]] = (m["op"], image.get("id"), owner, values, owner in gone)
    rows = state.forget_deleted_customers(spark, log_dir).collect()
    got = {(r["table_name"], r["partition"], r["offset"]):
           (r["op"], r["id"], r["customer_id"], r["row_values"], r["erased"]) for r in rows}
    assert len(rows) == len(got) and got == expected and any(v[4] for v in got.values())


def test_addresses_valid_at_customer_versions(spark, log_dir):
    customers = state.customer_scd2_history(spark, log_dir).collect()
    addresses = defaultdict(list)
    for a in state.address_scd2_history(spark, log_dir).collect():
        addresses[a["customer_id"]].append(a)
    expected = Counter()
    for c in customers:
        valid = [a["id"] for a in addresses[c["id"]] if a["valid_from"] <= c["valid_from"]
                 and (a["valid_to"] is None or a["valid_to"] > c["valid_from"])]
        expected.update((c["id"], c["valid_from"], a) for a in valid or [None])
    got = state.address_history_join(spark, log_dir)
    assert got.columns == ["customer_id", "first_name", "last_name", "email", "phone", "valid_from", "valid_to",
                           "address_id", "street", "city", "state", "zip", "type"]
    assert Counter((r["customer_id"], r["valid_from"], r["address_id"]) for r in got.collect()) == expected
