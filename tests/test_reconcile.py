"""Differences between a table's copy and its change log."""

from __future__ import annotations

import os

import duckdb

from replay import parse_json
from tidemark.operators.reconcile import differing_rows
from tidemark.plans.state import impressions_reconcile

COLUMNS = ["ads_id", "user_id", "placement", "created_at"]


def test_texts_nulls_and_repeated_keys(spark):
    row = "id long, name string, size long"
    left = spark.createDataFrame([(1, "a", None), (2, "B", 1), (3, None, 2), (4, "x", 4), (6, "r", 6), (None, "n", 1)], row)
    right = spark.createDataFrame([(1, "a", None), (2, "b ", None), (3, "", 2), (5, "x", 4), (6, "r", 7), (6, "s", 6), (6, "r", 6)], row)
    found = {r.id: (r.difference, r.changed_columns) for r in differing_rows(left, right, "id", ["name", "size"]).collect()}
    assert found == {2: ("changed", ["name", "size"]), 3: ("changed", ["name"]), 4: ("missing", None), 5: ("extra", None),
                     6: ("changed", ["name", "size"])}
    assert differing_rows(left, left, "id", ["name", "size"]).count() == 0
    assert differing_rows(left.limit(0), right.limit(0), "id", ["name"]).count() == 0


def test_impressions_against_a_replay_of_the_log(spark, log_dir):
    import json
    latest = {}
    for m in parse_json(log_dir, "impression_events"):
        try:
            before = json.loads(m["value"])["before"]
        except (TypeError, ValueError, KeyError):
            before = None
        image = (before if m["op"] == "d" else m["after"]) or {}
        key = image.get("id")
        if type(key) is int:
            order = (m["ts_ms"] is not None, m["ts_ms"] or 0, m["partition"], m["offset"])
            kinds = {"ads_id": str, "placement": str, "user_id": int, "created_at": int}
            row = [image.get(c) if type(image.get(c)) is kinds[c] else None for c in COLUMNS]
            latest[key] = max(latest.get(key, ((False,),)), (order, m["op"], row), key=lambda x: x[0])
    expected = {key: row for key, (_, op, row) in latest.items() if op != "d"}
    copy = {r[0]: list(r[1:]) for r in duckdb.sql(
        f"SELECT id, {', '.join(COLUMNS)} FROM read_parquet('{os.path.join(log_dir, 'impressions_copy.parquet')}')").fetchall()}
    wanted = {}
    for key in expected.keys() | copy.keys():
        if key not in copy or key not in expected:
            wanted[key] = ("missing" if key in expected else "extra", None)
        elif expected[key] != copy[key]:
            wanted[key] = ("changed", [c for c, a, b in zip(COLUMNS, expected[key], copy[key]) if a != b])
    rows = impressions_reconcile(spark, log_dir).collect()
    assert {r.id: (r.difference, r.changed_columns) for r in rows} == wanted and len(rows) == len(wanted)
