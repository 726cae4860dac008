"""A plain-Python replay of the message logs, used as the brute-force side of
the tests: decode every message one by one, then compute answers directly."""

from __future__ import annotations

import json
import os

import duckdb

from tidemark.functions.avro import AvroDecodeError, compile_schema

LOGS = ("change_frames", "impression_events", "click_events")


def messages(tables_dir: str, log: str) -> list[dict]:
    """Distinct messages of a log as dicts (broker time as epoch microseconds)."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value,
               epoch_us(timestamp)
        FROM read_parquet('{os.path.join(tables_dir, log + '.parquet')}')""").fetchall()
    return [{"topic": t, "partition": p, "offset": o, "key": k, "value": v, "broker_us": b}
            for t, p, o, k, v, b in rows]


def registry(tables_dir: str) -> dict:
    con = duckdb.connect()
    return dict(con.execute(
        f"SELECT id, min(schema) FROM read_parquet('{os.path.join(tables_dir, 'writer_schemas.parquet')}') GROUP BY id"
    ).fetchall())


def decode_avro(tables_dir: str) -> list[dict]:
    """Avro messages with ``record`` (decoded dict or None) and ``reason``."""
    readers = {k: compile_schema(v) for k, v in registry(tables_dir).items()}
    out = []
    for m in messages(tables_dir, "change_frames"):
        v = m["value"]
        m = dict(m, record=None, reason=None)
        if v is None:
            m["reason"] = "tombstone"
        elif len(v) <= 5:
            m["reason"] = "too_short"
        elif v[0] != 0:
            m["reason"] = "bad_magic"
        else:
            sid = int.from_bytes(v[1:5], "big")
            m["schema_id"] = sid
            if sid not in readers:
                m["reason"] = "unknown_schema"
            else:
                try:
                    m["record"] = readers[sid](v[5:])
                except AvroDecodeError:
                    m["reason"] = "bad_body"
        out.append(m)
    return out


def _long(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and -2 ** 63 <= x < 2 ** 63 else None


def parse_json(tables_dir: str, log: str) -> list[dict]:
    """JSON messages with ``op``, ``ts_ms`` and ``after`` read like a typed reader."""
    out = []
    for m in messages(tables_dir, log):
        env = None
        if m["value"] is not None:
            try:
                env = json.loads(m["value"].decode("utf-8"))
            except (ValueError, UnicodeDecodeError):
                env = None
        if not isinstance(env, dict):
            env = {}
        after = env.get("after") if isinstance(env.get("after"), dict) else None
        op = env.get("op")
        out.append(dict(m, op=op if isinstance(op, str) else None, ts_ms=_long(env.get("ts_ms")),
                        after=after))
    return out
