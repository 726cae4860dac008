"""Comparison helpers: rows as sorted multisets of plain, comparable values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def plain(value):
    if hasattr(value, "asDict"):  # a Spark Row is a tuple; compare it as a record
        return plain(value.asDict(recursive=True))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value).hex())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", round(float(value), 9)) if abs(value) < 2 ** 53 else ("int", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(plain(v) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, plain(v)) for k, v in value.items())))
    return ("v", value)


def multiset(rows) -> list:
    return sorted((tuple(plain(v) for v in row) for row in rows), key=repr)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, tables_dir: str, tables=("change_frames", "impression_events", "click_events",
                                                      "writer_schemas", "captured_tables")):
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()
