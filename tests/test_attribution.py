"""Interval join semantics on a hand-made boundary case, and the batch jobs
against a brute-force pairing of the test tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from tidemark.operators import attribution as attr

T0 = dt.datetime(2024, 1, 1)


def _at(h, m=0, s=0, ms=0):
    return T0.replace(hour=h, minute=m, second=s) + dt.timedelta(milliseconds=ms)


IMPRESSIONS = [(1, "A", _at(10)), (2, "A", _at(10, 30)), (3, "B", _at(10)), (4, "C", _at(10)),
               (5, None, _at(10)), (6, "D", _at(10))]
CLICKS = [(11, "A", _at(10)), (12, "A", _at(11)), (13, "B", _at(11, ms=1)),
          (14, "C", _at(9, 59, 59, 999)), (15, None, _at(10, ms=10)), (16, "Z", _at(10, ms=10))]
SCHEMA = "id long, ads_id string, ts timestamp"


def test_last_touch_and_unmatched(spark):
    imp = spark.createDataFrame(IMPRESSIONS, SCHEMA)
    clk = spark.createDataFrame(CLICKS, SCHEMA)
    last = {r["click_id"]: r["impression_id"] for r in attr.last_touch(imp, clk).collect()}
    assert last == {11: 1, 12: 2, 13: None, 14: None, 15: None, 16: None}
    reasons = {r["click_id"]: r["reason"] for r in attr.unmatched_clicks(imp, clk).collect()}
    assert reasons == {13: "no_impression", 14: "no_impression", 15: "no_ad", 16: "no_impression"}


def _events(tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"""
        WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") value
                   FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')),
        j AS (SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                          AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM m)
        SELECT DISTINCT
          CASE WHEN json_type(j, '$.after.id') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END,
          json_extract_string(j, '$.after.ads_id'),
          CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT) END
        FROM j WHERE json_extract_string(j, '$.op') IN ('c', 'r')""").fetchall()
    return rows


def test_neighbours_match_pairs_at_slice_edges(spark):
    # Made-up events a few milliseconds around minute and hour edges, with repeats and ties.
    import random
    pick = random.Random(3)
    near = [dt.timedelta(minutes=m, milliseconds=ms) for m in (0, 1, 2, 59, 60, 61, 119, 120) for ms in (-1, 0, 1)]
    rows = lambda n: [(pick.choice([None, *range(n)]), pick.choice("AAB"), _at(10) + pick.choice(near)) for _ in range(n)]
    imps, clks = rows(60), rows(25)
    hour = dt.timedelta(hours=1)
    imp, clk = spark.createDataFrame(imps, SCHEMA), spark.createDataFrame(clks, SCHEMA)
    clicked = {(r["impression_id"], r["ads_id"], r["impression_ts"]): r["clicked"]
               for r in attr.impression_outcomes(imp, clk).collect()}
    assert clicked == {i: any(c[1] == i[1] and i[2] <= c[2] <= i[2] + hour for c in clks) for i in imps}
    found = {(r["click_id"], r["ads_id"], r["click_ts"]): (r["impression_id"], r["impression_ts"])
             for r in attr.last_touch(imp, clk).collect()}
    for c in set(clks):
        before = [i for i in imps if i[1] == c[1] and i[2] <= c[2] <= i[2] + hour]
        best = min(before, key=lambda i: (-i[2].timestamp(), i[0] is None, i[0] or 0), default=(None, None, None))
        assert found[c] == (best[0], best[2])


def test_impressions_are_not_copied_to_each_minute(spark, capsys):
    # Made-up impressions a minute apart: copies for every minute of an hour would make sixty times the rows.
    events = spark.range(600).select("id", F.lit("A").alias("ads_id"), F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    found = attr.last_touch(events, events.where("id % 100 = 0"))
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    assert found.where("impression_id = click_id").count() == found.count() == 6


def test_unmatched_clicks_copy_no_impressions(spark, capsys):
    # Made-up clicks every half hour; impressions at the same times, but only for the first six hours.
    clicks = spark.range(24).select("id", F.lit("A").alias("ads_id"), F.timestamp_seconds(F.col("id") * 1800).alias("ts"))
    found = attr.unmatched_clicks(clicks.where("id < 12"), clicks)
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted(r.click_id for r in found.collect()) == list(range(14, 24))


def test_busy_ad_hour_is_spread(spark):
    # One ad holds all events of one hour; its work must not stay in one task.
    events = spark.range(6_000).select("id", F.lit("A").alias("ads_id"),
                                       F.timestamp_millis(F.col("id") * 600).alias("ts"))
    tasks = attr.impression_outcomes(events, events.where("id % 50 = 0")).select(F.spark_partition_id().alias("p"), "clicked")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = [r["count"] for r in tasks.groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(counts) == 6_000 and len(counts) > 4 and max(counts) < 3_000
