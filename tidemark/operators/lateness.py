"""Late arrivals measured against the greatest change time already seen.

For each message, ``seen_max`` is the greatest change time ``ts`` among the
same input's messages with a strictly earlier broker timestamp. It is a
running maximum along broker time, computed without a global sort: within
each broker minute by a window, and across minutes from one pre-aggregated
row per minute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.attribution import HORIZON, attribute_clicks

# How late the attribution stream lets the rows of each input be.
LATENESS = {"impressions": dt.timedelta(hours=2), "clicks": dt.timedelta(hours=3)}


def with_seen_max(df: DataFrame, group: str = "input", arrival: str = "timestamp",
                  ts: str = "ts") -> DataFrame:
    minute = F.date_trunc("minute", F.col(arrival))
    data = df.withColumn("_minute", minute).withColumn("_arr_us", F.unix_micros(F.col(arrival)))
    within = Window.partitionBy(group, "_minute").orderBy("_arr_us").rangeBetween(
        Window.unboundedPreceding, -1)
    data = data.withColumn("_in_minute", F.max(ts).over(within))
    per_minute = data.groupBy(group, "_minute").agg(F.max(ts).alias("_minute_max"))
    earlier = Window.partitionBy(group).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    per_minute = per_minute.select(group, "_minute", F.max("_minute_max").over(earlier).alias("_before"))
    joined = data.join(per_minute, [group, "_minute"], "left")
    return (joined.withColumn("seen_max", F.greatest("_in_minute", "_before"))
            .drop("_minute", "_arr_us", "_in_minute", "_before"))


def lateness_report(df: DataFrame) -> DataFrame:
    """``df``: input, timestamp (broker), ts (change time), lateness_us.
    Per input and arrival hour: messages, late messages, worst lag in seconds."""
    seen = with_seen_max(df)
    behind_us = F.unix_micros("seen_max") - F.unix_micros("ts")
    late = F.col("seen_max").isNotNull() & (behind_us > F.col("lateness_us"))
    return (seen.groupBy("input", F.date_trunc("hour", "timestamp").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(late, F.lit(1))).alias("late_messages"),
                 (F.max(behind_us) / F.lit(1e6)).alias("max_behind_s")))


def late_events(events: DataFrame, lateness: Mapping[str, dt.timedelta] = LATENESS, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Impressions and clicks that arrive behind the watermark of their join.

    ``events``: input ('impressions' or 'clicks'), partition, offset, timestamp
    (broker), id, ads_id, ts. The watermark at a message is the least over both
    inputs of the greatest ``ts`` that arrived before it less the input's
    ``lateness``; there is none until both have arrived. Returns the late
    messages with ``watermark`` and ``matches``: how many distinct events of
    the other input they would have been joined to.
    """
    seen = events.withColumn("all", F.lit(1))
    for name, delay in lateness.items():
        own = F.when(F.col("input") == name, F.col("ts") - F.lit(delay))
        seen = with_seen_max(seen.withColumn("limit", own), "all", ts="limit").withColumnRenamed("seen_max", name).drop("limit")
    both = F.greatest(*[F.col(name).isNull() for name in lateness])
    late = (seen.withColumn("watermark", F.when(~both, F.least(*lateness))).where("ts < watermark")
            .select("input", "partition", "offset", "id", "ads_id", "ts", "watermark"))
    # A click matches impressions from an horizon before it on, as an impression there would match clicks.
    since = {"impressions": F.col("ts"), "clicks": F.col("ts") - F.lit(horizon)}
    parts = []
    for name, other in (("impressions", "clicks"), ("clicks", "impressions")):
        rows = late.where(F.col("input") == name).select(F.struct("*").alias("late"), "id", "ads_id", since[name].alias("ts"))
        found = attribute_clicks(rows, events.where(F.col("input") == other), horizon)
        parts.append(found.groupBy("late").agg(F.count("click_ts").alias("matches")).select("late.*", "matches"))
    return parts[0].unionByName(parts[1])
