"""Day-by-day table size from a change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.state import LIVE_OPS, change_order


def daily_live_counts(spark: SparkSession, keyed_changes: DataFrame,
                      first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per calendar day: live keys after the day's changes, and keys changed that day.

    ``keyed_changes`` has ``key, op, ts_ms, ts, partition, offset``. Changes
    before ``first_day`` are folded into the state the first day starts from.
    """
    timed = keyed_changes.where(F.col("ts_ms").isNotNull() & F.col("key").isNotNull())
    before_start = F.date_sub(F.lit(first_day), 1)
    day = F.greatest(F.to_date("ts"), before_start)
    per_day = (timed.where(F.to_date("ts") <= F.lit(last_day))
               .withColumn("day", day)
               .groupBy("key", "day")
               .agg(F.max_by(F.col("op"), change_order()).alias("last_op")))
    live = F.col("last_op").isin(*LIVE_OPS)
    w = Window.partitionBy("key").orderBy("day")
    moves = per_day.select(
        "day",
        (live.cast("int") - F.coalesce(F.lag(live, 1).over(w), F.lit(False)).cast("int")).alias("delta"))
    net = moves.groupBy("day").agg(F.sum("delta").alias("net"), F.count(F.lit(1)).alias("changed"))
    calendar = spark.sql(
        f"SELECT explode(sequence(date_sub(DATE'{first_day.isoformat()}', 1), "
        f"DATE'{last_day.isoformat()}', INTERVAL 1 DAY)) AS day")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``net`` has one row per calendar day at most: a size fixed by the dates.
    out = (calendar.join(F.broadcast(net), "day", "left")
           .select("day",
                   F.sum(F.coalesce("net", F.lit(0))).over(running).cast("bigint").alias("live_customers"),
                   F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed_customers")))
    return out.where(F.col("day") >= F.lit(first_day))
