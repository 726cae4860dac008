"""Data-quality checks: freshness and column profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def freshness_check(captured_tables: DataFrame, latest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per captured table: latest change time of its topic, lag behind
    ``as_of`` in minutes, and pass/fail against the table's limit (a table
    without messages fails). ``latest`` has ``topic, latest_ts``."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    lag = (F.unix_millis(as_of_ts) - F.unix_millis("latest_ts")) / F.lit(60_000.0)
    joined = captured_tables.select("table_name", "topic", "max_age_minutes").join(latest, "topic", "left")
    return joined.select(
        "table_name", "latest_ts", lag.alias("lag_minutes"), "max_age_minutes",
        (F.col("latest_ts").isNotNull() & (lag <= F.col("max_age_minutes"))).alias("passed"))


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows, NULLs, blank strings (empty or only ASCII spaces) and exact
    distinct values per column. Columns are unpivoted into (column, value)
    pairs; distinct values are counted after a per-(column, value)
    pre-aggregation."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (F.rtrim(F.col("value")) == F.lit(""))
    return (per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name",
                F.col("rows").cast("bigint"), F.col("null_count").cast("bigint"),
                F.col("blank_count").cast("bigint"), F.col("distinct_count").cast("bigint")))
