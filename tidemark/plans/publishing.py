"""Nightly publishing of the joined customer model, gated by its freshness.

A run rebuilds the model from the messages that had arrived by its instant,
writes it beside the earlier ones and then tests it. Readers follow the record
of the last run, which names the model they may see: a run that fails the test
names the one before, so a model becomes visible as a whole or not at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators import state
from tidemark.operators.quality import freshness_check
from tidemark.plans.inputs import Inputs, job_folder
from tidemark.plans.state import address_changes, customer_changes, join_addresses
from tidemark.sinks.tables import batch_path, read_table, write_batch

MODEL_TABLES = ("customers", "addresses")
NIGHTS = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in range(3, 17)]

RUN_SCHEMA = ("run_at timestamp, customers_lag_minutes double, addresses_lag_minutes double, built_rows bigint, "
              "passed boolean, visible_run timestamp, visible_rows bigint")


def _second(run_at: dt.datetime) -> int:
    return int(run_at.timestamp())


def publish_model(customers: DataFrame, addresses: DataFrame, captured_tables: DataFrame,
                  run_at: dt.datetime, folder: str, before: tuple = (None, None)) -> tuple:
    """Build, test and perhaps publish the model as of ``run_at``.

    ``customers`` and ``addresses`` are change records with their broker
    ``timestamp``. ``before`` is the run and number of rows that readers see so
    far; returns what they see afterwards. Writes the tables ``models``,
    ``freshness`` and ``runs`` below ``folder``; a repeated run replaces its own.
    """
    spark = customers.sparkSession
    arrived = [changes.where(F.col("timestamp") < F.lit(run_at)) for changes in (customers, addresses)]
    model = join_addresses(state.current_state(arrived[0], catalog.CUSTOMERS),
                           state.current_state(arrived[1], catalog.ADDRESSES))
    write_batch(model, f"{folder}/models", _second(run_at))
    built = visible_model(spark, folder, run_at).count()

    latest = [changes.agg(F.max("ts").alias("latest_ts")).select(F.lit(name).alias("model_table"), "latest_ts")
              for name, changes in zip(MODEL_TABLES, arrived)]
    listed = captured_tables.where(F.col("table_name").isin(*MODEL_TABLES))
    by_topic = (latest[0].union(latest[1]).join(listed, F.col("model_table") == F.col("table_name"))
                .select("topic", "latest_ts"))
    write_batch(freshness_check(listed, by_topic, run_at).withColumn("run_at", F.lit(run_at)),
                f"{folder}/freshness", _second(run_at))
    tests = {r.table_name: r for r in read_table(spark, f"{folder}/freshness").where(F.col("run_at") == F.lit(run_at)).collect()}
    passed = all(name in tests and tests[name].passed for name in MODEL_TABLES)
    seen = (run_at, built) if passed else before
    lags = [tests[name].lag_minutes if name in tests else None for name in MODEL_TABLES]
    write_batch(spark.createDataFrame([(run_at, *lags, built, passed, *seen)], RUN_SCHEMA), f"{folder}/runs", _second(run_at))
    return seen


def visible_model(spark: SparkSession, folder: str, run: dt.datetime) -> DataFrame:
    """The model that the run at ``run`` built."""
    return spark.read.parquet(batch_path(f"{folder}/models", _second(run)))


def nightly_model_publish(spark: SparkSession, tables_dir: str, nights: Sequence[dt.datetime] = NIGHTS) -> DataFrame:
    """One row per nightly run: lags, rows built, whether it passed, and what readers see after it."""
    inputs = Inputs(spark, tables_dir)
    folder = job_folder(spark, "customer_model")
    changes = []
    # Decoded once for all nights.
    for name, decoded in zip(MODEL_TABLES, (customer_changes(inputs, dedup=False), address_changes(inputs, dedup=False))):
        decoded.write.parquet(f"{folder}/changes/{name}")
        changes.append(spark.read.schema(decoded.schema).parquet(f"{folder}/changes/{name}"))
    seen = (None, None)
    for run_at in sorted(nights):
        seen = publish_model(*changes, inputs.captured_tables(), run_at, folder, seen)
    return read_table(spark, f"{folder}/runs").select(*[part.split()[0] for part in RUN_SCHEMA.split(", ")])
