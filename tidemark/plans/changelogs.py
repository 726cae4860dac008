"""Change-log jobs: decode a captured table's topic and append its change log
to ``<table>_cdc``; frames that cannot be decoded go to a quarantine table.

The same batch function runs once over a whole log (batch id 0) or once per
micro-batch from :mod:`tidemark.streaming.changelog`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import catalog
from tidemark.functions.envelope import change_row_columns
from tidemark.operators.changelog import json_envelopes
from tidemark.plans.inputs import PRODUCTS_TOPIC, Inputs, job_folder
from tidemark.sinks.changelog import write_avro_change_log
from tidemark.sinks.tables import read_table, write_batch


def change_log_schema(row_schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("op", T.StringType())] + list(row_schema.fields)
                        + [T.StructField("ts", T.TimestampType())])


def write_json_change_log(log: DataFrame, row_schema: T.StructType, table_path: str,
                          batch_id: int = 0, dedup: bool = True) -> None:
    """Parse one batch of a JSON topic and write its change log."""
    env = json_envelopes(log, row_schema, keep=(), dedup=dedup)
    write_batch(env.select(*change_row_columns("env", row_schema)), table_path, batch_id)


def _avro_table_job(spark: SparkSession, tables_dir: str, table: str, topic: str | None,
                    row_schema: T.StructType, **options) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    folder = job_folder(spark, f"{table}_cdc")
    table_path = os.path.join(folder, f"{table}_cdc")
    write_avro_change_log(inputs.change_frames(), inputs.schema_map(),
                          topic or inputs.topic(table), row_schema, table_path,
                          os.path.join(folder, f"{table}_quarantine"), **options)
    return read_table(spark, table_path, change_log_schema(row_schema))


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers change log (ids as decimal text), written to customers_cdc."""
    return _avro_table_job(spark, tables_dir, "customers", None, catalog.CUSTOMERS_TEXT)


def address_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addresses change log (text columns, zip codes exact), written to addresses_cdc."""
    return _avro_table_job(spark, tables_dir, "addresses", None, catalog.ADDRESSES_TEXT)


def product_change_log(spark: SparkSession, tables_dir: str, topic: str = PRODUCTS_TOPIC,
                       row_schema: T.StructType = catalog.PRODUCTS) -> DataFrame:
    """The same job on a topic and typed row schema given as arguments."""
    return _avro_table_job(spark, tables_dir, "products", topic, row_schema)


def changelog_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers change log with keyed deletes and without tombstones."""
    return _avro_table_job(spark, tables_dir, "customers", None, catalog.CUSTOMERS_TEXT,
                           keyed_deletes=True, drop_tombstones=True)


def _json_table_job(spark: SparkSession, log: DataFrame, table: str,
                    row_schema: T.StructType) -> DataFrame:
    table_path = os.path.join(job_folder(spark, f"{table}_cdc"), f"{table}_cdc")
    write_json_change_log(log, row_schema, table_path)
    return read_table(spark, table_path, change_log_schema(row_schema))


def impression_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The impressions change log parsed from JSON envelopes, written to impressions_cdc."""
    return _json_table_job(spark, Inputs(spark, tables_dir).impression_events(),
                           "impressions", catalog.IMPRESSIONS)


def click_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks change log parsed from JSON envelopes, written to clicks_cdc."""
    return _json_table_job(spark, Inputs(spark, tables_dir).click_events(),
                           "clicks", catalog.CLICKS)
