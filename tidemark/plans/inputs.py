"""Where a deployment's inputs live: one folder holding the message logs and
the small lookup tables as Parquet, named after the table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_path
from tidemark.sources.message_log import read_message_log, topic_of_table
from tidemark.sources.registry import read_writer_schemas, schema_map

# Names of the message-log tables in an input folder, and the topic of the
# products table (captured, though not listed among the captured tables).
AVRO_LOG = "change_frames"
IMPRESSION_LOG = "impression_events"
CLICK_LOG = "click_events"
PRODUCTS_TOPIC = "edge7.storefront.products"


class Inputs:
    """Readers for the tables of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        # Hours and days in every job are UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, name: str) -> str:
        return os.path.join(self.tables_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def log(self, name: str) -> DataFrame:
        return read_message_log(self.spark, self.path(name))

    def change_frames(self) -> DataFrame:
        return self.log(AVRO_LOG)

    def impression_events(self) -> DataFrame:
        return self.log(IMPRESSION_LOG)

    def click_events(self) -> DataFrame:
        return self.log(CLICK_LOG)

    def writer_schemas(self) -> DataFrame:
        return read_writer_schemas(self.spark, self.path("writer_schemas"))

    def schema_map(self) -> dict[int, str]:
        return schema_map(self.writer_schemas())

    def captured_tables(self) -> DataFrame:
        return self.table("captured_tables")

    def topic(self, table_name: str) -> str:
        return topic_of_table(self.captured_tables(), table_name)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared work root."""
    return work_path(spark, "tidemark-jobs", f"{job}-{uuid.uuid4().hex[:12]}")
