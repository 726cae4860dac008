"""Idempotent table sinks for micro-batches.

Each micro-batch is written below ``<table>/batch_id=<id>`` in overwrite mode,
so a retried batch replaces its own earlier attempt instead of adding rows,
and the commit protocol of the file writer hides half-written attempts.
Readers see the union of all batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import exists, subfolders

BATCH_COLUMN = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    """Where one batch of a table is written."""
    return os.path.join(table_path, f"{BATCH_COLUMN}={int(batch_id)}")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one batch of a table; writing the same batch again replaces it."""
    df.write.mode("overwrite").parquet(batch_path(table_path, batch_id))


def last_batch(spark: SparkSession, table_path: str, before: int | None = None) -> int | None:
    """The latest batch written, or the latest before batch ``before``.

    A stream numbers its batches without gaps, so the one just before is tried
    first; only otherwise are all batches listed.
    """
    if before and exists(spark, batch_path(table_path, before - 1)):
        return before - 1
    names = [name for name in subfolders(spark, table_path) if name.startswith(f"{BATCH_COLUMN}=")]
    return max((n for n in (int(name.split("=")[1]) for name in names) if before is None or n < before), default=None)


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Read every committed batch of a table, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [
            T.StructField(BATCH_COLUMN, T.LongType())]))
    df = reader.option("basePath", table_path).parquet(table_path)
    return df.drop(BATCH_COLUMN)


def fan_out(batch: DataFrame, writers: Sequence[Callable[[DataFrame], None]]) -> None:
    """Run several writers over one batch, computing the batch once.

    The batch is persisted for the duration (spilling to disk if needed, and
    recomputed from its lineage if an executor is lost), then released.
    """
    if len(writers) == 1:
        writers[0](batch)
        return
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in writers:
            write(batch)
    finally:
        batch.unpersist()
