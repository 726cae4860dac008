"""Helpers the corpus operators share: written intermediate tables and the
wrapper that runs a per-text Python function inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package, work_path

ASCII_SPACE = " \t\n\x0b\f\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage in a way that survives the loss of any executor, and
    gives Spark the table's true size for planning joins.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_udf(schema: str, make: Callable[[], Callable[[bytes], tuple]]) -> Callable[[Column], Column]:
    """A column function that maps each text to a struct of ``schema``.

    ``make`` runs once per task and returns the function of one text, given as
    UTF-8 bytes; NULL arrives as empty bytes.
    """
    ship_package()
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = make()
        for texts in batches:
            yield pd.DataFrame([of_text(t or b"") for t in texts], columns=names)

    return lambda text: run(text.cast("string").cast("binary"))
