"""Typed topic source: read a topic whose values are JSON text with a schema
the caller supplies as a schema document (Spark's JSON form of a struct)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import with_json_record


def schema_from_document(document: dict | str) -> T.StructType:
    """Build a struct type from a schema document (dict or JSON text)."""
    if isinstance(document, str):
        document = json.loads(document)
    schema = T.StructType.fromJson(document)
    if not isinstance(schema, T.StructType):
        raise TypeError("a topic schema document must describe a struct")
    return schema


def read_typed_topic(log: DataFrame, document: dict | str) -> DataFrame:
    """Message position, the key as UTF-8 text, and the declared fields parsed
    from the value (undeclared fields ignored; invalid JSON and values of another
    type give NULLs)."""
    schema = schema_from_document(document)
    parsed = with_json_record(log, F.col("value").cast("string"), schema, "_v")
    return parsed.select("topic", "partition", "offset", "timestamp",
                         F.col("key").cast("string").alias("key_text"), "_v.*")
