"""Writer-schema registry listing: ``id, subject, version, schema``.

A frame names its writer schema by id; the same id may be listed under
several subjects (all key schemas share one), always with the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.resolution import parse_schema, spark_type

# A registry holds one entry per subject version; these bounds keep the
# listing that is broadcast to every executor small whatever the log size.
MAX_REGISTRY_ENTRIES = 100_000
MAX_REGISTRY_BYTES = 64 * 1024 * 1024


def read_writer_schemas(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("subject").cast("string").alias("subject"),
        F.col("version").cast("int").alias("version"),
        F.col("schema").cast("string").alias("schema"))


def schemas_by_id(writer_schemas: DataFrame) -> DataFrame:
    """One row per schema id (any subject's text serves: they are equal)."""
    return (writer_schemas.where(F.col("id").isNotNull() & F.col("schema").isNotNull())
            .groupBy("id").agg(F.min("schema").alias("schema")))


def schema_map(writer_schemas: DataFrame,
               max_entries: int = MAX_REGISTRY_ENTRIES) -> dict[int, str]:
    """The registry as ``{id: schema text}`` for shipping to decoding tasks.

    Its size is checked first: the registry grows with schema versions, not
    with data, and must stay far below ``max_entries``.
    """
    # The listing is small and fixed, so it is fetched as it is (no shuffle to
    # group it) and reduced to one text per id here.
    rows = (writer_schemas.where(F.col("id").isNotNull() & F.col("schema").isNotNull())
            .select("id", "schema").limit(max_entries + 1).collect())
    by_id: dict[int, str] = {}
    for r in rows:
        sid = int(r["id"])
        by_id[sid] = min(by_id.get(sid, r["schema"]), r["schema"])
    if len(rows) > max_entries or sum(len(t) for t in by_id.values()) > MAX_REGISTRY_BYTES:
        raise ValueError(f"writer-schema registry exceeds {max_entries} entries or "
                         f"{MAX_REGISTRY_BYTES} bytes")
    return by_id


def newest_schema(writer_schemas: DataFrame, subject: str) -> str:
    """The schema text of a subject's greatest version."""
    newest = writer_schemas.where(F.col("subject") == subject).orderBy(F.desc("version")).select("schema").first()
    if newest is None:
        raise LookupError(f"no schema is registered for {subject!r}")
    return newest["schema"]


def row_schema_of(envelope_schema: str) -> T.StructType:
    """The columns of the table that a change envelope's Avro schema describes."""
    return spark_type(parse_schema(envelope_schema))["after"].dataType


def bounded_registry(writer_schemas: DataFrame, max_entries: int = MAX_REGISTRY_ENTRIES) -> DataFrame:
    """The registry listing, broadcast for joins once its size is checked."""
    if writer_schemas.limit(max_entries + 1).count() > max_entries:
        raise ValueError(f"writer-schema registry exceeds {max_entries} entries")
    return F.broadcast(writer_schemas)
