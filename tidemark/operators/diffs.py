"""Column-level differences between the before and after images of updates."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_fields(schema_text: str) -> list[str] | None:
    """Field names of the row record inside an envelope schema (or of the
    schema itself when it is not an envelope); None if the text is no schema."""
    try:
        return _row_fields(json.loads(schema_text))
    except (ValueError, TypeError, AttributeError):
        return None


def _row_fields(schema) -> list[str]:
    fields = {f["name"]: f for f in schema.get("fields", [])} if isinstance(schema, dict) else {}
    if "after" in fields or "before" in fields:
        for name in ("before", "after"):
            branch = fields.get(name, {}).get("type")
            for t in branch if isinstance(branch, list) else [branch]:
                if isinstance(t, dict) and t.get("type") == "record":
                    return [f["name"] for f in t.get("fields", [])]
    return list(fields)


def writer_fields_map(schemas: Mapping[int, str]):
    """A map literal ``schema id -> row field names`` built from the registry."""
    entries = []
    for sid, text in sorted(schemas.items()):
        names = row_fields(text)
        if names is None:
            continue
        entries += [F.lit(int(sid)), F.array(*[F.lit(n) for n in names]).cast("array<string>")]
    return F.create_map(*entries) if entries else F.create_map().cast("map<bigint,array<string>>")


def column_diffs(changes: DataFrame, row_schema: T.StructType, schemas: Mapping[int, str],
                 compare: Sequence[str], key_field: str = "id") -> DataFrame:
    """One row per (message, column) whose before and after values differ
    exactly (NULL differs from a value; two NULLs are equal). A column is
    compared only when the message's writer schema has it."""
    fields = writer_fields_map(schemas)
    cols = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col("before")[c].cast("string").alias("old_value"),
                              F.col("after")[c].cast("string").alias("new_value"))
                     for c in compare])
    exploded = changes.select("partition", "offset", F.col("after")[key_field].alias("id"), "ts",
                              F.try_element_at(fields, F.col("schema_id")).alias("_fields"),
                              F.explode(cols).alias("d"))
    return (exploded.where(F.array_contains(F.col("_fields"), F.col("d.column_name"))
                           & ~F.col("d.old_value").eqNullSafe(F.col("d.new_value")))
            .select("partition", "offset", "id", "d.column_name", "d.old_value", "d.new_value", "ts"))
