"""Schema evolution checks between consecutive versions of a subject.

A new version can read data written with the previous one when every field
of its row record either exists in the previous record with the same name
and type or declares a default, recursively for nested records.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


def _collect_names(schema, named: dict, namespace: str | None = None) -> None:
    """Index named types (record, enum, fixed) by full and short name."""
    if isinstance(schema, list):
        for branch in schema:
            _collect_names(branch, named, namespace)
    elif isinstance(schema, dict):
        kind = schema.get("type")
        if kind in ("record", "error", "enum", "fixed") and isinstance(schema.get("name"), str):
            ns = schema.get("namespace", namespace)
            name = schema["name"]
            full = name if "." in name or not ns else f"{ns}.{name}"
            named[full] = schema
            named.setdefault(full.rsplit(".", 1)[-1], schema)
            namespace = full.rsplit(".", 1)[0] if "." in full else ns
        for field in schema.get("fields", []) if kind in ("record", "error") else []:
            _collect_names(field.get("type"), named, namespace)
        if kind == "array":
            _collect_names(schema.get("items"), named, namespace)
        if kind == "map":
            _collect_names(schema.get("values"), named, namespace)


def _resolve(schema, named: dict):
    if isinstance(schema, str) and schema not in _PRIMITIVES:
        return named.get(schema, schema)
    if isinstance(schema, dict) and schema.get("type") not in (
            "record", "error", "enum", "fixed", "array", "map") and "logicalType" not in schema:
        return _resolve(schema.get("type"), named)
    return schema


def row_record(schema_text: str) -> tuple[dict, dict]:
    """The row record of a schema (inside a change envelope, or the schema itself)."""
    schema = json.loads(schema_text)
    named: dict = {}
    _collect_names(schema, named)
    if isinstance(schema, dict) and schema.get("type") == "record":
        fields = {f["name"]: f for f in schema.get("fields", [])}
        if "before" in fields or "after" in fields:
            for name in ("after", "before"):
                branch = fields.get(name, {}).get("type")
                for t in branch if isinstance(branch, list) else [branch]:
                    t = _resolve(t, named)
                    if isinstance(t, dict) and t.get("type") == "record":
                        return t, named
    return schema, named


def _same_type(a, b, named_a: dict, named_b: dict) -> bool:
    """Whether the new type ``a`` is the old type ``b``; records need only be readable."""
    a, b = _resolve(a, named_a), _resolve(b, named_b)
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_same_type(x, y, named_a, named_b) for x, y in zip(a, b))
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if a.get("type") != b.get("type"):
        return False
    kind = a.get("type")
    if kind in ("record", "error"):
        return _record_readable(a, b, named_a, named_b)
    if kind == "array":
        return _same_type(a.get("items"), b.get("items"), named_a, named_b)
    if kind == "map":
        return _same_type(a.get("values"), b.get("values"), named_a, named_b)
    if kind == "enum":
        return a.get("symbols") == b.get("symbols")
    if kind == "fixed":
        return a.get("size") == b.get("size")
    return a.get("logicalType") == b.get("logicalType")


def _record_readable(new: dict, old: dict, named_new: dict, named_old: dict) -> bool:
    """Every field of ``new`` exists in ``old`` with the same type, or has a default."""
    old_fields = {f["name"]: f for f in old.get("fields", [])}
    for field in new.get("fields", []):
        previous = old_fields.get(field["name"])
        if previous is not None and _same_type(field["type"], previous["type"], named_new, named_old):
            continue
        if "default" in field:
            continue
        return False
    return True


def compare_versions(previous_text: str, new_text: str) -> tuple[bool, list[str], list[str]]:
    """(compatible, added field names, removed field names) of the row records."""
    new, named_new = row_record(new_text)
    old, named_old = row_record(previous_text)
    new_names = {f["name"] for f in new.get("fields", [])}
    old_names = {f["name"] for f in old.get("fields", [])}
    return (_record_readable(new, old, named_new, named_old),
            sorted(new_names - old_names), sorted(old_names - new_names))


_RESULT = T.StructType([
    T.StructField("compatible", T.BooleanType()),
    T.StructField("added_fields", T.ArrayType(T.StringType())),
    T.StructField("removed_fields", T.ArrayType(T.StringType())),
])


@F.pandas_udf(_RESULT)
def _compare_udf(previous: pd.Series, new: pd.Series) -> pd.DataFrame:
    out = [compare_versions(p, n) for p, n in zip(previous, new)]
    return pd.DataFrame({"compatible": [o[0] for o in out], "added_fields": [o[1] for o in out],
                         "removed_fields": [o[2] for o in out]})


def compatibility_report(writer_schemas: DataFrame) -> DataFrame:
    """Per subject and version with a predecessor: compatibility with it and
    the fields added and removed."""
    versions = writer_schemas.select("subject", "version", "schema").dropDuplicates(["subject", "version"])
    w = Window.partitionBy("subject").orderBy("version")
    paired = (versions.withColumn("previous_version", F.lag("version").over(w))
              .withColumn("previous_schema", F.lag("schema").over(w))
              .where(F.col("previous_version").isNotNull()))
    ship_package()
    result = _compare_udf(F.col("previous_schema"), F.col("schema"))
    return paired.select("subject", "version", "previous_version", result.alias("r")).select(
        "subject", "version", "previous_version", "r.compatible", "r.added_fields", "r.removed_fields")
