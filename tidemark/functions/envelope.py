"""Change envelopes: ``op, ts_ms, before, after`` around a table's row schema.

Decoded Avro records and JSON messages are both fitted to a reader envelope
with ``from_json``: fields match by exact name, extra fields are dropped,
missing ones are NULL, a value of the wrong type is NULL while the other
fields are kept, and text that is not JSON gives NULL everywhere. A number read
into a text column is of the wrong type in a JSON message, unless the reader
asks for the whole row as text; in a decoded Avro record it keeps its digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text in single quotes is not JSON, although Spark reads it by default.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Largest epoch-millisecond value a Spark timestamp can hold.
_MAX_MILLIS = 9_223_372_036_854_775


def envelope_schema(row_schema: T.StructType) -> T.StructType:
    """Wrap a row schema as a change envelope."""
    return T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("before", row_schema),
        T.StructField("after", row_schema),
    ])


def parse_envelope(text: Column | str, row_schema: T.StructType) -> Column:
    """Parse JSON text into the envelope of ``row_schema``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, envelope_schema(row_schema), STRICT_JSON)


def is_json(value: str) -> Column:
    """Whether a binary column holds one JSON value in UTF-8, and nothing after it."""
    text = F.col(value).cast("string")
    # Text after the value would break the array or add an element.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    whole = F.try_variant_get(listed, "$[1]", "int").isNotNull() & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.coalesce(F.is_valid_utf8(text) & whole, F.lit(False))


def _texts_as(schema: T.DataType, text: T.DataType) -> T.DataType:
    """``schema`` with ``text`` for every string type in it."""
    if isinstance(schema, T.StringType):
        return text
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _texts_as(f.dataType, text)) for f in schema.fields])
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(_texts_as(schema.elementType, text))
    if isinstance(schema, T.MapType):
        return T.MapType(schema.keyType, _texts_as(schema.valueType, text))
    return schema


def _texts_of(value: Column, schema: T.DataType) -> Column:
    """Turn the variants that :func:`_texts_as` put for texts into strings;
    one that holds anything but a string is NULL."""
    if isinstance(schema, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(schema, T.StructType):
        return F.when(value.isNotNull(), F.struct(
            *[_texts_of(value[f.name], f.dataType).alias(f.name) for f in schema.fields]))
    if isinstance(schema, T.ArrayType):
        return F.transform(value, lambda x: _texts_of(x, schema.elementType))
    if isinstance(schema, T.MapType):
        return F.transform_values(value, lambda _, x: _texts_of(x, schema.valueType))
    return value


def with_json_record(df: DataFrame, text: Column, schema: T.StructType, name: str,
                     exact_types: bool = True) -> DataFrame:
    """Add ``name``: the JSON object in ``text``, read strictly as ``schema``.

    The text stands in an array before an empty object: whatever follows the
    first JSON value then breaks the array or changes its length, and the
    record is NULL. Text columns are read as variants, which keep the type the
    message gave them, and are NULL unless that is a string; without
    ``exact_types`` they take the JSON text of any value.
    """
    listed = F.concat(F.lit("["), text, F.lit(",{}]"))
    read_as = _texts_as(schema, T.VariantType()) if exact_types else schema
    raw = F.from_json(listed, T.ArrayType(read_as), STRICT_JSON)
    first = F.when(F.size("_raw") == 2, F.get("_raw", F.lit(0)))
    return (df.select("*", parsed_once(raw).alias("_raw"))
            .select(*df.columns, parsed_once(first).alias("_record"))
            .select(*df.columns, (_texts_of(F.col("_record"), schema) if exact_types
                                  else F.col("_record")).alias(name)))


def parsed_once(envelope: Column) -> Column:
    """The parsed envelope as a generated column (``explode`` of a one-element
    array). Filters on its fields then stay above the generator instead of
    being pushed into the parser, which would parse each record once per
    filtered field."""
    return F.explode(F.array(envelope))


def millis_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no floating point)."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.when(F.abs(col) <= F.lit(_MAX_MILLIS), F.timestamp_millis(col))


def row_image(envelope: Column | str, keyed_deletes: bool = False) -> Column:
    """The after image; with keyed deletes a 'd' carries its before image."""
    env = F.col(envelope) if isinstance(envelope, str) else envelope
    if not keyed_deletes:
        return env["after"]
    return F.when(env["op"] == "d", env["before"]).otherwise(env["after"])


def change_row_columns(envelope: Column | str, row_schema: T.StructType,
                       keyed_deletes: bool = False) -> list[Column]:
    """``op``, each row column, and ``ts`` -- one change-log row per envelope."""
    env = F.col(envelope) if isinstance(envelope, str) else envelope
    image = row_image(env, keyed_deletes)
    return ([env["op"].alias("op")]
            + [image[f.name].alias(f.name) for f in row_schema.fields]
            + [millis_to_timestamp(env["ts_ms"]).alias("ts")])


def string_row_schema(*names: str) -> T.StructType:
    """A row schema of string columns, the change log's default reading."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
