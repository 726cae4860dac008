"""Fit decoded Avro values to a Spark reader schema, field by field.

The rules are those a JSON reader applies to the same record written as
JSON: fields match by exact name, extra fields are dropped, missing fields
are NULL, a value of the wrong type is NULL while its siblings are kept, and
a number, boolean, object or list read into a string column becomes its JSON
text. Fitting directly saves writing each record as JSON text in Python and
parsing it again on the JVM side.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import types as T

Fitter = Callable[[Any], Any]

_INT_RANGES = {
    T.LongType: (-(1 << 63), 1 << 63),
    T.IntegerType: (-(1 << 31), 1 << 31),
    T.ShortType: (-(1 << 15), 1 << 15),
    T.ByteType: (-(1 << 7), 1 << 7),
}


class UnsupportedReaderType(TypeError):
    """The reader schema uses a type this fitter does not handle."""


def _json_text(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def compile_fitter(dtype: T.DataType) -> Fitter:
    """A function taking a decoded value to the reader type's value (or None)."""
    if isinstance(dtype, T.StructType):
        fields = [(f.name, compile_fitter(f.dataType)) for f in dtype.fields]

        def fit_struct(value):
            if not isinstance(value, dict):
                return None
            return {name: (fit(value[name]) if name in value else None) for name, fit in fields}
        return fit_struct
    if isinstance(dtype, T.StringType):
        def fit_string(value):
            if value is None or isinstance(value, str):
                return value
            return _json_text(value)
        return fit_string
    for kind, (low, high) in _INT_RANGES.items():
        if isinstance(dtype, kind):
            def fit_int(value, low=low, high=high):
                return value if type(value) is int and low <= value < high else None
            return fit_int
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        def fit_float(value):
            if type(value) is float:
                return value
            return float(value) if type(value) is int else None
        return fit_float
    if isinstance(dtype, T.BooleanType):
        return lambda value: value if type(value) is bool else None
    if isinstance(dtype, T.ArrayType):
        fit_item = compile_fitter(dtype.elementType)
        return lambda value: [fit_item(v) for v in value] if isinstance(value, list) else None
    if isinstance(dtype, T.MapType) and isinstance(dtype.keyType, T.StringType):
        fit_value = compile_fitter(dtype.valueType)
        return lambda value: ({k: fit_value(v) for k, v in value.items()}
                              if isinstance(value, dict) else None)
    raise UnsupportedReaderType(f"no direct fitting into {dtype.simpleString()}")


def can_fit(dtype: T.DataType) -> bool:
    try:
        compile_fitter(dtype)
        return True
    except UnsupportedReaderType:
        return False
