"""Avro binary reader, written from the public Avro 1.x specification.

A writer schema (JSON text) is compiled once into nested reader functions;
each reads one value from a buffer position and returns it with the next
position. Records become dicts in writer field order, unions their branch's
bare value, bytes and fixed base64 text, decimals their decimal text and
date and timestamp logical types ISO text, so a decoded record can be
written as JSON and fitted to any reader schema by ``from_json``.

This is the one piece of decoding that Spark's built-in expressions cannot
express; it runs inside Arrow-batched tasks (see ``operators.decode``).
"""

from __future__ import annotations

import base64
import datetime as _dt
import decimal
import json
import struct
from collections.abc import Callable
from typing import Any

# Nulls take no bytes, so only this bounds an array of them in a corrupt body.
MAX_NULL_ITEMS = 1 << 20

Reader = Callable[[bytes, int], tuple[Any, int]]

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

_EPOCH_DATE = _dt.date(1970, 1, 1)
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


class AvroDecodeError(ValueError):
    """The body does not decode under the writer schema."""


class AvroSchemaError(ValueError):
    """The schema text is not a valid Avro schema."""


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Zig-zag variable-length long."""
    try:
        b = buf[pos]
    except IndexError:
        raise AvroDecodeError("body ends inside a number") from None
    if b < 0x80:  # one-byte numbers: lengths, union branches, small values
        return (b >> 1) ^ -(b & 1), pos + 1
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise AvroDecodeError("number longer than 10 bytes")
        try:
            b = buf[pos]
        except IndexError:
            raise AvroDecodeError("body ends inside a number") from None
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    value = (n >> 1) ^ -(n & 1)
    if value < -(1 << 63) or value >= (1 << 63):
        raise AvroDecodeError("number out of long range")
    return value, pos


def _read_null(buf, pos):
    return None, pos


def _read_boolean(buf, pos):
    try:
        b = buf[pos]
    except IndexError:
        raise AvroDecodeError("body ends inside a boolean") from None
    if b > 1:
        raise AvroDecodeError("invalid boolean byte")
    return b == 1, pos + 1


def _read_int(buf, pos):
    value, pos = read_long(buf, pos)
    if value < -(1 << 31) or value >= (1 << 31):
        raise AvroDecodeError("number out of int range")
    return value, pos


def _read_float(buf, pos):
    if pos + 4 > len(buf):
        raise AvroDecodeError("body ends inside a float")
    return struct.unpack_from("<f", buf, pos)[0], pos + 4


def _read_double(buf, pos):
    if pos + 8 > len(buf):
        raise AvroDecodeError("body ends inside a double")
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def _read_raw(buf, pos):
    size, pos = read_long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise AvroDecodeError("length past the end of the body")
    return buf[pos:end], end


def _read_bytes(buf, pos):
    raw, pos = _read_raw(buf, pos)
    return base64.b64encode(raw).decode("ascii"), pos


def _read_string(buf, pos):
    raw, pos = _read_raw(buf, pos)
    try:
        return raw.decode("utf-8"), pos
    except UnicodeDecodeError:
        raise AvroDecodeError("string is not UTF-8") from None


_PRIMITIVE_READERS: dict[str, Reader] = {
    "null": _read_null, "boolean": _read_boolean, "int": _read_int,
    "long": read_long, "float": _read_float, "double": _read_double,
    "bytes": _read_bytes, "string": _read_string,
}


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


class _Compiler:
    def __init__(self):
        self.named: dict[str, list] = {}

    def _lookup(self, name: str, namespace: str | None) -> Reader:
        for candidate in (_full_name(name, namespace), name):
            if candidate in self.named:
                cell = self.named[candidate]
                return lambda buf, pos: cell[0](buf, pos)
        raise AvroSchemaError(f"unknown type name {name!r}")

    def _define(self, schema: dict, namespace: str | None) -> tuple[list, str | None]:
        name = schema.get("name")
        if not isinstance(name, str):
            raise AvroSchemaError("named type without a name")
        ns = schema.get("namespace", namespace)
        full = _full_name(name, ns)
        cell: list = [None]
        self.named[full] = cell
        if "." in full:
            self.named.setdefault(full.rsplit(".", 1)[1], cell)
        return cell, full.rsplit(".", 1)[0] if "." in full else ns

    def compile(self, schema: Any, namespace: str | None = None) -> Reader:
        if isinstance(schema, str):
            if schema in _PRIMITIVE_READERS:
                return _PRIMITIVE_READERS[schema]
            return self._lookup(schema, namespace)
        if isinstance(schema, list):
            return self._union(schema, namespace)
        if not isinstance(schema, dict) or "type" not in schema:
            raise AvroSchemaError(f"invalid schema {schema!r}")
        kind = schema["type"]
        logical = schema.get("logicalType")
        if kind == "record" or kind == "error":
            return self._record(schema, namespace)
        if kind == "enum":
            cell, _ = self._define(schema, namespace)
            symbols = list(schema.get("symbols", []))

            def read_enum(buf, pos):
                index, pos = read_long(buf, pos)
                if index < 0 or index >= len(symbols):
                    raise AvroDecodeError("enum index out of range")
                return symbols[index], pos
            cell[0] = read_enum
            return read_enum
        if kind == "fixed":
            cell, _ = self._define(schema, namespace)
            size = int(schema["size"])
            reader = self._fixed(size, logical, schema)
            cell[0] = reader
            return reader
        if kind == "array":
            return self._array(self.compile(schema["items"], namespace))
        if kind == "map":
            return self._map(self.compile(schema["values"], namespace))
        if kind in _PRIMITIVE_READERS:
            return self._logical(_PRIMITIVE_READERS[kind], kind, logical, schema)
        return self.compile(kind, namespace)

    def _record(self, schema: dict, namespace: str | None) -> Reader:
        cell, ns = self._define(schema, namespace)
        fields = []
        for field in schema.get("fields", []):
            fields.append((field["name"], self.compile(field["type"], ns)))
        read_record = _record_reader(fields)
        cell[0] = read_record
        return read_record

    def _union(self, branches: list, namespace: str | None) -> Reader:
        readers = [self.compile(b, namespace) for b in branches]

        count = len(readers)

        def read_union(buf, pos):
            index, pos = read_long(buf, pos)
            if index < 0 or index >= count:
                raise AvroDecodeError("union branch out of range")
            return readers[index](buf, pos)
        return read_union

    def _array(self, item: Reader) -> Reader:
        def read_array(buf, pos):
            out = []
            while True:
                count, pos = read_long(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = read_long(buf, pos)
                if count > (MAX_NULL_ITEMS - len(out) if item is _read_null else len(buf) - pos + 1):
                    raise AvroDecodeError("block count past the end of the body")
                for _ in range(count):
                    value, pos = item(buf, pos)
                    out.append(value)
        return read_array

    def _map(self, value_reader: Reader) -> Reader:
        def read_map(buf, pos):
            out = {}
            while True:
                count, pos = read_long(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = read_long(buf, pos)
                if count > len(buf) - pos:
                    raise AvroDecodeError("block count past the end of the body")
                for _ in range(count):
                    key, pos = _read_string(buf, pos)
                    out[key], pos = value_reader(buf, pos)
        return read_map

    @staticmethod
    def _fixed(size: int, logical: str | None, schema: dict) -> Reader:
        scale = int(schema.get("scale", 0))

        def read_fixed(buf, pos):
            end = pos + size
            if end > len(buf):
                raise AvroDecodeError("body ends inside a fixed value")
            raw = buf[pos:end]
            if logical == "decimal":
                return _decimal_text(raw, scale), end
            return base64.b64encode(raw).decode("ascii"), end
        return read_fixed

    @staticmethod
    def _logical(base: Reader, kind: str, logical: str | None, schema: dict) -> Reader:
        if logical == "decimal" and kind == "bytes":
            scale = int(schema.get("scale", 0))

            def read_decimal(buf, pos):
                raw, pos = _read_raw(buf, pos)
                return _decimal_text(raw, scale), pos
            return read_decimal
        if logical == "date" and kind == "int":
            def read_date(buf, pos):
                days, pos = _read_int(buf, pos)
                try:
                    return (_EPOCH_DATE + _dt.timedelta(days=days)).isoformat(), pos
                except OverflowError:  # outside the years 1 to 9999: the number as captured
                    return days, pos
            return read_date
        if logical in ("timestamp-millis", "timestamp-micros") and kind == "long":
            unit = 1_000 if logical == "timestamp-millis" else 1_000_000

            def read_timestamp(buf, pos):
                n, pos = read_long(buf, pos)
                try:
                    moment = _EPOCH + _dt.timedelta(microseconds=n * (1_000_000 // unit))
                except OverflowError:
                    return n, pos
                return moment.isoformat().replace("+00:00", "Z"), pos
            return read_timestamp
        return base


def _record_reader(fields: list[tuple[str, Reader]]) -> Reader:
    """A reader for one record type, written out field by field.

    The generated function reads the fields in order into locals and builds
    the dict once, which avoids a loop and a dict update per field.
    """
    namespace = {f"r{i}": reader for i, (_, reader) in enumerate(fields)}
    lines = ["def read_record(buf, pos):"]
    lines += [f"    v{i}, pos = r{i}(buf, pos)" for i in range(len(fields))]
    items = ", ".join(f"{json.dumps(name)}: v{i}" for i, (name, _) in enumerate(fields))
    lines.append(f"    return {{{items}}}, pos")
    exec("\n".join(lines), namespace)
    return namespace["read_record"]


def _decimal_text(raw: bytes, scale: int) -> str:
    unscaled = int.from_bytes(raw, "big", signed=True) if raw else 0
    return str(decimal.Decimal(unscaled).scaleb(-scale))


def compile_schema(schema_text: str) -> Callable[[bytes], Any]:
    """Compile writer-schema JSON text into ``read(body) -> value``.

    The body must decode completely: bytes missing or left over raise
    :class:`AvroDecodeError`.
    """
    try:
        schema = json.loads(schema_text)
    except (TypeError, ValueError) as exc:
        raise AvroSchemaError(f"schema is not JSON: {exc}") from None
    try:
        root = _Compiler().compile(schema)
    except (KeyError, TypeError, AttributeError) as exc:
        raise AvroSchemaError(f"not an Avro schema: {exc}") from None

    def read(body: bytes) -> Any:
        try:
            value, pos = root(body, 0)
        except RecursionError:
            raise AvroDecodeError("nesting too deep") from None
        if pos != len(body):
            raise AvroDecodeError("bytes left over after the record")
        return value
    return read


def to_json(value: Any) -> str:
    """JSON text of a decoded value (Unicode kept, compact)."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
