"""Read Avro bodies written under one schema as records of another.

Follows the schema resolution of the Avro specification: fields match by name
or reader alias, fields that the writer lacks take the reader's default, fields
that the reader lacks are passed over, numbers are widened, and enum symbols
unknown to the reader become its enum default. Values of logical types are
returned as such, so records fit the Spark type of :func:`spark_type`.

A value that the two schemas cannot agree on makes a body undecodable only
where it occurs: a union may have branches that the reader does not know.
"""

from __future__ import annotations

import decimal
import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import types as T

from tidemark.functions import avro
from tidemark.functions.avro import AvroDecodeError, AvroSchemaError, Reader

WIDENED = {"int": ("long", "float", "double"), "long": ("float", "double"), "float": ("double",),
           "string": ("bytes",), "bytes": ("string",)}
NAMED = ("record", "enum", "fixed")
SPARK_TYPES = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(),
               "double": T.DoubleType(), "string": T.StringType(), "bytes": T.BinaryType(), "enum": T.StringType(),
               "fixed": T.BinaryType()}
MICROS = {"timestamp-millis": 1000, "timestamp-micros": 1}

Node = dict[str, Any]  # a schema whose type names are replaced by the types themselves


def _linked(schema: Any, known: dict[str, Node], space: str | None = None) -> Node:
    if isinstance(schema, list):
        return {"type": "union", "branches": [_linked(branch, known, space) for branch in schema]}
    if isinstance(schema, str):
        if schema in avro.PRIMITIVES:
            return {"type": schema}
        found = known.get(f"{space}.{schema}", known.get(schema))
        if found is None:
            raise AvroSchemaError(f"unknown type name {schema!r}")
        return found
    kind = schema["type"]
    if kind in NAMED:
        name = schema["name"]
        space = name.rpartition(".")[0] or schema.get("namespace", space)
        short = name.rpartition(".")[2]
        node = {**schema, "name": short}
        known[f"{space}.{short}" if space else short] = node
        if kind == "record":
            node["fields"] = [{**field, "type": _linked(field["type"], known, space)} for field in schema["fields"]]
        return node
    if kind in ("array", "map"):
        part = "items" if kind == "array" else "values"
        return {"type": kind, part: _linked(schema[part], known, space)}
    if isinstance(kind, str) and kind in avro.PRIMITIVES:
        return schema
    return _linked(kind, known, space)


def parse_schema(text: str) -> Node:
    try:
        return _linked(json.loads(text), {})
    except (KeyError, TypeError, ValueError, AttributeError) as problem:
        if isinstance(problem, AvroSchemaError):
            raise
        raise AvroSchemaError(f"not an Avro schema: {problem}") from None


def spark_type(node: Node) -> T.DataType:
    """The Spark type of a schema's values. A union may only add null to one other type."""
    kind, logical = node["type"], node.get("logicalType")
    if kind == "union":
        branches = [branch for branch in node["branches"] if branch["type"] != "null"]
        if len(branches) != 1:
            raise AvroSchemaError("a union of several types has no Spark type")
        return spark_type(branches[0])
    if kind == "record":
        return T.StructType([T.StructField(field["name"], spark_type(field["type"])) for field in node["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]))
    if logical == "decimal" and kind in ("bytes", "fixed"):
        return T.DecimalType(node["precision"], node.get("scale", 0))
    if logical == "date" and kind == "int":
        return T.DateType()
    if logical in MICROS and kind == "long":
        return T.TimestampType()
    if kind not in SPARK_TYPES:
        raise AvroSchemaError(f"{kind} has no Spark type")
    return SPARK_TYPES[kind]


def _converter(node: Node) -> Callable[[Any], Any] | None:
    """From a plain value to that of the node's type; None if they are the same."""
    kind, logical = node["type"], node.get("logicalType")
    if logical == "decimal" and kind in ("bytes", "fixed"):
        scale, limit = node.get("scale", 0), 10 ** node["precision"]

        def to_decimal(raw):
            number = int.from_bytes(raw, "big", signed=True)
            digits = tuple(map(int, str(abs(number))))
            # More digits than declared do not fit the column.
            return decimal.Decimal((int(number < 0), digits, -scale)) if abs(number) < limit else None
        return to_decimal
    if logical in MICROS and kind == "long":
        factor = MICROS[logical]
        return lambda n: n * factor if abs(n * factor) < 1 << 63 else None
    if kind in ("float", "double"):
        return float
    return None


def _default(node: Node, value: Any) -> Any:
    """A field's default, given as JSON, as a value of its type."""
    kind = node["type"]
    if kind == "union":
        if value is None:
            return None
        return _default(next(branch for branch in node["branches"] if branch["type"] != "null"), value)
    if kind == "record":
        return {f["name"]: _default(f["type"], value[f["name"]] if f["name"] in value else f["default"]) for f in node["fields"]}
    if kind == "array":
        return [_default(node["items"], item) for item in value]
    if kind == "map":
        return [(key, _default(node["values"], item)) for key, item in value.items()]
    if kind in ("bytes", "fixed"):
        value = value.encode("latin-1")
    convert = _converter(node)
    return convert(value) if convert else value


def _names(node: Node) -> set[str]:
    return {node.get("name"), *(alias.rpartition(".")[2] for alias in node.get("aliases", []))}


class _Resolver:
    def __init__(self):
        self.records: dict[tuple[int, int], list] = {}

    def reader(self, writer: Node, reader: Node) -> Reader:
        kind = writer["type"]
        if kind == "union":
            return self._written_union(writer["branches"], reader)
        if reader["type"] == "union":
            return self._read_union(writer, reader["branches"])
        if kind != reader["type"] and reader["type"] not in WIDENED.get(kind, ()):
            raise AvroSchemaError(f"{kind} cannot be read as {reader['type']}")
        if kind == "record":
            return self._record(writer, reader)
        if kind == "array":
            return avro._Compiler()._array(self.reader(writer["items"], reader["items"]))
        if kind == "map":
            read_map = avro._Compiler()._map(self.reader(writer["values"], reader["values"]))

            def read_entries(buf, pos):
                found, pos = read_map(buf, pos)
                return list(found.items()), pos
            return read_entries
        if kind == "enum":
            return self._enum(writer["symbols"], reader)
        return self._scalar(writer, reader)

    def _written_union(self, branches: list[Node], reader: Node) -> Reader:
        readers, problems = [], []
        for branch in branches:
            try:
                readers.append(self.reader(branch, reader))
            except AvroSchemaError as problem:
                readers.append(None)
                problems.append(problem)
        if len(problems) == len(branches):
            raise problems[0]

        def read(buf, pos):
            branch, pos = avro.read_long(buf, pos)
            if not 0 <= branch < len(readers) or readers[branch] is None:
                raise AvroDecodeError("union branch unknown to the reader")
            return readers[branch](buf, pos)
        return read

    def _read_union(self, writer: Node, branches: list[Node]) -> Reader:
        def distance(branch: Node) -> int:
            same = branch["type"] == writer["type"]
            return 0 if same and ("name" not in writer or writer["name"] in _names(branch)) else 1 if same else 2

        for branch in sorted(branches, key=distance):
            try:
                return self.reader(writer, branch)
            except AvroSchemaError:
                continue
        raise AvroSchemaError(f"no branch of the reader's union takes {writer['type']}")

    def _record(self, writer: Node, reader: Node) -> Reader:
        pair = id(writer), id(reader)
        if pair in self.records:  # a record within itself
            cell = self.records[pair]
            return lambda buf, pos: cell[0](buf, pos)
        cell = self.records[pair] = [None]
        written = {field["name"] for field in writer["fields"]}
        target, defaults = {}, {}
        for field in reader["fields"]:
            source = next((name for name in (field["name"], *field.get("aliases", [])) if name in written), None)
            if source is not None:
                target[source] = field
            elif "default" in field:
                defaults[field["name"]] = _default(field["type"], field["default"])
            else:
                raise AvroSchemaError(f"field {field['name']!r} is not written and has no default")
        steps = [(target[f["name"]]["name"], self.reader(f["type"], target[f["name"]]["type"])) if f["name"] in target
                 else (None, self.reader(f["type"], f["type"])) for f in writer["fields"]]

        def read(buf, pos):
            record = dict(defaults)
            for name, step in steps:
                value, pos = step(buf, pos)
                if name is not None:
                    record[name] = value
            return record, pos
        cell[0] = read
        return read

    @staticmethod
    def _enum(symbols: list[str], reader: Node) -> Reader:
        texts = [symbol if symbol in reader["symbols"] else reader.get("default") for symbol in symbols]

        def read(buf, pos):
            index, pos = avro.read_long(buf, pos)
            if not 0 <= index < len(texts) or texts[index] is None:
                raise AvroDecodeError("enum symbol unknown to the reader")
            return texts[index], pos
        return read

    @staticmethod
    def _scalar(writer: Node, reader: Node) -> Reader:
        if writer["type"] == "fixed":
            size = writer["size"]
            if size != reader["size"]:
                raise AvroSchemaError("fixed values of another size")

            def plain(buf, pos):
                if pos + size > len(buf):
                    raise AvroDecodeError("body ends inside a fixed value")
                return buf[pos:pos + size], pos + size
        elif writer["type"] == "bytes" or reader["type"] == "bytes":
            plain = avro._read_string if reader["type"] == "string" else avro._read_raw
        else:
            plain = avro._PRIMITIVE_READERS[writer["type"]]
        convert = _converter(reader)
        if convert is None:
            return plain

        def read(buf, pos):
            value, pos = plain(buf, pos)
            return convert(value), pos
        return read


def compile_resolved(writer_text: str, reader_text: str) -> Callable[[bytes], Any]:
    """Compile two schemas into ``read(body) -> value`` of the reader's schema.

    Raises :class:`AvroSchemaError` if no body of the writer can be read so.
    The function raises :class:`AvroDecodeError` for a body that does not
    decode completely.
    """
    try:
        root = _Resolver().reader(parse_schema(writer_text), parse_schema(reader_text))
    except (KeyError, TypeError, AttributeError) as problem:
        raise AvroSchemaError(f"not an Avro schema: {problem}") from None

    def read(body: bytes) -> Any:
        try:
            value, pos = root(body, 0)
        except RecursionError:
            raise AvroDecodeError("nesting too deep") from None
        if pos != len(body):
            raise AvroDecodeError("bytes left over after the record")
        return value
    return read
