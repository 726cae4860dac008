"""Avro bodies read by column: one field of all bodies of a batch at a time.

The bodies lie in one buffer, each with its own read position. A writer schema
is compiled, together with what is wanted of it, into steps that move all
positions at once and return Arrow arrays. Fields that nobody reads are passed
over without building values. What is wanted is a Spark type, with the rules of
:mod:`tidemark.functions.fitting`, or JSON text as of
:func:`tidemark.functions.avro.to_json`.

Arrays, maps and values of logical types raise :class:`NotColumnar`; the reader
of single bodies handles them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.functions.avro import to_json
from tidemark.functions.fitting import _INT_RANGES

JSON = "json"
SKIP = None

Wanted = T.DataType | str | None
Step = Callable[["Bodies", np.ndarray], pa.Array | None]


class NotColumnar(TypeError):
    """The schema, or what is wanted of it, needs the reader of single bodies."""


class Bodies:
    """Bodies ``data[start:end]``, each with a read position; faulty ones are marked ``bad``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.at, self.ends = data, np.minimum(starts, ends).astype(np.int64), ends.astype(np.int64)
        self.bad = starts > ends
        self._counts: dict[str, np.ndarray] = {}

    def advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Positions of values of ``sizes`` bytes, which the bodies then have behind them."""
        at, end = self.at[rows], self.ends[rows]
        fits = (sizes >= 0) & (sizes <= end - at)
        self.bad[rows[~fits]] = True
        self.at[rows] = np.where(fits, at + sizes, end)
        return at

    def bytes_of(self, at: np.ndarray) -> np.ndarray:
        return self.data.take(at, mode="clip") if len(self.data) else np.zeros(at.shape, np.uint8)

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Zig-zag variable-length numbers."""
        value, going = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 70, 7):
            byte = self.bytes_of(self.advance(rows[going], 1))
            value[going] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.bad[rows[going[byte > 1]]] = True
            going = going[(byte > 0x7F) & ~self.bad[rows[going]]]
            if not len(going):
                break
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def floats(self, rows: np.ndarray, size: int) -> np.ndarray:
        at = self.advance(rows, size)
        return self.bytes_of(at[:, None] + np.arange(size)).view(f"<f{size}").ravel().astype(np.float64)

    def holds(self, kind: str, test: Callable[[np.ndarray], np.ndarray], at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which of the slices hold a byte that meets ``test``."""
        if kind not in self._counts:
            self._counts[kind] = np.concatenate([[0], np.cumsum(test(self.data))])
        return self._counts[kind][at + sizes] > self._counts[kind][at]

    def texts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and sizes of strings, checked to be UTF-8."""
        sizes = self.longs(rows)
        at = self.advance(rows, sizes)
        sizes = np.where(self.bad[rows], 0, sizes)
        for i in np.flatnonzero(self.holds("wide", lambda data: data > 0x7F, at, sizes)):
            try:
                self.data[at[i]: at[i] + sizes[i]].tobytes().decode("utf-8")
            except UnicodeDecodeError:
                self.bad[rows[i]], sizes[i] = True, 0
        return at, sizes

    def strings(self, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(sizes)])
        text = self.data[np.arange(ends[-1]) + np.repeat(at - ends[:-1], sizes)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))


def _joined(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _nulls(rows: np.ndarray, wanted: Wanted) -> pa.Array | None:
    if wanted is SKIP:
        return None
    if wanted == JSON:
        return pa.array(["null"], pa.string()).take(pa.array(np.zeros(len(rows), np.int64)))
    return pa.nulls(len(rows), to_arrow_type(wanted))


def _numbers(values: np.ndarray, wanted: Wanted) -> pa.Array | None:
    if wanted == JSON or isinstance(wanted, T.StringType):
        return pa.array(values).cast(pa.string()) if values.dtype == np.int64 else pa.array(map(to_json, values.tolist()), pa.string())
    if isinstance(wanted, (T.DoubleType, T.FloatType)):
        return pa.array(values.astype(np.float64)).cast(to_arrow_type(wanted), safe=False)
    if type(wanted) in _INT_RANGES and values.dtype == np.int64:
        low, high = _INT_RANGES[type(wanted)]
        outside = (values < low) | (values > high - 1)
        return pa.array(np.where(outside, 0, values), mask=outside).cast(to_arrow_type(wanted))
    return None


class _Compiler:
    def __init__(self):
        self.named: dict[str, tuple[dict, str | None]] = {}
        self.open: list[str] = []

    def step(self, schema: Any, wanted: Wanted, space: str | None = None) -> Step:
        if isinstance(schema, list):
            return self._union([self.step(branch, wanted, space) for branch in schema], wanted)
        if isinstance(schema, dict):
            if "logicalType" in schema and wanted is not SKIP:
                raise NotColumnar("logical type")
            kind = schema["type"]
            if kind in ("record", "enum", "fixed"):
                space = schema.get("namespace", space)
                name = schema["name"] if "." in schema["name"] or not space else f"{space}.{schema['name']}"
                space = name.rpartition(".")[0] or space
                self.named[name] = self.named[name.rpartition(".")[2]] = schema, space
                return self._named(schema, name, wanted, space)
            return self.step(kind, wanted, space)
        for name in (f"{space}.{schema}", schema):
            if name in self.named:
                return self._named(self.named[name][0], name, wanted, self.named[name][1])
        if schema not in ("null", "boolean", "int", "long", "float", "double", "string", "bytes"):
            raise NotColumnar(str(schema))
        return self._primitive(schema, wanted)

    def _named(self, schema: dict, name: str, wanted: Wanted, space: str | None) -> Step:
        if schema["type"] == "record":
            short = name.rpartition(".")[2]
            if short in self.open:
                raise NotColumnar("type within itself")
            self.open.append(short)
            step = self._record(schema["fields"], wanted, space)
            self.open.pop()
            return step
        if schema["type"] == "fixed":
            if wanted is not SKIP:
                raise NotColumnar("fixed")
            size = int(schema["size"])

            def skip_fixed(bodies, rows):
                bodies.advance(rows, size)
            return skip_fixed
        symbols = schema["symbols"]
        texts = pa.array([to_json(s) for s in symbols] if wanted == JSON else symbols, pa.string())

        def read_enum(bodies, rows):
            index = bodies.longs(rows)
            outside = (index < 0) | (index >= len(symbols))
            bodies.bad[rows[outside]] = True
            if wanted == JSON or isinstance(wanted, T.StringType):
                return texts.take(pa.array(np.where(outside, 0, index), mask=outside))
            return _nulls(rows, wanted)
        return read_enum

    def _record(self, fields: list[dict], wanted: Wanted, space: str | None) -> Step:
        if isinstance(wanted, T.StructType):
            types = {f.name: f.dataType for f in wanted.fields}
        elif isinstance(wanted, T.StringType):
            return self._record(fields, JSON, space)
        else:
            types = {f["name"]: JSON for f in fields} if wanted == JSON else {}
        steps = [(f["name"], self.step(f["type"], types.get(f["name"], SKIP), space)) for f in fields]

        def read_record(bodies, rows):
            found = {name: step(bodies, rows) for name, step in steps}
            if wanted == JSON:
                parts = [p for name in found for p in (f",{to_json(name)}:", found[name])]
                return _joined("{" + parts[0][1:], *parts[1:], "}") if parts else pa.array(["{}"] * len(rows), pa.string())
            if isinstance(wanted, T.StructType):
                columns = [found[f.name] if f.name in found else _nulls(rows, f.dataType) for f in wanted.fields]
                if not columns:
                    raise NotColumnar("no fields wanted")
                return pa.StructArray.from_arrays(columns, fields=list(to_arrow_type(wanted)))
            return _nulls(rows, wanted)
        return read_record

    def _union(self, steps: list[Step], wanted: Wanted) -> Step:
        def read_union(bodies, rows):
            branch = bodies.longs(rows)
            bodies.bad[rows[(branch < 0) | (branch >= len(steps))]] = True
            order, found = [], []
            for i, step in enumerate(steps):
                mine = np.flatnonzero(branch == i)
                if len(mine):
                    order.append(mine)
                    found.append(step(bodies, rows[mine]))
            if wanted is SKIP:
                return None
            if len(order) == 1 and len(order[0]) == len(rows):
                return found[0]
            place = np.full(len(rows), -1)
            place[np.concatenate(order) if order else []] = np.arange(sum(map(len, order)))
            whole = pa.concat_arrays(found) if found else _nulls(rows, wanted)
            return whole.take(pa.array(np.maximum(place, 0), mask=place < 0))
        return read_union

    def _primitive(self, kind: str, wanted: Wanted) -> Step:
        if kind == "bytes" and wanted is not SKIP:
            raise NotColumnar("bytes")

        def read(bodies, rows):
            found = None
            if kind == "boolean":
                value = bodies.bytes_of(bodies.advance(rows, 1))
                bodies.bad[rows[value > 1]] = True
                if isinstance(wanted, T.BooleanType):
                    found = pa.array(value == 1)
                elif wanted == JSON or isinstance(wanted, T.StringType):
                    found = pa.array(["false", "true"]).take(pa.array(np.minimum(value, 1)))
            elif kind in ("int", "long"):
                value = bodies.longs(rows)
                if kind == "int":
                    bodies.bad[rows[(value < -2**31) | (value >= 2**31)]] = True
                found = _numbers(value, wanted)
            elif kind in ("float", "double"):
                found = _numbers(bodies.floats(rows, 4 if kind == "float" else 8), wanted)
            elif kind == "bytes":
                bodies.advance(rows, bodies.longs(rows))
            elif kind == "string":
                at, sizes = bodies.texts(rows)
                if isinstance(wanted, T.StringType):
                    found = bodies.strings(at, sizes)
                elif wanted == JSON:
                    found = _joined('"', bodies.strings(at, sizes), '"')
                    escaped = bodies.holds("escaped", lambda data: (data < 0x20) | (data == 0x22) | (data == 0x5C), at, sizes)
                    if escaped.any():
                        texts = bodies.strings(at[escaped], sizes[escaped]).to_pylist()
                        found = pc.replace_with_mask(found, pa.array(escaped), pa.array(map(to_json, texts), pa.string()))
            return _nulls(rows, wanted) if found is None else found
        return read


def compile_columns(schema_text: str, wanted: T.StructType | None) -> Callable[..., tuple[pa.Array, np.ndarray]]:
    """Compile writer-schema text into ``read(data, starts, ends) -> (values, bad)``.

    ``values`` has the records fitted to ``wanted``, or as JSON text if that is
    None; those marked ``bad`` do not decode. Raises :class:`NotColumnar` where
    this reader does not apply, invalid schemas included.
    """
    try:
        root = _Compiler().step(json.loads(schema_text), JSON if wanted is None else wanted)
    except (KeyError, TypeError, ValueError, AttributeError, RecursionError) as problem:
        raise NotColumnar(str(problem)) from None

    def read(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        bodies = Bodies(data, starts, ends)
        values = root(bodies, np.arange(len(starts)))
        return values, bodies.bad | (bodies.at != bodies.ends)

    return read
