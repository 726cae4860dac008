"""Find the fields and types in topics of JSON text that no registry describes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package
from tidemark.sources.message_log import distinct_messages

KINDS = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", dict: "object", list: "array"}
SPARK_TYPES = {"boolean": T.BooleanType(), "integer": T.LongType(), "number": T.DoubleType()}
MOST_GROUPS = 50_000  # counts that a task holds before it hands them on
MOST_PATHS = 10_000  # in a schema document

FOUND = "topic string, path string, json_type string, messages long, first_seen timestamp, last_seen timestamp"


class _Members(dict):
    """An object's members; ``pairs`` also has those that a later one of the same name replaced."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_decoder() -> json.JSONDecoder:
    """A strict decoder. Of numbers it only tells whether they are whole."""
    return json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)


def fields_of(value: bytes, decoder: json.JSONDecoder) -> set[tuple[str, str]]:
    """Each path and type in a JSON text; none if it is not valid UTF-8 JSON."""
    try:
        waiting = [("", decoder.decode(value.decode("utf-8")))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, part = waiting.pop()
        if path:
            found.add((path, "object" if isinstance(part, dict) else KINDS[type(part)]))
        if isinstance(part, dict):
            waiting += [(f"{path}.{name}" if path else name, member) for name, member in part.pairs]
        elif isinstance(part, list):
            waiting += [(f"{path}[]", item) for item in part]
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return {(path.encode("utf-8", "replace").decode("utf-8"), kind) for path, kind in found}


def json_fields(log: DataFrame) -> DataFrame:
    """One row per topic, path and JSON type: in how many messages it occurs, and when first and last.

    Paths join member names by '.', and elements of an array stand under its
    path and '[]'. A message counts once, however often it is in the log. Tasks
    count before the shuffle, so a busy topic sends few rows.
    """
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str, str], list] = {}
        decoder = json_decoder()

        def counted() -> pa.RecordBatch:
            columns = [*zip(*counts)], [*zip(*counts.values())]
            kinds = [pa.string()] * 3 + [pa.int64()] + [pa.timestamp("us", "UTC")] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[0] + columns[1], kinds)],
                                              names=["topic", "path", "json_type", "messages", "first_seen", "last_seen"])

        for batch in batches:
            times = batch.column(2).cast(pa.int64()).to_pylist()
            for topic, value, time in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), times):
                for path, kind in fields_of(value, decoder):
                    seen = counts.setdefault((topic, path, kind), [0, time, time])
                    seen[0] += 1
                    seen[1], seen[2] = min(seen[1], time), max(seen[2], time)
            if len(counts) > MOST_GROUPS:
                yield counted()
                counts.clear()
        if counts:
            yield counted()

    messages = distinct_messages(log.where(F.col("value").isNotNull())).select("topic", "value", "timestamp")
    return (messages.mapInArrow(count, FOUND).groupBy("topic", "path", "json_type")
            .agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


def schema_document(fields: DataFrame, topic: str) -> str:
    """A schema document of a topic for :func:`tidemark.sources.typed_topic.read_typed_topic`.

    Each field has the type that most messages give it, and is text where there
    is none. Of names that differ only in case, the most frequent is kept.
    """
    rows = fields.where(F.col("topic") == topic).select("path", "json_type", "messages").limit(MOST_PATHS * len(KINDS) + 1).collect()
    counts: dict[str, Counter] = {"": Counter(object=1)}
    for row in rows:
        counts.setdefault(row.path, Counter())[row.json_type] += row.messages
    if len(counts) > MOST_PATHS:
        raise ValueError(f"topic {topic!r} has more than {MOST_PATHS} paths; its objects are no records")

    members: dict[str, list[tuple[str, str]]] = {}
    for path in counts.keys() - {""}:
        if path.endswith("[]"):
            continue
        # Names may hold dots: the parent is the longest path before one that is an object.
        ends = [i for i, letter in enumerate(path) if letter == "."]
        parent = next((path[:i] for i in reversed(ends) if counts.get(path[:i], {}).get("object")), "")
        members.setdefault(parent, []).append((path[len(parent) + 1:] if parent else path, path))

    def type_of(path: str) -> T.DataType:
        kinds = Counter({kind: n for kind, n in counts.get(path, {}).items() if kind != "null"})
        if kinds["number"]:  # whole numbers fit among fractions
            kinds["number"] += kinds.pop("integer", 0)
        kind = max(sorted(kinds), key=kinds.get, default="string")
        if kind == "array":
            return T.ArrayType(type_of(f"{path}[]"))
        if kind == "object" and path in members:
            names: dict[str, tuple[str, str]] = {}
            for name, member in sorted(members[path], key=lambda m: (-sum(counts[m[1]].values()), m)):
                names.setdefault(name.lower(), (name, member))
            return T.StructType([T.StructField(name, type_of(member)) for name, member in sorted(names.values())])
        return SPARK_TYPES.get(kind, T.StringType())

    root = type_of("")
    return (root if isinstance(root, T.StructType) else T.StructType([])).json()
