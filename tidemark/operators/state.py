"""Table state from change logs: current state, state as of an instant,
validity history, and merging change batches into a keyed table.

Messages are ordered per key by ``ts_ms`` (a NULL time is older than any
time), then Kafka partition, then offset. The latest message per key is
found with ``max_by``, which aggregates partially before the shuffle, so a
key with millions of changes sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequence import with_neighbour

LIVE_OPS = ("c", "r", "u")


def change_order(ts_ms: str = "ts_ms", partition: str = "partition",
                 offset: str = "offset") -> Column:
    """Order key of a change: NULL ts_ms first, then ts_ms, partition, offset."""
    return F.struct(F.col(ts_ms).isNotNull().alias("has_ts"), F.col(ts_ms).alias("ts_ms"),
                    F.col(partition).alias("partition"), F.col(offset).alias("offset"))


def keyed_changes(changes: DataFrame, key_field: str = "id") -> DataFrame:
    """Add ``key`` (the after image's key, or the before image's for a delete)
    and ``image`` (the after image, or the before image for a delete)."""
    deleted = F.col("op") == "d"
    image = F.when(deleted, F.col("before")).otherwise(F.col("after"))
    return changes.withColumn("image", image).withColumn("key", F.col("image")[key_field])


def latest_per_key(changes: DataFrame, columns: Sequence[str], order: Column | None = None,
                   key: str = "key") -> DataFrame:
    """One row per key: the listed columns of its latest change."""
    order = order if order is not None else change_order()
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    # Changes without a key are dropped after the aggregation, through an
    # aggregate flag: a filter on the key itself would be pushed into the
    # parse of every record and parse it twice.
    return (changes.groupBy(key).agg(F.max_by(packed, order).alias("_last"),
                                     F.max(F.col(key).isNotNull()).alias("_keyed"))
            .where(F.col("_keyed"))
            .select(key, "_last.*"))


def current_state(changes: DataFrame, row_schema: T.StructType, key_field: str = "id",
                  order: Column | None = None) -> DataFrame:
    """The latest image per key, with keys whose latest change is a delete removed.

    ``changes`` are decoded change records (``op, ts_ms, ts, before, after``
    plus position); tombstones and undecodable frames must be excluded.
    """
    keyed = keyed_changes(changes, key_field)
    latest = latest_per_key(keyed, ["op", "image", "ts"], order)
    return (latest.where(F.col("op").isin(*LIVE_OPS))
            .select(*[F.col("image")[f.name].alias(f.name) for f in row_schema.fields], "ts"))


def state_as_of(changes: DataFrame, row_schema: T.StructType, as_of, key_field: str = "id") -> DataFrame:
    """The table as it stood at ``as_of`` (inclusive); changes without a time are left out."""
    visible = changes.where(F.col("ts_ms").isNotNull() & (F.col("ts") <= F.lit(as_of).cast("timestamp")))
    return current_state(visible, row_schema, key_field)


def validity_history(changes: DataFrame, row_schema: T.StructType, key_field: str = "id",
                     bucket_seconds: int = 3_600) -> DataFrame:
    """One row per version: the image of each create, read or update, valid
    from its time until the next change of the same key (any op).

    Changes without a time are left out; changes equal in key, op, time and
    image count once. The next change is found per ``(key, hour)`` and across
    hour edges (see :mod:`tidemark.operators.sequence`), so a key with a very
    long history is spread over many tasks.
    """
    keyed = keyed_changes(changes.where(F.col("ts_ms").isNotNull()), key_field)
    keyed = keyed.where(F.col("key").isNotNull())
    # Repeated captures of the same change count once; keep the first position.
    first_pos = F.min(F.struct(F.col("partition"), F.col("offset"))).alias("_pos")
    distinct = (keyed.groupBy("key", "op", "ts_ms", "ts", "image").agg(first_pos)
                .select("key", "op", "ts_ms", "ts", "image", "_pos.partition", "_pos.offset"))
    order = [F.col("ts_ms"), F.col("partition"), F.col("offset")]
    bucket = F.floor(F.col("ts_ms") / F.lit(bucket_seconds * 1000))
    linked = with_neighbour(distinct, ["key"], order, bucket, ["ts"], "next", "next_")
    return (linked.where(F.col("op").isin(*LIVE_OPS))
            .select(*[F.col("image")[f.name].alias(f.name) for f in row_schema.fields],
                    F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"),
                    F.col("next_ts").isNull().alias("is_current")))


# Columns of a stored keyed table besides the row image: the order key of the
# change that produced the row and whether that change was a delete.
MERGE_META = ("_order", "_deleted")


def merge_changes(target: DataFrame | None, changes: DataFrame, row_schema: T.StructType,
                  key_field: str = "id", order: Column | None = None) -> DataFrame:
    """Merge a batch of changes into a stored keyed table.

    The stored table keeps, per key, the image of the latest change applied so
    far, its order key and a delete flag (a deleted key is remembered so that
    an older change arriving later cannot bring it back). A change older than
    the stored row changes nothing. The visible table is
    ``merged.where(~_deleted)``.
    """
    keyed = keyed_changes(changes, key_field).where(F.col("key").isNotNull())
    order = order if order is not None else change_order()
    incoming = keyed.select(
        F.col("key"), F.col("image"), F.col("ts"), order.alias("_order"),
        (F.col("op") == "d").alias("_deleted"))
    rows = incoming.select(*[F.col("image")[f.name].alias(f.name) for f in row_schema.fields], "ts", *MERGE_META)
    return latest_rows(rows if target is None else rows.unionByName(target), key_field)


def latest_rows(rows: DataFrame, key_field: str = "id") -> DataFrame:
    """Of the rows that a keyed table stored for each key, the one of the latest change."""
    return (rows.groupBy(F.col(key_field).alias("_key")).agg(F.max_by(F.struct(*rows.columns), F.col("_order")).alias("_row"))
            .select("_row.*"))


def net_changes(changes: DataFrame, row_schema: T.StructType, first_day, last_day,
                key_field: str = "id") -> DataFrame:
    """Per day and key, the net 'insert', 'update' or 'delete' of the table.

    Compares the table at the end of each UTC day with the day before; changes
    undone within the day give no row. Row columns are those after the change,
    of a delete those before it. Changes without a time are left out.
    """
    keyed = keyed_changes(changes.where(F.col("ts_ms").isNotNull()), key_field)
    start = F.date_sub(F.lit(first_day), 1)
    # What came before the first day is one state, so a key has a row a day at most.
    per_day = (keyed.where(F.to_date("ts") <= F.lit(last_day))
               .groupBy("key", F.greatest(F.to_date("ts"), start).alias("day"))
               .agg(F.max_by(F.struct("op", "image"), change_order()).alias("last"))
               .where(F.col("key").isNotNull())
               .select("key", "day", F.when(F.col("last.op").isin(*LIVE_OPS), F.col("last.image")).alias("new")))
    old = F.lag("new").over(Window.partitionBy("key").orderBy("day"))
    change = (F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete"))
              .otherwise(F.lit("update")))
    image = F.coalesce("new", "old")
    return (per_day.withColumn("old", old)
            .where((F.col("day") >= F.lit(first_day)) & ~F.col("old").eqNullSafe(F.col("new")))
            .select("day", F.col("key").alias(key_field), change.alias("change"),
                    *[image[f.name].alias(f.name) for f in row_schema.fields if f.name != key_field]))
