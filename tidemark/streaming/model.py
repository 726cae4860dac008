"""The join of customers and addresses, kept current by their changes alone.

A micro-batch joins only the customers that it concerns, from four tables kept
in buckets (see :mod:`tidemark.streaming.merge`):

    customers   the last change of each customer
    addresses   the last change of each address
    links       the addresses of each customer; one that moved away is marked deleted
    model       the joined rows of each customer, as of the last batch that concerned it

``customers``, ``links`` and ``model`` are dealt to buckets by customer, so a
batch reads the same few buckets of each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.operators.changelog import avro_changes
from tidemark.operators.state import latest_rows
from tidemark.streaming.merge import BUCKETS, MOST_CHANGES, add_rows, merge_batch, read_rows, stored_schema

CUSTOMER_VALUES = ["first_name", "last_name", "email"]
ADDRESS_VALUES = ["street", "city", "state", "zip", "type"]
MODEL = T.StructType([T.StructField("customer_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in CUSTOMER_VALUES],
                      T.StructField("address_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ADDRESS_VALUES]])
STORED_MODEL = T.StructType([*MODEL.fields, T.StructField("_current", T.BooleanType()), T.StructField("_batch", T.LongType())])


def _by_id(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, "id")


def _by_link(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, "link")


def _last_version(rows: DataFrame) -> DataFrame:
    """Of each customer, the rows of the last batch that joined it anew."""
    last = rows.groupBy("customer_id").agg(F.max("_batch").alias("_batch"))
    return rows.join(last, ["customer_id", "_batch"], "left_semi")


def _changed_links(changed: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """For each changed address the link to its owner, and the end of the link to the owner before."""
    ids = changed.select("id")
    now = now.join(ids, "id", "left_semi")
    old = before.join(ids, "id", "left_semi").select("id", F.col("customer_id").alias("old_owner"))
    moved = (now.join(old, "id").where(~F.col("old_owner").eqNullSafe(F.col("customer_id")))
             .withColumns({"customer_id": F.col("old_owner"), "_deleted": F.lit(True)}))
    return (now.unionByName(moved.select(*now.columns)).where(F.col("customer_id").isNotNull())
            .select(F.struct("customer_id", F.col("id").alias("address_id")).alias("link"), *ADDRESS_VALUES, "_order", "_deleted"))


def merge_model_batch(spark: SparkSession, customer_changes: DataFrame, address_changes: DataFrame, folder: str, batch_id: int,
                      buckets: int = BUCKETS, most_changes: int = MOST_CHANGES) -> None:
    """Bring the model from its state after the batch before to that after this one.

    Repeated messages, changes older than those stored, and a repeated batch
    alter nothing.
    """
    sizes = {"buckets": buckets, "most_changes": most_changes}
    people, people_in = merge_batch(spark, customer_changes, catalog.CUSTOMERS, f"{folder}/customers", batch_id, **sizes)
    homes, homes_in = merge_batch(spark, address_changes, catalog.ADDRESSES, f"{folder}/addresses", batch_id, **sizes)

    stored = stored_schema(catalog.ADDRESSES)
    before, now = (read_rows(spark, f"{folder}/addresses", _by_id, stored, before=end, only=homes_in) for end in (batch_id, None))
    links, links_in = add_rows(_changed_links(homes, before, now), f"{folder}/links", batch_id, _by_link, "link.customer_id", **sizes)

    concerned = people.select("id").union(links.select("link.customer_id")).distinct().withColumnRenamed("id", "customer_id")
    touched = {*people_in, *links_in}
    current = (read_rows(spark, f"{folder}/customers", _by_id, stored_schema(catalog.CUSTOMERS), only=touched)
               .where(~F.col("_deleted")).select("id", *CUSTOMER_VALUES))
    owned = (read_rows(spark, f"{folder}/links", _by_link, links.schema, only=touched)
             .where(~F.col("_deleted")).select("link.*", *ADDRESS_VALUES).withColumnRenamed("customer_id", "owner"))
    # A customer that is not current keeps one row that says so.
    joined = (concerned.join(current, F.col("customer_id") == F.col("id"), "left").join(owned, F.col("id") == F.col("owner"), "left")
              .select(*MODEL.names, F.col("id").isNotNull().alias("_current"), F.lit(batch_id).cast("long").alias("_batch")))
    add_rows(joined, f"{folder}/model", batch_id, _last_version, "customer_id", **sizes)


def current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer with each of its current addresses, as of the last batch."""
    return read_rows(spark, f"{folder}/model", _last_version, STORED_MODEL).where("_current").select(*MODEL.names)


def start_model_stream(log_stream: DataFrame, schemas: Callable[[], Mapping[int, str]], customers_topic: str, addresses_topic: str,
                       folder: str, checkpoint: str, buckets: int = BUCKETS, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the model below ``folder`` current with both topics' changes."""
    spark = log_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = schemas()
        changes = [avro_changes(batch, known, row, topic=topic, dedup=False)
                   for topic, row in ((customers_topic, catalog.CUSTOMERS), (addresses_topic, catalog.ADDRESSES))]
        merge_model_batch(spark, *changes, folder, batch_id, buckets)

    return (log_stream.where(F.col("topic").isin(customers_topic, addresses_topic)).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
