"""Jobs that rebuild captured tables from their change logs and check them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators import state
from tidemark.operators.changelog import avro_changes, json_changes
from tidemark.operators.lost import unexplained_changes
from tidemark.operators.reconcile import differing_rows
from tidemark.plans.inputs import Inputs, job_folder

CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "email", "phone", "ts"]


def customer_changes(inputs: Inputs, dedup: bool = True) -> DataFrame:
    """Decodable customers messages as change records (typed reader schema).

    Jobs whose result repeated reads of a message cannot change leave them in
    (``dedup=False``), which saves a shuffle of all payloads.
    """
    return avro_changes(inputs.change_frames(), inputs.schema_map(), catalog.CUSTOMERS,
                        topic=inputs.topic("customers"), dedup=dedup)


def address_changes(inputs: Inputs, dedup: bool = True) -> DataFrame:
    return avro_changes(inputs.change_frames(), inputs.schema_map(), catalog.ADDRESSES,
                        topic=inputs.topic("addresses"), dedup=dedup)


def current_state_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers: latest image per id, deleted ids removed."""
    return state.current_state(customer_changes(Inputs(spark, tables_dir), dedup=False), catalog.CUSTOMERS)


def current_state_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current addresses: latest image per id, deleted ids removed."""
    return state.current_state(address_changes(Inputs(spark, tables_dir), dedup=False), catalog.ADDRESSES)


def join_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each of ``customers`` with each of its ``addresses`` (left join)."""
    c = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email")
    a = addresses.select(F.col("id").alias("address_id"), F.col("customer_id").alias("a_customer_id"),
                         "street", "city", "state", "zip", "type")
    return c.join(a, c["customer_id"] == a["a_customer_id"], "left").drop("a_customer_id")


def customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current customer with each of its current addresses (left join)."""
    return join_addresses(current_state_customers(spark, tables_dir), current_state_addresses(spark, tables_dir))


def customer_state_as_of(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers as they stood at ``as_of`` (inclusive)."""
    return state.state_as_of(customer_changes(Inputs(spark, tables_dir), dedup=False), catalog.CUSTOMERS, as_of)


def customer_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validity interval per customer version."""
    return state.validity_history(customer_changes(Inputs(spark, tables_dir), dedup=False), catalog.CUSTOMERS)


def orphan_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current addresses whose customer is not current: 'deleted' if the
    customer was ever captured, else 'never_seen'."""
    inputs = Inputs(spark, tables_dir)
    changes = state.keyed_changes(customer_changes(inputs))
    # Every captured customer id, with whether it is current, in one aggregation.
    latest = state.latest_per_key(changes, ["op"])
    known = latest.select(F.col("key").alias("known_id"),
                          F.col("op").isin(*state.LIVE_OPS).alias("is_current"))
    addresses = state.current_state(address_changes(inputs, dedup=False), catalog.ADDRESSES)
    joined = addresses.join(known, addresses["customer_id"] == known["known_id"], "left")
    return (joined.where(F.col("is_current").isNull() | ~F.col("is_current"))
            .select(F.col("id").alias("address_id"), "customer_id",
                    F.when(F.col("known_id").isNotNull(), F.lit("deleted"))
                    .otherwise(F.lit("never_seen")).alias("reason")))


def key_resurrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids deleted and later created again."""
    changes = state.keyed_changes(customer_changes(Inputs(spark, tables_dir)))
    changes = changes.where(F.col("ts_ms").isNotNull() & F.col("key").isNotNull())
    order = state.change_order()
    deletes = (changes.where(F.col("op") == "d").groupBy("key")
               .agg(F.min_by(F.struct(order.alias("o"), F.col("ts").alias("ts")), order).alias("_d"),
                    F.count(F.lit(1)).alias("deletes"))
               .select("key", F.col("_d.o").alias("_del_order"),
                       F.col("_d.ts").alias("first_delete_ts"), "deletes"))
    creates = changes.where(F.col("op").isin("c", "r")).select(
        "key", order.alias("_order"), "ts")
    later = creates.join(deletes, "key").where(F.col("_order") > F.col("_del_order"))
    recreated = later.groupBy("key").agg(
        F.min_by(F.col("ts"), F.col("_order")).alias("recreate_ts"),
        F.first("first_delete_ts").alias("first_delete_ts"), F.first("deletes").alias("deletes"))
    return recreated.select(F.col("key").alias("id"), "first_delete_ts", "recreate_ts", "deletes")


def keys_without_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows whose history starts with an update or delete."""
    inputs = Inputs(spark, tables_dir)
    parts = []
    for table, changes in (("customers", customer_changes(inputs)),
                           ("addresses", address_changes(inputs))):
        keyed = state.keyed_changes(changes).where(F.col("key").isNotNull())
        first = keyed.groupBy("key").agg(
            F.min_by(F.struct("op", "ts"), state.change_order()).alias("_f"),
            F.count(F.lit(1)).alias("messages"))
        parts.append(first.select(F.lit(table).alias("table_name"), F.col("key").alias("id"),
                                  F.col("_f.op").alias("first_op"), F.col("_f.ts").alias("first_ts"),
                                  "messages"))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("first_op").isin("u", "d"))


def update_column_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer update, each column whose value changed, old and new."""
    from tidemark.operators.diffs import column_diffs
    inputs = Inputs(spark, tables_dir)
    changes = customer_changes(inputs).where(F.col("op") == "u")
    return column_diffs(changes, catalog.CUSTOMERS, inputs.schema_map(),
                        compare=["first_name", "last_name", "email", "phone"])


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers sharing an email once case and surrounding white space are ignored."""
    current = current_state_customers(spark, tables_dir)
    key = F.lower(F.regexp_replace("email", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    keyed = current.select(key.alias("email_key"), "id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("customers") >= 2))


# Allowed address types.
ADDRESS_TYPES = ("delivery", "invoice", "pickup")


def address_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current addresses breaking the zip, state or type format rules."""
    addresses = current_state_addresses(spark, tables_dir)
    rules = [
        ("zip", F.col("zip"), F.col("zip").rlike(r"\A[0-9]{5}\z")),
        ("state", F.col("state"), F.col("state").rlike(r"\A[A-Z]{2}\z")),
        ("type", F.col("type"), F.col("type").isin(*ADDRESS_TYPES)),
    ]
    checks = F.array(*[F.struct(F.lit(name).alias("rule"), value.alias("value"),
                                F.coalesce(ok, F.lit(False)).alias("ok"))
                       for name, value, ok in rules])
    return (addresses.select(F.col("id").alias("address_id"), F.explode(checks).alias("c"))
            .where(~F.col("c.ok"))
            .select("address_id", F.col("c.rule").alias("rule"), F.col("c.value").alias("value")))


def incremental_state_merge(spark: SparkSession, tables_dir: str,
                            first_day: dt.date = dt.date(2026, 3, 2),
                            last_day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """Size of the customers table after each day's changes are applied.

    Each id's state after day D is its state after day D-1 changed by its
    last change on D; the table size therefore moves by the net number of
    ids that became live or were deleted that day. Per id only its days with
    changes are kept (one pre-aggregated row per id and day), and the daily
    net moves are summed along the calendar.
    """
    from tidemark.operators.daily import daily_live_counts
    changes = state.keyed_changes(customer_changes(Inputs(spark, tables_dir)))
    return daily_live_counts(spark, changes, first_day, last_day)


def address_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validity interval per address version, like the customers history."""
    return state.validity_history(address_changes(Inputs(spark, tables_dir), dedup=False), catalog.ADDRESSES)


def customer_net_changes(spark: SparkSession, tables_dir: str,
                         first_day: dt.date = dt.date(2026, 3, 2),
                         last_day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """Net inserts, updates and deletes of customers per day, for a warehouse
    that loads once a day."""
    return state.net_changes(customer_changes(Inputs(spark, tables_dir), dedup=False), catalog.CUSTOMERS,
                             first_day, last_day)


def lost_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes of customers and addresses whose before image no
    captured change produced, which proves that an earlier change was lost."""
    inputs = Inputs(spark, tables_dir)
    schemas = inputs.schema_map()
    parts = [unexplained_changes(changes, row, schemas).select(F.lit(table).alias("table_name"), "*")
             for table, changes, row in (("customers", customer_changes(inputs), catalog.CUSTOMERS),
                                         ("addresses", address_changes(inputs), catalog.ADDRESSES))]
    return parts[0].unionByName(parts[1]).select("table_name", "partition", "offset", "id", "op", "ts")


def forget_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers and addresses change logs written anew, without the
    personal data of customers whose latest change is a delete.

    Every message keeps its row. Where the customer is gone, all of
    ``row_values`` are NULL, in earlier messages and in addresses that still
    exist as well.
    """
    inputs = Inputs(spark, tables_dir)
    latest = state.latest_per_key(state.keyed_changes(customer_changes(inputs, dedup=False)), ["op"])
    gone = latest.where(F.col("op") == "d").select(F.col("key").alias("gone_id"))
    folder = job_folder(spark, "forget_deleted_customers")
    for table, changes, owner, values in (
            ("customers", customer_changes(inputs), "id", ["first_name", "last_name", "email", "phone"]),
            ("addresses", address_changes(inputs), "customer_id", ["street", "city", "state", "zip", "type"])):
        log = state.keyed_changes(changes).select(
            "partition", "offset", "op", F.col("image.id").alias("id"), F.col("image")[owner].alias("customer_id"),
            F.array(*[F.col("image")[v] for v in values]).alias("row_values"), "ts")
        erased = F.col("gone_id").isNotNull()
        kept = F.when(erased, F.array(*[F.lit(None).cast("string") for _ in values])).otherwise(F.col("row_values"))
        (log.join(gone, log["customer_id"] == gone["gone_id"], "left")
         .select("partition", "offset", "op", "id", "customer_id", kept.alias("row_values"), "ts", erased.alias("erased"))
         .write.parquet(f"{folder}/table_name={table}"))
    return spark.read.parquet(folder).select("table_name", "partition", "offset", "op", "id", "customer_id",
                                             "row_values", "ts", "erased")


def impressions_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on which a warehouse's copy of the impressions disagrees with the captured changes."""
    inputs = Inputs(spark, tables_dir)
    changes = state.keyed_changes(json_changes(inputs.impression_events(), catalog.IMPRESSIONS, dedup=False))
    latest = state.latest_per_key(changes, ["op", "image"])
    expected = latest.where(~F.col("op").eqNullSafe("d")).select("image.*")
    return differing_rows(expected, inputs.table("impressions_copy"), "id", ["ads_id", "user_id", "placement", "created_at"])


def address_history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer version with the addresses valid when it began; one row
    with NULL address columns where there was none."""
    customers = customer_scd2_history(spark, tables_dir).drop("is_current").withColumnRenamed("id", "customer_id")
    values = ["street", "city", "state", "zip", "type"]
    addresses = address_scd2_history(spark, tables_dir).select(
        F.col("id").alias("address_id"), F.col("customer_id").alias("owner"), *values,
        F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
    valid = ((F.col("customer_id") == F.col("owner")) & (F.col("since") <= F.col("valid_from"))
             & (F.col("until").isNull() | (F.col("until") > F.col("valid_from"))))
    return customers.join(addresses, valid, "left").drop("owner", "since", "until")
