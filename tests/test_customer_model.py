"""The joined customer model, kept current by changes alone, against a full join after every batch."""

from __future__ import annotations

import random

from helpers import multiset, spark_rows
from tidemark import catalog
from tidemark.operators.state import current_state
from tidemark.plans.state import join_addresses
from tidemark.streaming.model import current_model, merge_model_batch

IMAGES = {"customers": "id:long,first_name:string,last_name:string,email:string,phone:string",
          "addresses": "id:long,customer_id:long,street:string,city:string,state:string,zip:string,type:string"}


def changes(spark, rows, table):
    image = f"struct<{IMAGES[table]}>"
    return spark.createDataFrame(rows, f"op string, ts_ms long, ts timestamp, before {image}, after {image}, partition int, offset long")


def change(rng, op, image, offset):
    return op, rng.choice([None, *range(500)]), None, image if op == "d" else None, None if op == "d" else image, 0, offset


def test_model_equals_the_full_join_after_every_batch(spark, scratch):
    rng, people, homes = random.Random(5), [], []
    assert current_model(spark, scratch).count() == 0
    for batch_id in range(6):
        size = (0, 4, 9)[batch_id % 3]
        new_people = [change(rng, rng.choice("ccud"), (rng.randrange(6), f"n{batch_id}-{i}", None, "", "1"), batch_id * 100 + i) for i in range(size)]
        # Addresses move between owners, and some name none or one that never appears.
        new_homes = [change(rng, rng.choice("ccud"), (rng.randrange(8), rng.choice([None, *range(8)]), f"s{batch_id}-{i}", "c", None, "0", "t"),
                            batch_id * 100 + i) for i in range(9 - size)]
        people, homes = people + new_people, homes + new_homes
        repeated = rng.sample(people, min(2, len(people))), rng.sample(homes, min(2, len(homes)))
        for _ in range(1 + batch_id % 2):  # every other batch is repeated
            merge_model_batch(spark, changes(spark, new_people + repeated[0], "customers"), changes(spark, new_homes + repeated[1], "addresses"),
                              scratch, batch_id, buckets=3, most_changes=2)
        whole = join_addresses(current_state(changes(spark, people, "customers"), catalog.CUSTOMERS),
                               current_state(changes(spark, homes, "addresses"), catalog.ADDRESSES))
        assert multiset(spark_rows(current_model(spark, scratch))) == multiset(spark_rows(whole))
