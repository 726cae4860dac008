"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import contextlib
import io

from tidemark.plans import changelogs, decoding


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_one_python_step_and_pushed_topic_filter(spark, small_dir):
    from tidemark import catalog
    from tidemark.operators.changelog import avro_change_log
    from tidemark.plans.inputs import Inputs
    inputs = Inputs(spark, small_dir)
    df = avro_change_log(inputs.change_frames(), inputs.schema_map(), "edge7.storefront.customers",
                         catalog.CUSTOMERS_TEXT)
    plan = _plan(df)
    assert plan.count("MapInArrow") == 2  # the node in the tree and its details
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,edge7.storefront.customers)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_registry_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(decoding.schema_resolve(spark, small_dir))


def test_change_log_job_reads_back_its_table(spark, small_dir):
    plan = _plan(changelogs.customer_change_log(spark, small_dir))
    assert "customers_cdc" in plan and "MapInArrow" not in plan
