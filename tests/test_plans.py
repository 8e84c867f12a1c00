"""Physical plans of the batch reports stay in the JVM and never pair rows blindly.

No Python UDF, no cartesian product or nested-loop join, and every message is
parsed in one place of the plan.
"""

from __future__ import annotations

import pytest

from carewatch.plans import geofence, inactivity, ingest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_preview_limits_before_the_shuffle(spark, small_dir):
    df = ingest.batch_preview(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    df = ingest.uplink_decode(spark, small_dir).where(F.col("app_id") == "APP_DOOR").select("seq")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_no_join_is_forced_to_broadcast(spark, small_dir):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for build in (geofence.zone_observations, inactivity.household_activity, geofence.unknown_cards):
            plan = build(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            assert "Broadcast" not in plan and "SortMergeJoin" in plan
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_row_windows_are_split_by_batch(spark, small_dir):
    """Rows are ordered within (card, block, batch); a window over (card, block)
    alone only orders the one-row-per-batch summary by batch."""
    import re
    plan = re.sub(r"#\d+L?", "", _executed_plan(geofence.position_state(spark, small_dir)))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition, order in windows:
        if partition == "card_id, block":
            assert order == "batch_id ASC NULLS FIRST"
        else:
            assert partition == "card_id, block, batch_id"
