"""State tables kept by daily upserts equal one aggregate over the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from carewatch.operators import geofence as g, inactivity as ia
from carewatch.plans import geofence, inactivity
from carewatch.plans.state_tables import upserted_by_day

TICKS = ia.TickRange()
LAST_TICK = TICKS.start + 3 * 24 - 1


def _rows(df):
    return df.columns, Counter(map(tuple, df.collect()))


def test_positions(spark, tables_dir, tmp_path):
    positions = geofence.position_state(spark, tables_dir).where(F.col("batch_id") <= LAST_TICK * 6 + 5)
    table = upserted_by_day(g.empty_position_table(spark), positions, "batch_id", g.BATCH_SECONDS,
                            g.merge_position_table, str(tmp_path))
    assert _rows(table.drop("last_batch_id")) == _rows(g.latest_positions(positions))


def test_households(spark, tables_dir, tmp_path):
    timeline = inactivity._timeline(spark, tables_dir).where(F.col("tick") <= LAST_TICK)
    seed = timeline.select("household").distinct()
    table = upserted_by_day(ia.seed_household_state(seed, TICKS), ia.activity_counters(timeline), "tick",
                            TICKS.interval_s, lambda t, day: ia.merge_household_state(t, day, TICKS), str(tmp_path))
    assert _rows(table) == _rows(ia.household_state(timeline, TICKS))
