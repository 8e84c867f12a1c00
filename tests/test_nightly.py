"""Nightly runs that go on from stored state equal one run over all their days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carewatch import schemas
from carewatch.operators import geofence as g, inactivity as ia
from carewatch.plans import nightly
from carewatch.plans.inputs import inputs
from carewatch.sources.versions import read_latest, write_version

DAYS = [dt.date(2026, 3, 2) + dt.timedelta(days=n) for n in range(3)]


def _rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_a_run_does_not_skip_an_unfinished_one(spark, small_dir, tmp_path):
    src, store = inputs(spark, small_dir), str(tmp_path / "store")
    messages = nightly.messages_by_day(spark, src.decoded.limit(0), str(tmp_path / "messages"))
    write_version(g.empty_position_table(spark), f"{store}/{DAYS[0]}/positions")
    with pytest.raises(FileNotFoundError):
        nightly.run_day(src, messages, store, DAYS[1])


def test_households_follow_the_device_lists(spark, tmp_path):
    """'new' is listed from the second day on and never reports; 'gone' is listed on the first day only. Both are made up."""
    ticks, store = ia.TickRange(end=ia.TickRange().start + 95), str(tmp_path / "store")
    messages = spark.createDataFrame([], "day date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DECODED))
    for n, day in enumerate([*DAYS, DAYS[-1] + dt.timedelta(days=1)]):
        folder = str(tmp_path / f"tables-{n}")
        spark.createDataFrame([(1, "mc", "d1,silent"), (2, "mc", "d2,new" if n else "d2,gone")],
                              schemas.DEVICE_LINES).write.parquet(f"{folder}/device_lines.parquet")
        for table in ("card_lines", "gateway_lines"):
            spark.createDataFrame([], schemas.REGISTRY_LINES).write.parquet(f"{folder}/{table}.parquet")
        nightly.run_day(inputs(spark, folder), messages, store, day, ticks)
    days = [*DAYS, DAYS[-1] + dt.timedelta(days=1)]
    got = {(r.extend["address"], r.alarm_time // 3_600_000 - 1 - ticks.start)
           for day in days for r in read_latest(spark, f"{store}/{day}/alarms").collect()}
    assert got == {("silent", t) for t in range(27, 96, 3)} | {("new", t) for t in range(51, 96, 3)}


def test_messages_are_decoded_once_for_all_days(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def decoded(seq):
        calls.add(1)
        return str(seq)

    rows = spark.range(1000, numPartitions=4).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 300).alias("arrival_ts"), F.udf(decoded, "string")("id").alias("text"))
    assert nightly.messages_by_day(spark, rows, str(tmp_path / "days")).count() == 1000
    assert calls.value == 1000
