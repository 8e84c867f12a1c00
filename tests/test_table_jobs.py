"""Live jobs on state tables equal the batch jobs, wherever the trigger cuts the log.

Messages, devices and households of the small logs are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carewatch import schemas
from carewatch.operators import deliveries, geofence as g, inactivity as ia, registry
from carewatch.plans import geofence
from carewatch.plans.inputs import inputs
from carewatch.sources import lists
from carewatch.sources.versions import read_latest
from carewatch.streaming import table_jobs as tj

UTC = dt.timezone.utc
# A message without content: it only tells that time has passed.
SILENT = None


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_seen_positions_are_kept_as_spans(spark):
    def at(*positions):
        return spark.createDataFrame([(p, f"m{p}") for p in positions], "seq long, text string")
    border = 1 << deliveries.BLOCK_BITS
    seen = deliveries.with_positions(deliveries.no_spans(spark), at(0, 1, 2, 5, 6, border - 1, border))
    assert _rows(seen) == Counter([(0, 0, 2), (0, 5, 6), (0, border - 1, border - 1), (1, border, border)])
    assert {r.seq for r in deliveries.unseen(at(2, 3, 4, 7, border, border + 1), seen).collect()} == {3, 4, 7, border + 1}
    assert _rows(deliveries.with_positions(seen, at(3, 4))).keys() == {(0, 0, 6), (0, border - 1, border - 1), (1, border, border)}


def test_published_lists_hold_from_their_time(spark, tmp_path):
    def lines(text):
        return spark.createDataFrame([(1, "mc", text)], schemas.DEVICE_LINES)
    folder = str(tmp_path / "devices")
    for since, text in ((1000, "d,old"), (7200, "d,new"), (7200, "d,newer"), (9000, "d,last")):
        lists.publish(lines(text), folder, since)
    found = lists.periods(0, 3, 3600, lists.published(spark, folder, registry.device_registry))
    assert [(lo, hi, r.first().household) for lo, hi, (r,) in found] == [(0, 1, "old"), (2, 2, "newer"), (3, 3, "last")]
    with pytest.raises(FileNotFoundError):
        lists.published(spark, str(tmp_path / "none"), registry.device_registry)(0, 1)


def test_geofence_alarms_do_not_depend_on_the_trigger(spark, small_dir, tmp_path):
    """The log is cut inside arrival batches, and messages of the first part come again at the end."""
    src = inputs(spark, small_dir)
    job = tj.geofence_job(spark, str(tmp_path), lists.unchanged(src.cards), lists.unchanged(src.gateways))
    cuts = ["2026-03-02", "2026-03-09T10:03:07", "2026-03-09T10:04:30", "2026-04-01"]
    for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
        job(src.uplinks.where(F.col("arrival_ts").between(start, end)), n)
    job(src.uplinks.where(F.col("arrival_ts") < cuts[1]), 3)
    job(spark.createDataFrame([(-1, dt.datetime(2026, 4, 2, tzinfo=UTC), None, SILENT)], schemas.UPLINKS), 4)
    assert _rows(job.written("alarms")) == _rows(geofence.geofence_alarms(spark, small_dir))

    accepted = g.geofence_pipeline(src.decoded, src.cards, src.gateways)["positions"].select("seq", "card_id").distinct()
    ignored = job.written("ignored").cache()
    pairs = _rows(ignored.select("seq", "card_id")) + _rows(accepted)
    assert pairs == _rows(g.card_sightings(src.decoded).select("seq", "card_id").distinct())
    late = geofence.late_observations(spark, small_dir).select("seq", "card_id").distinct().join(accepted, ["seq", "card_id"], "left_anti")
    assert _rows(ignored.where("reason = 'late'").select("seq", "card_id")) == _rows(late)
    everything = g.geofence_pipeline(src.decoded, src.cards, src.gateways)["positions"]
    assert _rows(job.known()[0]) == _rows(g.merge_position_table(g.empty_position_table(spark), everything))


def test_households_that_join_or_leave_while_the_job_runs(spark, tmp_path):
    """An hour is a tick. 'new' joins on the second day and never reports, 'gone' leaves then, 'busy' always reports."""
    ticks = ia.TickRange(start=492336, end=492336 + 95)
    begin, folder = ticks.start * 3600, str(tmp_path / "devices")

    def publish(day, *households):
        lines = [(n, "mc", f"d-{name},{name}") for n, name in enumerate(households)]
        lists.publish(spark.createDataFrame(lines, schemas.DEVICE_LINES), folder, begin + day * 86400)

    def day(n):
        rows = [(n * 24 + h, dt.datetime.fromtimestamp(begin + (n * 24 + h) * 3600 + 5, tz=UTC), None,
                 json.dumps({"deveui": "d-busy", "appId": "APP_DOOR"})) for h in range(24)]
        return spark.createDataFrame(rows, schemas.UPLINKS)

    job = tj.inactivity_job(spark, str(tmp_path / "job"), lists.published(spark, folder, registry.device_registry), ticks)
    log = str(tmp_path / "log")
    publish(0, "busy", "gone", "silent")
    day(0).write.parquet(log)
    query = job.run(spark.readStream.schema(schemas.UPLINKS).parquet(log), str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
        publish(1, "busy", "silent", "new")
        for n in (1, 2, 3, 4):
            day(n).write.mode("append").parquet(log)
            query.processAllAvailable()
    finally:
        query.stop()
    alarms = {(r.household, r.tick - ticks.start) for r in job.written("alarms").collect()}
    assert alarms == {("silent", t) for t in range(27, 96, 3)} | {("new", t) for t in range(51, 96, 3)}
    counts = {r.tick - ticks.start: r.n_alarms for r in job.written("counts").collect()}
    assert counts == {t: sum(tick == t for _, tick in alarms) for t in range(96)}
    assert [(r.household, r.last_active_tick - ticks.start, r.mc_total) for r in tj.live_households(job, ticks).collect()] == [("busy", 95, 96)]

    before = _rows(job.written("alarms"))
    job(day(4), int(job.runs()[-1]))  # the last micro-batch again, as after a failure
    assert _rows(job.written("alarms")) == before


def test_live_households_need_no_table_on_all_executors(spark, tmp_path):
    """Small tables, which Spark would send through the driver in every micro-batch if it could."""
    ticks = ia.TickRange()
    devices = spark.range(9).selectExpr("id AS line_id", "concat('mc-', id) AS device_id", "concat('h', id) AS household", "'mc' AS sensor_type")
    job = tj.inactivity_job(spark, str(tmp_path), lists.unchanged(devices), ticks)
    messages = spark.range(9).selectExpr("id AS seq", f"timestamp_seconds({ticks.start * 3600}) AS arrival_ts", "concat('mc-', id) AS device_id",
                                         "'APP_DOOR' AS app_id")
    for table in ("households", "alarms"):
        plan = job.step(messages, job.start, ticks.start, ticks.start)[table]._jdf.queryExecution().sparkPlan().toString()
        assert "Join" in plan and "Broadcast" not in plan


def test_messages_of_other_jobs_are_kept_unparsed(spark, tmp_path):
    """They tell the time and their log position, but the job needs nothing of their text."""
    job = tj.geofence_job(spark, str(tmp_path), lists.unchanged(None), lists.unchanged(None))
    job = dataclasses.replace(job, last=-1)
    texts = [json.dumps({"deveui": "d", "appId": app, "dataDecode": {"type": g.POSITION_TYPE}}, ensure_ascii=False)
             for app in ("APP_METER", "APP_FENCE")]
    job(spark.createDataFrame([(n, dt.datetime(2026, 3, 2, tzinfo=UTC), None, text) for n, text in enumerate(texts)], schemas.UPLINKS), 0)
    inbox = read_latest(spark, f"{tmp_path}/runs/{job.runs()[0]}/inbox")
    assert {(r.seq, r.reason, r.device_id) for r in inbox.collect()} == {(0, "null", None), (1, None, "d")}
