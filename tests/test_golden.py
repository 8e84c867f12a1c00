"""Hand-built cases for the boundaries of each rule.

All ids, texts and readings below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carewatch import schemas
from carewatch.operators import decode, geofence as g, inactivity as ia, registry

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _uplinks(spark, values):
    rows = [(i, BASE + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.UPLINKS)


def test_reject_reasons(spark):
    values = [
        None, "", "ping", '{"deveui":"a1","appId":"APP_DOOR"', '[{"deveui":"a1","appId":"APP_DOOR"}]', "NaN",
        "{'deveui':'a1','appId':'APP_DOOR'}", '{deveui:"a1",appId:"APP_DOOR"}', '{"appId":"APP_DOOR"}',
        '{"deveui":null,"appId":"APP_DOOR"}', '{"deveui":"a1","appid":"APP_DOOR"}', '{"deveui":"a1","appId":null}',
        '{"deveui":"a1","appId":"APP_DOOR"} trailing', '{"deveui":"a1","appId":"APP_DOOR",}', '"text"', "12",
        '{"deveui":"A1","appId":"APP_DOOR"}',
    ]
    got = {r.seq: r.reason for r in decode.rejected_messages(_uplinks(spark, values)).collect()}
    assert got == {0: "null", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_object", 5: "not_json",
                   6: "not_json", 7: "not_json", 8: "no_deveui", 9: "no_deveui", 10: "no_appid", 11: "no_appid",
                   12: "not_json", 13: "not_json", 14: "not_object", 15: "not_object"}
    decoded = decode.decoded_messages(_uplinks(spark, values)).collect()
    assert [(r.seq, r.device_id) for r in decoded] == [(16, "a1")]


def test_decoded_fields(spark):
    values = [
        '{"deveui":12,"appId":"APP_FENCE","timestamp":"2026-03-02T00:00:01.999Z",'
        '"dataDecode":{"type":"定位","values":{"ids":[1,"x",null,"x"]}}}',
        '{"deveui":"GW1","appId":"APP_FENCE","dataDecode":"{\\"type\\":\\"定位\\"}"}',
        '{"deveui":"gw1","appId":"APP_FENCE","dataDecode":{"values":{"ids":"1000000001"}}}',
        '{"deveui":"gw1","appId":"APP_FENCE","deveui":"gw2","dataDecode":{"type":"心跳","values":{"ids":[]}}}',
    ]
    rows = {r.seq: r for r in decode.decoded_messages(_uplinks(spark, values)).collect()}
    assert rows[0].device_id == "12" and rows[0].card_ids == ["1", "x", None, "x"]
    assert rows[0].device_time == "2026-03-02T00:00:01.999Z" and rows[0].msg_type == "定位"
    assert rows[1].device_id == "gw1" and rows[1].msg_type is None and rows[1].card_ids is None
    assert rows[2].msg_type is None and rows[2].card_ids is None
    assert rows[3].device_id == "gw2" and rows[3].card_ids == []


def test_replayed_positions_collapse(spark):
    row = (7, BASE, None, '{"deveui":"a1","appId":"APP_DOOR"}')
    bad = (8, BASE, None, "ping")
    df = spark.createDataFrame([row, row, row, bad, bad], schemas.UPLINKS)
    assert decode.decoded_messages(df).count() == 1
    assert decode.rejected_messages(df).count() == 1


def test_attributes(spark):
    values = ['{"deveui":"a1","appId":"APP_DOOR","b":null,"c":{"x":[1, 2]},"n":1.50,"t":true}']
    got = {r.attr_key: r.attr_value for r in decode.message_attributes(_uplinks(spark, values)).collect()}
    assert got == {"deveui": "a1", "appId": "APP_DOOR", "c": '{"x":[1,2]}', "n": "1.5", "t": "true"}


def test_registry_lines(spark):
    lines = spark.createDataFrame(
        [(1, "mc", "a"), (2, "mc", "a,"), (3, "mc", "a,,"), (4, "mc", "a,b,c"), (5, "mc", "a,,c"),
         (6, "hw", ""), (7, "hw", "deveui,name"), (8, "hw", ",")], schemas.DEVICE_LINES)
    got = sorted(tuple(r) for r in registry.device_registry(lines).collect())
    assert got == [(4, "a", "b", "mc"), (5, "a", "", "mc"), (7, "deveui", "name", "hw")]
    cards = spark.createDataFrame(
        [(1, "id,class"), (2, "c1,x"), (3, "c1, 0"), (4, "c1,0"), (5, "c2,+1,"), (6, "c3,2"),
         (7, "c4,99999999999"), (8, "c5")], schemas.REGISTRY_LINES)
    got = sorted(tuple(r) for r in registry.card_registry(cards).collect())
    assert got == [(4, "c1", 0), (5, "c2", 1), (6, "c3", 2)]
    rejects = {(r.line_id, r.reason) for r in registry.registry_rejects(None, cards, None).collect()}
    assert rejects == {(1, "bad_integer"), (2, "bad_integer"), (3, "bad_integer"), (7, "bad_integer"),
                       (8, "too_few_fields")}


def test_device_time_rules(spark):
    texts = ["2026-03-02T08:00:01.999Z", None, "2026-03-02T08:00:01Z", "2026-03-02T08:00:01.123456Z",
             "2026-02-30T08:00:01.000Z", "2026-03-02T24:00:00.000Z", "2026-03-02T08:00:01.000Zextra"]
    from carewatch.functions.timecols import device_time_reason, device_timestamp, whole_seconds
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(device_time_reason(F.col("t")).alias("r"),
                     F.date_format(whole_seconds(device_timestamp(F.col("t"))), "yyyy-MM-dd HH:mm:ss").alias("s")
                     ).collect()
    assert [r.r for r in rows] == [None, "missing", "format", "format", "calendar", "calendar", "format"]
    assert rows[0].s == "2026-03-02 08:00:01"


def _sightings(spark, batches):
    """One positioning message per 'second@gateway', batch by batch, in arrival order."""
    rows, seq = [], 0
    for batch_id, sightings in enumerate(batches):
        for i, item in enumerate(sightings):
            second, gateway = item.split("@")
            arrival = dt.datetime.fromtimestamp(batch_id * 600 + i, tz=UTC)
            device_time = (BASE + dt.timedelta(seconds=int(second))).strftime("%Y-%m-%dT%H:%M:%S.250Z")
            rows.append((seq, arrival, gateway, "APP_FENCE", "定位", device_time, ["c1"]))
            seq += 1
    return spark.createDataFrame(rows, schemas.DECODED)


def _fence_registries(spark):
    cards = registry.card_registry(spark.createDataFrame([(1, "c1,0"), (2, "c2,1")], schemas.REGISTRY_LINES))
    gateways = registry.gateway_registry(spark.createDataFrame(
        [(n, f"gw{n},B{n // 4},gate{n},{n % 2}") for n in range(8)], schemas.REGISTRY_LINES))
    return cards, gateways


def test_geofence_golden(spark):
    decoded = _sightings(spark, [["0@gw0", "10@gw1"], ["5@gw0", "20@gw1"], ["80@gw2", "60@gw0", "70@gw1"],
                                 ["120@gw1", "130@gw0", "140@gw1", "150@gw0"], ["150@gw1", "180@gw5"]])
    cards, gateways = _fence_registries(spark)
    stages = g.geofence_pipeline(decoded, cards, gateways, 600)
    late = [(r.batch_id, r.gateway_id) for r in stages["observations"].transform(g.late_observations).collect()]
    assert late == [(1, "gw0")]
    alarms = sorted((r.batch_id, r.ts[-2:], r.sensor_id, r.mode) for r in stages["alarms"].collect())
    assert alarms == [(0, "10", "gw1", "Leave"), (2, "20", "gw2", "Enter"), (3, "00", "gw1", "Leave"),
                      (3, "30", "gw0", "Enter"), (4, "30", "gw1", "Leave")]
    bounds = {r.batch_id: r.n_crossings for r in stages["bounds"].collect()}
    assert bounds == {0: 1, 2: 3, 3: 4, 4: 1}


def test_position_table_merge_is_idempotent(spark):
    decoded = _sightings(spark, [["0@gw0", "10@gw1"], ["150@gw1", "180@gw5"]])
    cards, gateways = _fence_registries(spark)
    positions = g.geofence_pipeline(decoded, cards, gateways, 600)["positions"]
    once = g.empty_position_table(spark)
    for b in (0, 1):
        once = g.merge_position_table(once, positions.where(F.col("batch_id") == b))
    twice = g.merge_position_table(once, positions.where(F.col("batch_id") == 1))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    final = sorted(map(tuple, once.drop("last_batch_id").collect()))
    assert final == sorted(map(tuple, g.latest_positions(positions).collect()))


def _activity_rows(spark, events):
    """Decoded household-sensor messages, one per 'tick:type:household'."""
    rows = []
    for seq, item in enumerate(events):
        tick, sensor, household = item.split(":")
        rows.append((seq, dt.datetime.fromtimestamp(int(tick), tz=UTC), f"{sensor}-{household}",
                     "APP_DOOR" if sensor == "mc" else "APP_MOTION", "状态", None, None))
    return spark.createDataFrame(rows, schemas.DECODED)


def test_inactivity_golden(spark):
    ticks = ia.TickRange(interval_s=1, timeout_s=10, every=3, start=0, end=30)
    decoded = _activity_rows(spark, ["2:mc:h1", "2:mc:h1", "5:hw:h1", "20:mc:h1", "0:hw:h3", "11:hw:h3", "22:hw:h3"])
    device_lines = spark.createDataFrame(
        [(i, t, f"{t}-{h},{h}") for i, (t, h) in enumerate([(t, h) for h in ("h1", "h2", "h3") for t in ("mc", "hw")])],
        schemas.DEVICE_LINES)
    devices = registry.device_registry(device_lines)
    roster = registry.household_roster(devices)
    activity = ia.household_activity(ia.device_activity(decoded, 1), devices)
    timeline = ia.household_timeline(roster, activity, ticks)
    counters = sorted((r.household, r.tick, r.mc_total, r.hw_total) for r in ia.activity_counters(timeline).collect())
    assert counters == [("h1", 2, 2, 0), ("h1", 5, 2, 1), ("h1", 20, 1, 0),
                        ("h3", 0, 0, 1), ("h3", 11, 0, 2), ("h3", 22, 0, 3)]
    silent = sorted((r.household, r.tick) for r in ia.silent_households(timeline, ticks).collect())
    assert silent == [("h1", t) for t in range(16, 20)] + [("h2", t) for t in range(11, 31)]
    alarms = sorted((r.household, r.tick) for r in ia.inactivity_alarms(timeline, ticks).collect())
    assert alarms == [("h1", 18)] + [("h2", t) for t in range(12, 31, 3)]
    spans = sorted(tuple(r) for r in ia.silent_intervals(timeline, ticks).collect())
    assert spans == [("h1", 16, 19, 4), ("h2", 11, 30, 20)]
    summary = {r.household: tuple(r)[1:] for r in ia.silence_summary(roster, timeline, ticks).collect()}
    assert summary == {"h1": (1, 4, 4, 1), "h2": (1, 20, 20, 7), "h3": (0, 0, 0, 0)}
    counts = {r.tick: r.n_alarms for r in ia.alarm_counts(ia.inactivity_alarms(timeline, ticks), ticks).collect()}
    assert len(counts) == 31 and counts[18] == 2 and counts[12] == 1 and counts[13] == 0


def test_tick_parameters_are_validated():
    import pytest
    for bad in (dict(interval_s=0), dict(timeout_s=90), dict(every="3"), dict(start=10, end=5)):
        with pytest.raises(ValueError):
            ia.TickRange(**bad)


def test_device_lists_union(spark):
    mc = spark.createDataFrame([(1, "d1,h1"), (2, "d2,h1")], schemas.REGISTRY_LINES)
    hw = spark.createDataFrame([(1, "d1,h1")], schemas.REGISTRY_LINES)
    devices = registry.device_registry(registry.device_lists({"mc": mc, "hw": hw}))
    assert sorted((r.device_id, r.sensor_type) for r in devices.collect()) == [("d1", "hw"), ("d1", "mc"), ("d2", "mc")]


def test_household_state_merges_tick_by_tick(spark):
    ticks = ia.TickRange(interval_s=1, timeout_s=10, every=3, start=0, end=30)
    decoded = _activity_rows(spark, ["2:mc:h1", "5:hw:h1", "20:mc:h1", "11:hw:h3"])
    device_lines = spark.createDataFrame(
        [(i, t, f"{t}-{h},{h}") for i, (t, h) in enumerate([(t, h) for h in ("h1", "h2", "h3") for t in ("mc", "hw")])],
        schemas.DEVICE_LINES)
    devices = registry.device_registry(device_lines)
    roster = registry.household_roster(devices)
    timeline = ia.household_timeline(roster, ia.household_activity(ia.device_activity(decoded, 1), devices), ticks)
    counters = ia.activity_counters(timeline)
    table = ia.seed_household_state(roster, ticks)
    for tick in (2, 5, 11, 20):
        table = ia.merge_household_state(table, counters.where(F.col("tick") == tick), ticks)
    again = ia.merge_household_state(table, counters.where(F.col("tick") == 11), ticks)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, ia.household_state(timeline, ticks).collect()))
