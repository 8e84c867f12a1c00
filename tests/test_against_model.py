"""The Spark plans agree with the row-by-row model on whole test tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import sequential_model as model
from carewatch.plans import geofence as pg
from carewatch.plans import inactivity as pi
from carewatch.plans import ingest as pin


def _rows(folder, name, cols):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in table]


@pytest.fixture(scope="module")
def modelled(tables_dir):
    uplinks = _rows(tables_dir, "uplinks", ["seq", "arrival_ts", "value"])
    decoded, rejects = model.decode(uplinks)
    cards = model.cards(_rows(tables_dir, "card_lines", ["line_id", "line"]))
    gateways = model.gateways(_rows(tables_dir, "gateway_lines", ["line_id", "line"]))
    devices = model.devices(_rows(tables_dir, "device_lines", ["line_id", "list_name", "line"]))
    obs = model.observations(decoded, cards, gateways)
    late, positions, crossings, alarms = model.geofence(obs)
    activity = model.household_activity(decoded, devices)
    silent, counters, sessions, inactivity_alarms = model.inactivity(devices, activity)
    return dict(decoded=decoded, rejects=rejects, cards=cards, gateways=gateways, devices=devices,
                obs=obs, late=late, positions=positions, crossings=crossings, alarms=alarms,
                activity=activity, silent=silent, counters=counters, sessions=sessions,
                inactivity_alarms=inactivity_alarms)


def _micros(ts):
    return None if ts is None else int(round(ts.timestamp() * 1_000_000))


def _collect(df, ts_cols=()):
    for c in ts_cols:
        df = df.withColumn(c, F.unix_micros(c))
    return [tuple(r) for r in df.collect()]


def test_decode_matches(spark, tables_dir, modelled):
    got = _collect(pin.uplink_decode(spark, tables_dir).select(
        "seq", "arrival_ts", "device_id", "app_id", "msg_type", "device_time", "card_ids"), ["arrival_ts"])
    want = [(m["seq"], _micros(m["arrival_ts"]), m["device_id"], m["app_id"], m["msg_type"],
             m["device_time"], m["card_ids"]) for m in modelled["decoded"]]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rejects_match(spark, tables_dir, modelled):
    got = _collect(pin.uplink_rejects(spark, tables_dir).select("seq", "reason"))
    want = [(seq, reason) for seq, _, reason, _ in modelled["rejects"]]
    assert sorted(got) == sorted(want)


def test_registries_match(spark, tables_dir, modelled):
    from carewatch.plans import registry as pr
    assert sorted(_collect(pr.card_registry(spark, tables_dir))) == sorted(modelled["cards"])
    assert sorted(_collect(pr.gateway_registry(spark, tables_dir))) == sorted(modelled["gateways"])
    assert sorted(_collect(pr.device_registry(spark, tables_dir))) == sorted(modelled["devices"])


def test_observations_match(spark, tables_dir, modelled):
    got = Counter(_collect(pg.zone_observations(spark, tables_dir).select(
        "seq", "batch_id", "card_id", "gateway_id", "block", "location", "zone", "event_ts"), ["event_ts"]))
    want = Counter((o["seq"], o["batch_id"], o["card_id"], o["gateway_id"], o["block"], o["location"],
                    o["zone"], _micros(o["event_ts"])) for o in modelled["obs"])
    assert got == want


def test_late_rows_match(spark, tables_dir, modelled):
    got = Counter(_collect(pg.late_observations(spark, tables_dir).select(
        "seq", "card_id", "block", "zone", "event_ts", "newest_ts"), ["event_ts", "newest_ts"]))
    want = Counter((o["seq"], o["card_id"], o["block"], o["zone"], _micros(o["event_ts"]),
                    _micros(o["newest_ts"])) for o in modelled["late"])
    assert got == want


def test_positions_match(spark, tables_dir, modelled):
    got = Counter(_collect(pg.position_state(spark, tables_dir).select(
        "seq", "card_id", "block", "gateway_id", "zone", "event_ts", "prev_gateway_id", "prev_zone",
        "prev_event_ts"), ["event_ts", "prev_event_ts"]))
    want = Counter((p["seq"], p["card_id"], p["block"], p["gateway_id"], p["zone"], _micros(p["event_ts"]),
                    p["prev_gateway_id"], p["prev_zone"], _micros(p["prev_event_ts"]))
                   for p in modelled["positions"])
    assert got == want


def test_crossings_match(spark, tables_dir, modelled):
    got = Counter(_collect(pg.zone_crossings(spark, tables_dir).select(
        "seq", "batch_id", "card_id", "block", "zone", "prev_zone", "mode")))
    want = Counter((c["seq"], c["batch_id"], c["card_id"], c["block"], c["zone"], c["prev_zone"], c["mode"])
                   for c in modelled["crossings"])
    assert got == want


def test_alarms_match(spark, tables_dir, modelled):
    got = Counter(_collect(pg.geofence_alarms(spark, tables_dir), ["event_ts"]))
    want = Counter(a[:4] + (_micros(a[4]),) + a[5:] for a in modelled["alarms"])
    assert got == want


def test_household_activity_matches(spark, tables_dir, modelled):
    got = {(t, h, s): n for t, h, s, n in _collect(pi.household_activity(spark, tables_dir))}
    assert got == modelled["activity"]


def test_silent_households_match(spark, tables_dir, modelled):
    assert sorted(_collect(pi.silent_households(spark, tables_dir))) == sorted(modelled["silent"])


def test_counters_match(spark, tables_dir, modelled):
    assert sorted(_collect(pi.activity_counters(spark, tables_dir))) == sorted(modelled["counters"])


def test_sessions_match(spark, tables_dir, modelled):
    assert sorted(_collect(pi.activity_sessions(spark, tables_dir))) == sorted(modelled["sessions"])


def test_inactivity_alarms_match(spark, tables_dir, modelled):
    assert sorted(_collect(pi.inactivity_alarms(spark, tables_dir))) == sorted(modelled["inactivity_alarms"])


def test_final_positions_match(spark, tables_dir, modelled):
    final = {}
    for p in modelled["positions"]:
        final[(p["card_id"], p["block"])] = p
    want = sorted((k[0], k[1], p["seq"], _micros(p["event_ts"]), p["gateway_id"], p["zone"],
                   _micros(p["prev_event_ts"]), p["prev_gateway_id"], p["prev_zone"]) for k, p in final.items())
    got = sorted(_collect(pg.position_state_table(spark, tables_dir), ["last_event_ts", "prev_event_ts"]))
    assert got == want


def test_alarm_latency_matches(spark, tables_dir, modelled):
    import datetime as dt
    from collections import defaultdict
    groups = defaultdict(list)
    for a in modelled["alarms"]:
        event_ts, alarm_time = a[4], a[9]
        groups[(a[2], event_ts.astimezone(dt.timezone.utc).date())].append(alarm_time / 1000 - event_ts.timestamp())
    want = {k: (len(v), sum(v) / len(v), max(v)) for k, v in groups.items()}
    got = {(r.block, r.day): (r.n_alarms, r.mean_latency_s, r.max_latency_s)
           for r in pg.alarm_latency_daily(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, (n, mean, worst) in want.items():
        assert got[key][0] == n and abs(got[key][1] - mean) < 1e-6 and abs(got[key][2] - worst) < 1e-6


def test_interval_sweep_matches(spark, tables_dir, modelled):
    want = {}
    for interval in (60, 600, 3600, 86400):
        obs = model.observations(modelled["decoded"], modelled["cards"], modelled["gateways"], interval)
        late, _, crossings, alarms = model.geofence(obs, interval)
        want[interval] = (len(late), len(crossings), len(alarms))
    got = {r.interval_s: (r.n_late, r.n_crossings, r.n_alarms)
           for r in pg.geofence_interval_sweep(spark, tables_dir).collect()}
    assert got == want


def test_time_outside_matches(spark, tables_dir, modelled):
    import datetime as dt
    from collections import defaultdict
    by_key = defaultdict(list)
    for c in modelled["crossings"]:
        by_key[(c["card_id"], c["block"])].append(c)
    want = defaultdict(lambda: [0, 0])
    for (card, block), rows in by_key.items():
        rows.sort(key=lambda c: (c["batch_id"], c["event_ts"], c["seq"], c["zone"]))
        for leave, nxt in zip(rows, rows[1:]):
            if leave["mode"] != "Leave" or nxt["event_ts"] < leave["event_ts"]:
                continue
            start, end = leave["event_ts"], nxt["event_ts"]
            day = start.date()
            while True:
                midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
                piece_end = min(end, midnight)
                slot = want[(card, block, day.isoformat())]
                slot[0] += 1
                slot[1] += int((piece_end - max(start, midnight - dt.timedelta(days=1))).total_seconds())
                if end <= midnight:
                    break
                day = day + dt.timedelta(days=1)
    got = {(r.card_id, r.block, r.day.isoformat()): [r.n_outings, r.seconds_outside]
           for r in pg.card_time_outside_daily(spark, tables_dir).collect()}
    assert got == dict(want)
