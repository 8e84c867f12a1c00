"""A small row-by-row model of decoding, registries and both alarm jobs.

It walks the rules in plain Python, one message and one key at a time, with
none of the Spark plan's structure (no two-level windows, no arithmetic on
spans), so agreement between the two is evidence that the plan is right.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

UTC = dt.timezone.utc
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$")


def _strict_json(text):
    def reject(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=reject)


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def classify(seq, arrival, value):
    """(reason, decoded) for one log row, decoded being a dict or None."""
    if value is None:
        return "null", None
    try:
        doc = _strict_json(value)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if doc.get("deveui") is None:
        return "no_deveui", None
    if doc.get("appId") is None:
        return "no_appid", None
    dd = doc.get("dataDecode")
    msg_type = card_ids = None
    if isinstance(dd, dict):
        msg_type = _as_text(dd.get("type"))
        values = dd.get("values")
        if isinstance(values, dict) and isinstance(values.get("ids"), list):
            card_ids = [_as_text(x) for x in values["ids"]]
    return None, {"seq": seq, "arrival_ts": arrival, "device_id": _as_text(doc["deveui"]).lower(),
                  "app_id": _as_text(doc["appId"]), "msg_type": msg_type,
                  "device_time": _as_text(doc.get("timestamp")), "card_ids": card_ids}


def decode(uplinks):
    """(decoded list, rejects list) from (seq, arrival_ts, value) rows, one per seq."""
    seen, decoded, rejects = set(), [], []
    for seq, arrival, value in uplinks:
        if seq in seen:
            continue
        seen.add(seq)
        reason, msg = classify(seq, arrival, value)
        if msg is None:
            rejects.append((seq, arrival, reason, value))
        else:
            decoded.append(msg)
    return decoded, rejects


def split_line(line):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def plain_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def devices(lines):
    out = []
    for line_id, list_name, line in lines:
        f = split_line(line)
        if len(f) >= 2:
            out.append((line_id, f[0], f[1], list_name))
    return out


def cards(lines):
    out = []
    for line_id, line in lines:
        f = split_line(line)
        if len(f) >= 2 and plain_int(f[1]) is not None:
            out.append((line_id, f[0], plain_int(f[1])))
    return out


def gateways(lines):
    out = []
    for line_id, line in lines:
        f = split_line(line)
        if len(f) >= 4 and plain_int(f[3]) is not None:
            out.append((line_id, f[0], f[1], f[2], plain_int(f[3])))
    return out


def device_time(text):
    """Whole-second UTC datetime of a valid device time, else None."""
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def epoch(ts):
    return int(ts.timestamp() // 1)


def observations(decoded, card_rows, gateway_rows, interval=600):
    monitored = defaultdict(int)
    for _, card_id, card_class in card_rows:
        if card_class == 0:
            monitored[card_id] += 1
    readers = defaultdict(list)
    for _, gid, block, location, zone in gateway_rows:
        readers[gid].append((block, location, zone))
    out = []
    for m in decoded:
        if m["app_id"] != "APP_FENCE" or m["msg_type"] != "定位" or not m["card_ids"]:
            continue
        ts = device_time(m["device_time"])
        if ts is None:
            continue
        for card in m["card_ids"]:
            if card is None:
                continue
            for _ in range(monitored.get(card, 0)):
                for block, location, zone in readers.get(m["device_id"], []):
                    out.append({"seq": m["seq"], "batch_id": epoch(m["arrival_ts"]) // interval,
                                "card_id": card, "gateway_id": m["device_id"], "block": block,
                                "location": location, "zone": zone, "event_ts": ts})
    return out


def geofence(obs, interval=600):
    """(late, positions, crossings, alarms) by stepping each key in order."""
    by_key = defaultdict(list)
    for o in obs:
        by_key[(o["card_id"], o["block"])].append(o)
    late, positions, crossings, alarms = [], [], [], []
    for key, rows in by_key.items():
        rows.sort(key=lambda o: (o["batch_id"], o["event_ts"], o["seq"], o["zone"]))
        newest = None
        prev = None
        batch_crossings = defaultdict(list)
        for o in rows:
            if newest is not None and o["event_ts"] < newest:
                late.append({**o, "newest_ts": newest})
                continue
            newest = o["event_ts"] if newest is None else max(newest, o["event_ts"])
            positions.append({**o, "prev_gateway_id": prev and prev["gateway_id"],
                              "prev_zone": prev and prev["zone"], "prev_event_ts": prev and prev["event_ts"]})
            if prev is not None and (o["zone"] ^ prev["zone"]) == 1:
                c = {**o, "prev_zone": prev["zone"], "mode": "Leave" if o["zone"] == 1 else "Enter"}
                crossings.append(c)
                batch_crossings[o["batch_id"]].append(c)
            prev = o
        for batch_id, cs in batch_crossings.items():
            first, last = cs[0], cs[-1]
            emitted = [last] if first["mode"] == last["mode"] else [first, last]
            for c in emitted:
                alarms.append((batch_id, key[0], key[1], c["seq"], c["event_ts"], c["gateway_id"], c["mode"],
                               c["event_ts"].strftime("%Y-%m-%d %H:%M:%S"), 1, (batch_id + 1) * interval * 1000))
    return late, positions, crossings, alarms


def household_activity(decoded, device_rows, interval=3600):
    per_device = defaultdict(int)
    for m in decoded:
        if m["app_id"] in ("APP_DOOR", "APP_MOTION"):
            per_device[(epoch(m["arrival_ts"]) // interval, m["device_id"])] += 1
    registry = defaultdict(list)
    for _, device_id, household, sensor_type in device_rows:
        registry[device_id].append((household, sensor_type))
    out = defaultdict(int)
    for (tick, device_id), n in per_device.items():
        for household, sensor_type in registry.get(device_id, []):
            out[(tick, household, sensor_type)] += n
    return dict(out)


def inactivity(device_rows, activity, start=492336, end=493007, k=24, every=3):
    """(silent pairs, counters, sessions, alarms) by stepping every tick."""
    households = sorted({h for _, _, h, _ in device_rows})
    ticks_of = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for (tick, household, sensor_type), n in activity.items():
        slot = ticks_of[household][tick]
        slot[0 if sensor_type == "mc" else 1] += n
    silent, counters, sessions, alarms = [], [], [], []
    for h in households:
        active = ticks_of.get(h, {})
        last_seen = start
        session_start, mc, hw, n_msg, n_act = start, 0, 0, 0, 0
        session_last = start
        for b in range(start, end + 1):
            if b in active:
                if b - last_seen > k + 1:
                    sessions.append((h, session_start, session_last, n_msg, n_act))
                    session_start, mc, hw, n_msg, n_act = b, 0, 0, 0, 0
                mc += active[b][0]
                hw += active[b][1]
                n_msg += active[b][0] + active[b][1]
                n_act += 1
                counters.append((h, b, session_start, mc, hw))
                last_seen = b
                session_last = b
            elif b - last_seen > k:
                silent.append((h, b))
                if b % every == 0:
                    alarms.append((h, b, 2, "tbd", (b + 1) * 3600 * 1000))
        sessions.append((h, session_start, session_last, n_msg, n_act))
    return silent, counters, sessions, alarms
