"""The inactivity job: which households have shown no sensor activity too long.

Time is arrival time in hourly ticks. Every registered household counts as
active at the first tick (the seed), so one that never reports raises alarms
after one timeout. With active ticks ``p < n`` of a household (``n`` is one
past the last tick after its final activity) and timeout ``k`` ticks, the
household is silent at ticks ``p + k + 1`` to ``n - 1``. Sessions are runs of
active ticks at most ``k + 1`` apart; per-type counters run within a session.
Alarms repeat at silent ticks that the throttle passes: ticks divisible by 3.

Everything is computed from one row per household and active tick, so a very
busy household costs at most one row per tick.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.timecols import bucket, utc_day_of_bucket

# Application ids of household sensors; the two form one allow-list.
ACTIVITY_APPS = ("APP_DOOR", "APP_MOTION")
# Sensor types named by the two device lists: door contact and motion.
DOOR_TYPE, MOTION_TYPE = "mc", "hw"
# Alarm type code of an inactivity alarm and the fixed older_id it carries.
INACTIVITY_EVENT = 2
OLDER_ID = "tbd"


@dataclass(frozen=True)
class TickRange:
    """Tick parameters: tick length, timeout, throttle period, first and last tick."""
    interval_s: int = 3600
    timeout_s: int = 86400
    every: int = 3
    start: int = 492336
    end: int = 493007

    def __post_init__(self):
        for name in ("interval_s", "timeout_s", "every", "start", "end"):
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool):
                raise ValueError(f"{name} must be a whole number, got {value!r}")
        if self.interval_s <= 0 or self.timeout_s <= 0 or self.every <= 0:
            raise ValueError("interval, timeout and every must be positive")
        if self.timeout_s % self.interval_s:
            raise ValueError("timeout must be a whole number of ticks")
        if self.end < self.start:
            raise ValueError("the last tick precedes the first")

    @property
    def k(self) -> int:
        """Timeout in ticks."""
        return self.timeout_s // self.interval_s


def device_activity(decoded: DataFrame, interval_s: int = 3600) -> DataFrame:
    """Household-sensor messages per device and tick: tick, device_id, n_messages."""
    return (decoded.where(F.col("app_id").isin(*ACTIVITY_APPS))
            .groupBy(bucket(F.col("arrival_ts"), interval_s).alias("tick"), "device_id")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def household_activity(activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Device activity attributed to households and sensor types per tick.

    Every matching registry row contributes, so a device listed twice counts
    twice and one in both lists counts under both types.
    """
    return (activity.join(devices.select("device_id", "household", "sensor_type"), "device_id", "inner")
            .groupBy("tick", "household", "sensor_type")
            .agg(F.sum("n_messages").alias("n_messages")))


def unregistered_activity(activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Sending devices that match no registry line, with totals and tick span."""
    per_device = activity.groupBy("device_id").agg(
        F.sum("n_messages").alias("n_messages"), F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"))
    return per_device.join(devices.select("device_id").distinct(), "device_id", "left_anti")


def silent_devices(devices: DataFrame, activity: DataFrame) -> DataFrame:
    """Registered sensors that never sent an activity message."""
    return (devices.select("device_id", "household", "sensor_type").distinct()
            .join(activity.select("device_id").distinct(), "device_id", "left_anti"))


def household_timeline(roster: DataFrame, hh_activity: DataFrame, ticks: TickRange) -> DataFrame:
    """The timeline of households that all count as active at the first tick."""
    return continued_timeline(seed_household_state(roster, ticks), hh_activity, ticks)


def continued_timeline(state: DataFrame, hh_activity: DataFrame, ticks: TickRange) -> DataFrame:
    """One row per household and active tick, the last one of the stored state included.

    ``state`` is a household state table as it was before the first tick (or
    seeded at it); sessions and counters go on from there.

    Columns: household, tick, has_activity, n_messages, mc, hw (messages at
    the tick), next_tick (the next active tick, or end + 1), session_start,
    mc_total and hw_total (running counters within the session).
    """
    per_tick = hh_activity.groupBy("household", "tick").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum(F.when(F.col("sensor_type") == DOOR_TYPE, F.col("n_messages")).otherwise(0)).alias("mc"),
        F.sum(F.when(F.col("sensor_type") == MOTION_TYPE, F.col("n_messages")).otherwise(0)).alias("hw"),
        F.lit(True).alias("has_activity"))
    seeds = state.select("household", F.col("last_active_tick").alias("tick"), F.col("session_start").alias("since"),
                         F.lit(0).cast("bigint").alias("n_messages"), F.col("mc_total").alias("mc"),
                         F.col("hw_total").alias("hw"), F.lit(False).alias("has_activity"))
    merged = (per_tick.withColumn("since", F.col("tick")).unionByName(seeds).groupBy("household", "tick")
              .agg(F.min("since").alias("since"), F.sum("n_messages").alias("n_messages"), F.sum("mc").alias("mc"),
                   F.sum("hw").alias("hw"), F.max("has_activity").alias("has_activity")))
    by_tick = Window.partitionBy("household").orderBy("tick")
    gap = F.col("tick") - F.lag("tick").over(by_tick)
    marked = merged.withColumn(
        "new_session", F.when(gap.isNull() | (gap > ticks.k + 1), F.lit(1)).otherwise(F.lit(0)))
    marked = (marked
              .withColumn("session_no", F.sum("new_session").over(by_tick.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_tick", F.coalesce(F.lead("tick").over(by_tick), F.lit(ticks.end + 1).cast("bigint"))))
    in_session = Window.partitionBy("household", "session_no").orderBy("tick") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        "household", "tick", "has_activity", "n_messages", "mc", "hw", "next_tick",
        F.min("since").over(in_session).alias("session_start"),
        F.sum("mc").over(in_session).alias("mc_total"),
        F.sum("hw").over(in_session).alias("hw_total"))


def activity_sessions(timeline: DataFrame) -> DataFrame:
    """One row per session: household, first_tick, last_tick, n_messages, n_active_ticks."""
    return timeline.groupBy("household", F.col("session_start").alias("first_tick")).agg(
        F.max("tick").alias("last_tick"),
        F.sum("n_messages").alias("n_messages"),
        F.count_if("has_activity").alias("n_active_ticks"))


def activity_counters(timeline: DataFrame) -> DataFrame:
    """Running per-type counters at each tick with activity."""
    return (timeline.where("has_activity")
            .select("household", "tick", "session_start", "mc_total", "hw_total"))


def _silent_bounds(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Per active tick, the silent span that follows it: lo..hi (empty when lo > hi)."""
    lo = F.greatest(F.col("tick") + ticks.k + 1, F.lit(ticks.start))
    hi = F.least(F.col("next_tick"), F.lit(ticks.end + 1)) - 1
    return timeline.select("household", "tick", lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"))


def _throttled_count(lo: Column, hi: Column, every: int) -> Column:
    """Ticks in lo..hi divisible by ``every`` (0 when the span is empty)."""
    n = F.floor(hi / F.lit(every)) - F.floor((lo - 1) / F.lit(every))
    return F.when(lo <= hi, n).otherwise(F.lit(0)).cast("bigint")


def silent_households(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Every (household, tick) at which the household is silent."""
    spans = _silent_bounds(timeline, ticks).where(F.col("lo") <= F.col("hi"))
    return spans.select("household", F.explode(F.sequence("lo", "hi")).alias("tick"))


def silent_intervals(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """One row per uninterrupted silence: first and last silent tick, length."""
    spans = _silent_bounds(timeline, ticks).where(F.col("lo") <= F.col("hi"))
    return spans.select("household", F.col("lo").alias("first_silent_tick"),
                        F.col("hi").alias("last_silent_tick"),
                        (F.col("hi") - F.col("lo") + 1).alias("n_ticks"))


def inactivity_alarms(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Silent ticks the throttle passes, as alarm rows.

    Spans step straight from their first multiple of ``every``, so the
    dropped ticks are never materialised. Columns: household, tick,
    event_type, older_id, alarm_time (tick end in epoch milliseconds).
    """
    spans = _silent_bounds(timeline, ticks)
    first = F.col("lo") + F.pmod(-F.col("lo"), F.lit(ticks.every))
    spans = spans.select("household", first.alias("first"), "hi").where(F.col("first") <= F.col("hi"))
    return alarm_rows(spans.select("household", F.explode(
        F.sequence("first", "hi", F.lit(ticks.every).cast("bigint"))).alias("tick")), ticks)


def alarm_rows(silent: DataFrame, ticks: TickRange) -> DataFrame:
    """Alarm fields for (household, tick) rows."""
    return silent.select(
        "household", "tick",
        F.lit(INACTIVITY_EVENT).alias("event_type"),
        F.lit(OLDER_ID).alias("older_id"),
        ((F.col("tick") + 1) * F.lit(ticks.interval_s * 1000)).alias("alarm_time"))


def inactivity_extend() -> Column:
    """The alarm attribute map of an inactivity alarm row: address, older_id."""
    return F.create_map(F.lit("address"), F.col("household"), F.lit("older_id"), F.col("older_id"))


def inactivity_envelope(alarms: DataFrame) -> DataFrame:
    """Alarm rows in the common envelope: alarm_time, event_type, extend."""
    return alarms.select("alarm_time", "event_type", inactivity_extend().alias("extend"))


def alarm_counts(alarms: DataFrame, ticks: TickRange) -> DataFrame:
    """Alarms per tick over the whole tick range, zero where none."""
    spark = alarms.sparkSession
    all_ticks = spark.range(ticks.start, ticks.end + 1).select(F.col("id").alias("tick"))
    counts = alarms.groupBy("tick").agg(F.count(F.lit(1)).alias("n"))
    return (all_ticks.join(counts, "tick", "left")
            .select("tick", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_alarms")))


def activity_snapshot(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Live households at every tick, with the state of their last active tick."""
    last_live = F.least(F.col("next_tick") - 1, F.col("tick") + ticks.k, F.lit(ticks.end))
    first_live = F.greatest(F.col("tick"), F.lit(ticks.start))
    live = timeline.where(first_live <= last_live).select(
        "household", F.col("tick").alias("last_active_tick"), "session_start", "mc_total", "hw_total",
        F.explode(F.sequence(first_live.cast("bigint"), last_live.cast("bigint"))).alias("tick"))
    return live.select("tick", "household", "last_active_tick", "session_start", "mc_total", "hw_total")


def household_state(timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Each household's state after the last tick.

    The state table is an upsert keyed by household that keeps the row of
    the greatest active tick. That merge is idempotent and order-free, so
    applying tick after tick and applying all ticks at once give the same
    table; see ``merge_household_state``.
    """
    last = timeline.groupBy("household").agg(
        F.max_by(F.struct("tick", "session_start", "mc_total", "hw_total"), F.col("tick")).alias("s"))
    return last.select(
        "household", F.col("s.tick").alias("last_active_tick"), F.col("s.session_start").alias("session_start"),
        F.col("s.mc_total").alias("mc_total"), F.col("s.hw_total").alias("hw_total"),
        (F.lit(ticks.end) - F.col("s.tick") > ticks.k).alias("silent_at_end"))


def merge_household_state(table: DataFrame, updates: DataFrame, ticks: TickRange) -> DataFrame:
    """Upsert counter rows (household, tick, session_start, mc_total, hw_total); activity in the first tick beats the seed."""
    current = table.select("household", F.col("last_active_tick").alias("tick"),
                           "session_start", "mc_total", "hw_total")
    merged = (current.unionByName(updates.select("household", "tick", "session_start", "mc_total", "hw_total"))
              .groupBy("household")
              .agg(F.max_by(F.struct("tick", "session_start", "mc_total", "hw_total"),
                            F.struct("tick", "mc_total", "hw_total")).alias("s")))
    return merged.select(
        "household", F.col("s.tick").alias("last_active_tick"), "s.session_start", "s.mc_total", "s.hw_total",
        (F.lit(ticks.end) - F.col("s.tick") > ticks.k).alias("silent_at_end"))


def seed_household_state(roster: DataFrame, ticks: TickRange) -> DataFrame:
    """The state table before the first tick: every household seeded at start."""
    return roster.select("household", F.lit(ticks.start).cast("bigint").alias("last_active_tick"),
                         F.lit(ticks.start).cast("bigint").alias("session_start"),
                         F.lit(0).cast("bigint").alias("mc_total"), F.lit(0).cast("bigint").alias("hw_total"),
                         (F.lit(ticks.end - ticks.start) > ticks.k).alias("silent_at_end"))


def enrolled(state: DataFrame, roster: DataFrame, ticks: TickRange) -> DataFrame:
    """The state table under a changed roster: households that left are forgotten, new ones are seeded at the first tick."""
    seeds = seed_household_state(roster, ticks)
    row = F.struct(*[c for c in seeds.columns if c != "household"]).alias("row")
    both = (seeds.select("household", row, F.lit(False).alias("known"))
            .unionByName(state.select("household", row, F.lit(True).alias("known"))))
    # Grouped and not joined: a running job does this all the time, and a join may send a table to all executors each time.
    return (both.groupBy("household").agg(F.max_by("row", "known").alias("row"), F.min("known").alias("left"))
            .where(~F.col("left")).select("household", "row.*"))


def never_reporting(roster: DataFrame, hh_activity: DataFrame) -> DataFrame:
    """Roster households with no attributed activity at all."""
    return (roster.select("household", "n_devices")
            .join(hh_activity.select("household").distinct(), "household", "left_anti"))


def household_activity_daily(hh_activity: DataFrame, interval_s: int = 3600) -> DataFrame:
    """Door-contact and motion messages per household and UTC day."""
    return (hh_activity.groupBy("household", utc_day_of_bucket(F.col("tick"), interval_s).alias("day"))
            .agg(F.sum(F.when(F.col("sensor_type") == DOOR_TYPE, F.col("n_messages")).otherwise(0)).alias("mc_messages"),
                 F.sum(F.when(F.col("sensor_type") == MOTION_TYPE, F.col("n_messages")).otherwise(0)).alias("hw_messages")))


def silence_summary(roster: DataFrame, timeline: DataFrame, ticks: TickRange) -> DataFrame:
    """Per household: number, total and longest silence, and alarms raised."""
    spans = _silent_bounds(timeline, ticks)
    length = F.when(F.col("lo") <= F.col("hi"), F.col("hi") - F.col("lo") + 1).otherwise(F.lit(0))
    stats = spans.groupBy("household").agg(
        F.count_if(F.col("lo") <= F.col("hi")).alias("n_silences"),
        F.sum(length).alias("silent_ticks"),
        F.max(length).alias("longest_silence"),
        F.sum(_throttled_count(F.col("lo"), F.col("hi"), ticks.every)).alias("n_alarms"))
    out = roster.select("household").join(stats, "household", "left")
    return out.select("household", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_silences", "silent_ticks", "longest_silence", "n_alarms")])


def timeout_sweep(timeline: DataFrame, ticks: TickRange, hours: tuple[int, ...] = (6, 12, 24, 48)) -> DataFrame:
    """Silent ticks, silences and alarms under each timeout, from one timeline.

    Silence depends only on consecutive active ticks, not on sessions, so one
    timeline serves every timeout.
    """
    per_hour = 3600 // ticks.interval_s
    options = F.explode(F.array(*[F.lit(h) for h in hours])).alias("timeout_hours")
    with_k = timeline.select("tick", "next_tick", options)
    spans = with_k.select(
        "timeout_hours",
        F.greatest(F.col("tick") + F.col("timeout_hours") * per_hour + 1, F.lit(ticks.start)).alias("lo"),
        (F.least(F.col("next_tick"), F.lit(ticks.end + 1)) - 1).alias("hi"))
    length = F.when(F.col("lo") <= F.col("hi"), F.col("hi") - F.col("lo") + 1).otherwise(F.lit(0))
    return spans.groupBy("timeout_hours").agg(
        F.sum(length).cast("bigint").alias("silent_ticks"),
        F.count_if(F.col("lo") <= F.col("hi")).alias("silences"),
        F.sum(_throttled_count(F.col("lo"), F.col("hi"), ticks.every)).alias("alarms"))
