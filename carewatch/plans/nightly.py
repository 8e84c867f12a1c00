"""Both alarm jobs run once a day, each run going on from the state the last one left.

A run reads its own day's messages, the registries and two state tables: the
last position of each card in each block, and each household's last activity.
It writes both tables anew, and the day's alarms, below ``<store>/<day>``. A
run that is repeated starts from the same state, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.functions.timecols import utc_day
from carewatch.operators import geofence as g
from carewatch.operators import inactivity as ia
from carewatch.operators.alarms import alarm_feed
from carewatch.plans.inactivity import DEFAULT_TICKS
from carewatch.plans.inputs import Inputs, inputs
from carewatch.session import fresh_subdir
from carewatch.sources.versions import latest_path, read_latest, subfolders, write_version

DAY_S = 86400
EPOCH = dt.date(1970, 1, 1)
PARTS_PER_DAY = 16


def messages_by_day(spark: SparkSession, decoded: DataFrame, table_dir: str) -> DataFrame:
    """Write decoded messages partitioned by UTC arrival day, so that a run reads only its own."""
    # By hash, as a range would be drawn from a sample, for which every message is decoded once more.
    dated = decoded.withColumn("day", utc_day(F.col("arrival_ts"))).repartition("day", F.pmod(F.xxhash64("seq"), F.lit(PARTS_PER_DAY)))
    return spark.read.schema(dated.schema).parquet(write_version(dated, table_dir, ("day",)))


def run_day(src: Inputs, messages: DataFrame, store: str, day: dt.date, ticks: ia.TickRange = DEFAULT_TICKS) -> None:
    """Run both jobs for one day. Raises if the run before it has not finished.

    Households follow the device lists as they are now: one that is new counts
    as active at the day's first tick, one that left is forgotten.
    """
    spark, today = src.spark, messages.where(F.col("day") == day)
    earlier = [name for name in subfolders(spark, store) if name < day.isoformat()]
    if earlier:
        before = f"{store}/{max(earlier)}"
        latest_path(spark, f"{before}/alarms")  # raises if unfinished, as do the two reads
        positions, households = read_latest(spark, f"{before}/positions"), read_latest(spark, f"{before}/households")
    else:
        positions, households = g.empty_position_table(spark), ia.seed_household_state(src.roster, ticks)

    start_s = (day - EPOCH).days * DAY_S
    observations = g.zone_observations(g.card_sightings(today), src.cards, src.gateways)
    moved = g.continued_positions(positions, observations, start_s // g.BATCH_SECONDS)
    geofence = g.geofence_envelope(g.geofence_alarms(g.crossing_bounds(g.zone_crossings(moved))))

    alarms = geofence
    if ticks.start * ticks.interval_s <= start_s <= ticks.end * ticks.interval_s:
        todays = replace(ticks, start=start_s // ticks.interval_s, end=(start_s + DAY_S) // ticks.interval_s - 1)
        activity = ia.household_activity(ia.device_activity(today, ticks.interval_s), src.devices)
        timeline = ia.continued_timeline(ia.enrolled(households, src.roster, todays), activity, todays)
        households = ia.household_state(timeline, todays)
        alarms = alarm_feed(geofence, ia.inactivity_envelope(ia.inactivity_alarms(timeline, todays)))

    tables = {"positions": g.merge_position_table(positions, moved), "households": households,
              "alarms": alarms.select(F.lit(day).alias("run_day"), "*")}
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: write_version(tables[name], f"{store}/{day.isoformat()}/{name}"), tables))


def run_days(spark: SparkSession, folder: str, store: str, ticks: ia.TickRange = DEFAULT_TICKS,
             until: dt.date = dt.date.max) -> list[str]:
    """One run for each day with messages or ticks up to ``until``, in order; returns the runs' folders."""
    src = inputs(spark, folder)
    messages = messages_by_day(spark, src.decoded, fresh_subdir(spark, "messages-by-day"))
    days = {row.day for row in messages.select("day").distinct().collect() if row.day}
    first, last = (tick * ticks.interval_s // DAY_S for tick in (ticks.start, ticks.end))
    days = sorted(day for day in days | {EPOCH + dt.timedelta(days=n) for n in range(first, last + 1)} if day <= until)
    for day in days:
        run_day(src, messages, store, day, ticks)
    return [f"{store}/{day.isoformat()}" for day in days]


def nightly_alarm_run(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms of all nightly runs over the log, with the day of the run that raised each."""
    runs = run_days(spark, folder, fresh_subdir(spark, "nightly"))
    return spark.read.parquet(*[latest_path(spark, f"{run}/alarms") for run in runs])
