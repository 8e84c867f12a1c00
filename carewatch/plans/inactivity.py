"""Inactivity reports over a folder of tables (``uplinks``, ``device_lines``).

Ticks are hours of arrival time; the defaults cover 2026-03-02 00:00 to
2026-03-29 24:00 UTC with a 24-hour timeout and a one-in-three throttle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import inactivity as ia
from carewatch.plans.inputs import inputs

DEFAULT_TICKS = ia.TickRange()


def _activity(spark: SparkSession, folder: str, ticks: ia.TickRange = DEFAULT_TICKS):
    src = inputs(spark, folder)
    device_activity = ia.device_activity(src.decoded, ticks.interval_s)
    return src, device_activity, ia.household_activity(device_activity, src.devices)


def _timeline(spark: SparkSession, folder: str, ticks: ia.TickRange = DEFAULT_TICKS) -> DataFrame:
    src, _, hh = _activity(spark, folder, ticks)
    return ia.household_timeline(src.roster, hh, ticks)


def device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Household-sensor messages per device and hourly tick."""
    return _activity(spark, folder)[1]


def household_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Registered activity per household, sensor type and tick."""
    return _activity(spark, folder)[2]


def unregistered_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sending household-sensor devices that match no registry line."""
    src, activity, _ = _activity(spark, folder)
    return ia.unregistered_activity(activity, src.devices)


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sensors that never sent an activity message."""
    src, activity, _ = _activity(spark, folder)
    return ia.silent_devices(src.devices, activity)


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Household activity sessions split by the timeout, seeded at the first tick."""
    return ia.activity_sessions(_timeline(spark, folder))


def activity_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Running door-contact and motion counters per household and active tick."""
    return ia.activity_counters(_timeline(spark, folder))


def activity_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live households at every tick with their session counters."""
    return ia.activity_snapshot(_timeline(spark, folder), DEFAULT_TICKS)


def silent_households(spark: SparkSession, folder: str) -> DataFrame:
    """Every household and tick past the timeout without activity."""
    return ia.silent_households(_timeline(spark, folder), DEFAULT_TICKS)


def silent_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uninterrupted silence of a household."""
    return ia.silent_intervals(_timeline(spark, folder), DEFAULT_TICKS)


def inactivity_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Throttled inactivity alarm rows."""
    return ia.inactivity_alarms(_timeline(spark, folder), DEFAULT_TICKS)


def alarm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inactivity alarms per tick, zero for ticks without any."""
    return ia.alarm_counts(inactivity_alarms(spark, folder), DEFAULT_TICKS)


def household_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily door-contact and motion messages per household."""
    return ia.household_activity_daily(_activity(spark, folder)[2])


def never_reporting_households(spark: SparkSession, folder: str) -> DataFrame:
    """Registered households with no activity over the whole log."""
    src, _, hh = _activity(spark, folder)
    return ia.never_reporting(src.roster, hh)


def household_silence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per household: silences, silent ticks, longest silence and alarms."""
    src, _, hh = _activity(spark, folder)
    return ia.silence_summary(src.roster, ia.household_timeline(src.roster, hh, DEFAULT_TICKS), DEFAULT_TICKS)


def activity_state_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's state after the last tick."""
    return ia.household_state(_timeline(spark, folder), DEFAULT_TICKS)


def inactivity_timeout_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Silent ticks, silences and alarms under 6, 12, 24 and 48 hour timeouts."""
    return ia.timeout_sweep(_timeline(spark, folder), DEFAULT_TICKS)


def run_inactivity_job(spark: SparkSession, folder: str, out_dir: str, interval_s=3600, timeout_s=86400,
                       every=3, start=492336, end=493007,
                       messages: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The whole inactivity job over stored files; writes and returns the alarm table.

    Validates the parameters (whole numbers), parses both device lists
    (bad lines go to ``registry_rejects``), decodes the log (undecodable
    messages go to ``uplink_rejects``), seeds every roster household at the
    first tick, and writes the throttled alarms in envelope form to
    ``alarms``, all below ``out_dir``, each as a new version per run. Give
    ``messages``, the result of ``stage_messages``, if the log is parsed already.
    """
    from carewatch.operators import registry
    from carewatch.plans.inputs import stage_messages
    from carewatch.sources.versions import write_version
    ticks = ia.TickRange(interval_s, timeout_s, every, start, end)
    src = inputs(spark, folder)
    out = out_dir.rstrip("/")
    write_version(registry.registry_rejects(src.device_lines, None, None), f"{out}/registry_rejects")
    decoded, rejects = messages or stage_messages(spark, src.uplinks, f"{out}/messages")
    write_version(rejects, f"{out}/uplink_rejects")
    activity = ia.household_activity(ia.device_activity(decoded, ticks.interval_s), src.devices)
    timeline = ia.household_timeline(src.roster, activity, ticks)
    return spark.read.parquet(write_version(ia.inactivity_envelope(ia.inactivity_alarms(timeline, ticks)),
                                            f"{out}/alarms"))


def inactivity_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inactivity job with the default parameters into a fresh shared folder."""
    from carewatch.session import fresh_subdir
    return run_inactivity_job(spark, folder, fresh_subdir(spark, "inactivity-job"))


def low_battery_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Household sensors that reported low battery, registered or not."""
    from carewatch.operators import traffic
    src = inputs(spark, folder)
    return traffic.low_battery_devices(src.decoded, src.devices)
