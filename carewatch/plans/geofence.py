"""Geofence reports over a folder of tables (``uplinks``, ``card_lines``, ``gateway_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import geofence as g
from carewatch.operators import traffic
from carewatch.plans.inputs import check_positive_whole, inputs


def _pipeline(spark: SparkSession, folder: str, interval_s: int = g.BATCH_SECONDS) -> dict[str, DataFrame]:
    src = inputs(spark, folder)
    return g.geofence_pipeline(src.decoded, src.cards, src.gateways, interval_s)


def card_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card id in each reader positioning message."""
    return g.card_sightings(inputs(spark, folder).decoded)


def event_time_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Positioning messages dropped for a missing or invalid device time."""
    return g.event_time_rejects(inputs(spark, folder).decoded)


def zone_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Timed zone observations of monitored cards at registered readers, in 600 s batches."""
    return _pipeline(spark, folder)["observations"]


def observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation as one space-separated operator line."""
    return g.observation_lines(_pipeline(spark, folder)["observations"])


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations the geofence job ignores as late, with the newest earlier time."""
    return g.late_observations(_pipeline(spark, folder)["observations"])


def position_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted observations paired with their predecessor per card and block."""
    return _pipeline(spark, folder)["positions"]


def zone_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Every Enter and Leave of a monitored card within a block."""
    return _pipeline(spark, folder)["crossings"]


def crossing_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last crossing per batch, card and block."""
    return _pipeline(spark, folder)["bounds"]


def geofence_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Geofence alarm rows after collapsing each batch's crossings."""
    return _pipeline(spark, folder)["alarms"]


def position_state_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final position state per card and block: the last two accepted positions."""
    return g.latest_positions(_pipeline(spark, folder)["positions"])


def cards_outside_now(spark: SparkSession, folder: str) -> DataFrame:
    """Monitored cards whose latest accepted position in a block is outside."""
    return g.cards_outside(position_state_table(spark, folder))


def card_outings(spark: SparkSession, folder: str) -> DataFrame:
    """Leave crossings paired with the next Enter in the same block."""
    return g.card_outings(_pipeline(spark, folder)["crossings"])


def card_alarm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored card: alarms by direction, blocks, latest alarm time."""
    return g.card_alarm_summary(_pipeline(spark, folder)["alarms"])


def geofence_alarms_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily geofence alarms per block and direction, with distinct cards."""
    return g.geofence_alarms_daily(_pipeline(spark, folder)["alarms"])


def geofence_interval_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows, crossings and alarms under 60 s, 600 s, 1 h and 1 day batches."""
    src = inputs(spark, folder)
    return g.interval_sweep(src.decoded, src.cards, src.gateways)


def unknown_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Sighted card ids that match no card registry line."""
    src = inputs(spark, folder)
    return traffic.unknown_cards(g.card_sightings(src.decoded), src.cards)


def unknown_gateways(spark: SparkSession, folder: str) -> DataFrame:
    """Readers sending positioning messages that match no reader registry line."""
    src = inputs(spark, folder)
    return traffic.unknown_gateways(src.decoded, src.gateways)


def gateway_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messages, positioning messages and card ids per reader."""
    src = inputs(spark, folder)
    return traffic.gateway_traffic_daily(src.decoded, src.gateways)


def arrival_lag_by_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """Per reader: how late its positioning messages arrive."""
    return traffic.arrival_lag_by_gateway(inputs(spark, folder).decoded)


def unseen_monitored_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Monitored registry cards with no zone observation in the whole log."""
    src = inputs(spark, folder)
    stages = g.geofence_pipeline(src.decoded, src.cards, src.gateways)
    return g.unseen_monitored_cards(src.cards, stages["observations"], stages["sightings"])


def run_geofence_job(spark: SparkSession, folder: str, out_dir: str, interval_s=g.BATCH_SECONDS,
                     messages: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The whole geofence job over stored files; writes and returns the alarm table.

    Validates the interval, parses the card and reader registries (their bad
    lines go to ``registry_rejects``), decodes the log (undecodable messages
    go to ``uplink_rejects``), drops sightings with invalid device times
    (listed in ``event_time_rejects``), and writes the alarms in envelope
    form to ``alarms``, all below ``out_dir``. Each table gets a new version
    per run (``sources.versions``), so reruns replace what readers see and
    nothing is deleted. The log is parsed once, into ``messages``, and every
    table reads from that. Give ``messages``, the result of ``stage_messages``,
    if the log is parsed already.
    """
    from carewatch.operators import registry
    from carewatch.plans.inputs import stage_messages
    from carewatch.sources.versions import write_version
    interval_s = check_positive_whole("interval", interval_s)
    src = inputs(spark, folder)
    out = out_dir.rstrip("/")
    write_version(registry.registry_rejects(None, src.card_lines, src.gateway_lines), f"{out}/registry_rejects")
    decoded, rejects = messages or stage_messages(spark, src.uplinks, f"{out}/messages")
    write_version(rejects, f"{out}/uplink_rejects")
    write_version(g.event_time_rejects(decoded), f"{out}/event_time_rejects")
    alarms = g.geofence_pipeline(decoded, src.cards, src.gateways, interval_s)["alarms"]
    return spark.read.parquet(write_version(g.geofence_envelope(alarms), f"{out}/alarms"))


def geofence_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the geofence job with 600 s batches into a fresh folder of the shared space."""
    from carewatch.session import fresh_subdir
    return run_geofence_job(spark, folder, fresh_subdir(spark, "geofence-job"), 600)


def alarm_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per block and day: geofence alarms and their delay after the crossing."""
    return traffic.alarm_latency_daily(_pipeline(spark, folder)["alarms"])


def card_time_outside_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored card, block and UTC day: seconds spent outside, from closed outings."""
    return g.time_outside_daily(g.card_outings(_pipeline(spark, folder)["crossings"]))
