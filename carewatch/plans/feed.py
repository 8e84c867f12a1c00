"""The combined alarm feed over a folder holding all four input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import alarms as al
from carewatch.operators import geofence as g
from carewatch.operators import inactivity as ia
from carewatch.plans.geofence import run_geofence_job
from carewatch.plans.inactivity import DEFAULT_TICKS, run_inactivity_job
from carewatch.plans.inputs import inputs, stage_messages
from carewatch.session import fresh_subdir
from carewatch.sources import versions


def alarm_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs' alarm tables in one feed: alarm_time, event_type, extend."""
    messages = stage_messages(spark, inputs(spark, folder).uplinks, fresh_subdir(spark, "messages"))
    geofence = run_geofence_job(spark, folder, fresh_subdir(spark, "geofence-job"), messages=messages)
    inactivity = run_inactivity_job(spark, folder, fresh_subdir(spark, "inactivity-job"), messages=messages)
    return al.alarm_feed(geofence, inactivity)


def alarm_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm of the feed as its JSON payload."""
    return al.alarm_json(alarm_feed(spark, folder))


def keyed_alarms(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both jobs' alarms with their identity key, in envelope form, from one parse of the log."""
    src = inputs(spark, folder)
    decoded, _ = stage_messages(spark, src.uplinks, fresh_subdir(spark, "messages"))
    geofence = g.geofence_pipeline(decoded, src.cards, src.gateways)["alarms"]
    activity = ia.household_activity(ia.device_activity(decoded), src.devices)
    inactivity = ia.inactivity_alarms(ia.household_timeline(src.roster, activity, DEFAULT_TICKS), DEFAULT_TICKS)
    return al.keyed_geofence(geofence), al.keyed_inactivity(inactivity)


class AlarmStore:
    """A keyed alarm table kept as numbered versions (``sources.versions``).

    ``merge`` upserts a batch by alarm_key and writes the result as the next
    version, so a reader of the current version never sees a half-written
    table and a failed merge leaves the previous version intact. A store
    folder keeps its content across runs. Merging a batch that is already in
    the store changes nothing.
    """

    SCHEMA = "alarm_key string, alarm_time bigint, event_type int, extend map<string,string>"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.root = store_dir.rstrip("/")

    def current(self) -> DataFrame:
        if not versions.versions(self.spark, self.root):
            return self.spark.createDataFrame([], self.SCHEMA)
        return versions.read_latest(self.spark, self.root)

    def merge(self, batch: DataFrame) -> DataFrame:
        merged = al.merge_alarms(self.current(), batch.select("alarm_key", "alarm_time", "event_type", "extend"))
        return self.spark.read.parquet(versions.write_version(merged, self.root))


def upsert_alarm_store(spark: SparkSession, folder: str, store_dir: str) -> DataFrame:
    """Merge the geofence and then the inactivity alarms into a new alarm store."""
    store = AlarmStore(spark, store_dir)
    keyed_g, keyed_i = keyed_alarms(spark, folder)
    store.merge(keyed_g)
    return store.merge(keyed_i)


def alarm_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm store after merging both jobs' alarms, in a fresh shared folder."""
    return upsert_alarm_store(spark, folder, fresh_subdir(spark, "alarm-store"))
