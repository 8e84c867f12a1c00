"""The two state tables kept by upserts: where each card is, and when each household was last active.

Rows of the log's batches or ticks are merged one day after the other, in order,
and every merge writes the next version of the table. A merge keeps the newest
row of each key, so a day holds many batches at once, and a day that is merged
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.functions.timecols import utc_day_of_bucket
from carewatch.operators import geofence as g
from carewatch.operators import inactivity as ia
from carewatch.plans.inactivity import DEFAULT_TICKS
from carewatch.plans.inputs import inputs
from carewatch.session import fresh_subdir
from carewatch.sources.versions import write_version


def upserted_by_day(seed: DataFrame, updates: DataFrame, bucket: str, interval_s: int,
                    merge: Callable[[DataFrame, DataFrame], DataFrame], store: str) -> DataFrame:
    """Merge ``updates`` into ``seed`` day by day of their ``bucket``; returns the last version of the table."""
    spark = seed.sparkSession
    dated = updates.withColumn("day", utc_day_of_bucket(F.col(bucket), interval_s))
    dated = spark.read.schema(dated.schema).parquet(
        write_version(dated.repartitionByRange("day", bucket), f"{store}/updates", ("day",)))
    table = spark.read.parquet(write_version(seed, f"{store}/table"))
    for row in dated.select("day").distinct().orderBy("day").collect():
        merged = merge(table, dated.where(F.col("day") == row.day))
        table = spark.read.parquet(write_version(merged, f"{store}/table"))
    return table


def upserted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Last two accepted positions per card and block, from a table that every day's batches are merged into."""
    src = inputs(spark, folder)
    positions = g.geofence_pipeline(src.decoded, src.cards, src.gateways)["positions"]
    return upserted_by_day(g.empty_position_table(spark), positions, "batch_id", g.BATCH_SECONDS, g.merge_position_table,
                           fresh_subdir(spark, "positions")).drop("last_batch_id")


def upserted_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's last activity, from a table seeded with the roster that every day's ticks are merged into."""
    src, ticks = inputs(spark, folder), DEFAULT_TICKS
    activity = ia.household_activity(ia.device_activity(src.decoded, ticks.interval_s), src.devices)
    counters = ia.activity_counters(ia.household_timeline(src.roster, activity, ticks))
    return upserted_by_day(ia.seed_household_state(src.roster, ticks), counters, "tick", ticks.interval_s,
                           lambda table, day: ia.merge_household_state(table, day, ticks),
                           fresh_subdir(spark, "households"))
