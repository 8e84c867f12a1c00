"""Feed-health reports over the message log: routing, batch sizes, redelivery,
arrival delay, unknown senders.

All are aggregations with partial (map-side) combining; distinct counts that
only need to be approximate use HyperLogLog sketches, and quantiles use
Greenwald-Khanna summaries, both merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.timecols import bucket, device_timestamp, lag_seconds, utc_day
from carewatch.operators.geofence import FENCE_APP, POSITION_TYPE, positioning_messages


def app_traffic_daily(decoded: DataFrame) -> DataFrame:
    """Decoded messages and distinct devices per application id and UTC day."""
    return (decoded.groupBy("app_id", utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("device_id").alias("n_devices")))


def daily_active_devices_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per application id and UTC day (HyperLogLog++)."""
    return (decoded.groupBy("app_id", utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("n_devices_est")))


def batch_sizes(classified: DataFrame, interval_s: int = 600) -> DataFrame:
    """Per arrival batch: log rows, distinct positions, decoded and positioning messages.

    ``classified`` is ``decode.classify`` output. Copies of a position share
    its arrival time, so they fall in one batch.
    """
    per_seq = (classified
               .groupBy(bucket(F.col("arrival_ts"), interval_s).alias("batch_id"), "seq")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.max(F.col("reason").isNull().cast("int")).alias("decoded"),
                    F.max(F.when(F.col("reason").isNull() & (F.col("app_id") == FENCE_APP)
                                 & (F.col("msg_type") == POSITION_TYPE), 1).otherwise(0)).alias("positioning")))
    return per_seq.groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"),
        F.sum("decoded").cast("bigint").alias("n_decoded"),
        F.sum("positioning").cast("bigint").alias("n_positioning"))


def redelivery_report(uplinks: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct positions, replayed rows, and payloads resent
    under a new position.

    A position is resent when a smaller position carries the same text. Each
    distinct text has exactly one first position, so the resent count of a
    day is its positions with text minus the texts first seen that day; no
    join is needed, and one text repeated very often is just one partial
    aggregate. Texts are grouped by their SHA-256 digest.
    """
    per_seq = (uplinks.select("seq", utc_day(F.col("arrival_ts")).alias("day"),
                              F.sha2(F.col("value"), 256).alias("digest"))
               .groupBy("seq")
               .agg(F.first("day").alias("day"), F.first("digest", ignorenulls=True).alias("digest"),
                    F.count(F.lit(1)).alias("copies")))
    per_day = per_seq.groupBy("day").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"),
        F.count("digest").alias("n_with_text"))
    firsts = (per_seq.where(F.col("digest").isNotNull())
              .groupBy("digest").agg(F.min_by("day", "seq").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n_first")))
    return (per_day.join(firsts, "day", "left")
            .select("day", "n_rows", "n_messages",
                    (F.col("n_rows") - F.col("n_messages")).alias("n_replayed"),
                    (F.col("n_with_text") - F.coalesce("n_first", F.lit(0))).cast("bigint").alias("n_resent")))


def _with_lag(decoded: DataFrame) -> DataFrame:
    device_ts = device_timestamp(F.col("device_time"))
    return (decoded.withColumn("_device_ts", device_ts).where(F.col("_device_ts").isNotNull())
            .withColumn("lag_s", lag_seconds(F.col("arrival_ts"), F.col("_device_ts"))))


def arrival_lag_by_gateway(decoded: DataFrame) -> DataFrame:
    """Per card reader: positioning messages, those over 60 s late, max and mean delay."""
    return (_with_lag(positioning_messages(decoded))
            .groupBy(F.col("device_id").alias("gateway_id"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("lag_s") > 60).alias("n_late_60s"),
                 F.max("lag_s").alias("max_lag_s"), F.avg("lag_s").alias("mean_lag_s")))


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per application: message count and approximate 50th, 90th, 99th delay percentiles."""
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return (_with_lag(decoded).groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
            .select("app_id", "n_messages", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")))


def unknown_cards(sightings: DataFrame, cards: DataFrame) -> DataFrame:
    """Sighted card ids matching no card line (any class), with sighting stats."""
    per_card = sightings.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_sightings"), F.count_distinct("gateway_id").alias("n_gateways"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    return per_card.join(cards.select("card_id").distinct(), "card_id", "left_anti")


def unknown_gateways(decoded: DataFrame, gateways: DataFrame) -> DataFrame:
    """Readers sending positioning messages that match no reader line."""
    per_reader = (positioning_messages(decoded).groupBy(F.col("device_id").alias("gateway_id"))
                  .agg(F.count(F.lit(1)).alias("n_messages"), F.min("arrival_ts").alias("first_arrival"),
                       F.max("arrival_ts").alias("last_arrival")))
    return per_reader.join(gateways.select("gateway_id").distinct(), "gateway_id", "left_anti")


def gateway_traffic_daily(decoded: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per reader and UTC day: messages, positioning messages, card ids seen, registered flag."""
    fence = decoded.where(F.col("app_id") == FENCE_APP)
    is_pos = F.col("msg_type") == POSITION_TYPE
    ids_seen = F.when(is_pos, F.size(F.filter(F.coalesce("card_ids", F.array().cast("array<string>")),
                                              lambda x: x.isNotNull()))).otherwise(F.lit(0))
    daily = (fence.groupBy(F.col("device_id").alias("gateway_id"), utc_day(F.col("arrival_ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(is_pos).alias("n_positioning"),
                  F.sum(ids_seen).cast("bigint").alias("n_card_ids")))
    known = gateways.select("gateway_id").distinct().withColumn("registered", F.lit(True))
    return (daily.join(known, "gateway_id", "left")
            .withColumn("registered", F.coalesce("registered", F.lit(False))))


def batch_preview(decoded: DataFrame, interval_s: int = 600, rows: int = 10) -> DataFrame:
    """At most ``rows`` messages of each arrival batch, the smallest positions first.

    The rank filter lets Spark keep only the top rows of each batch within
    every partition before the shuffle, so a very busy batch ships at most
    ``rows`` rows per partition.
    """
    with_batch = decoded.select(bucket(F.col("arrival_ts"), interval_s).alias("batch_id"),
                                "seq", "device_id", "app_id")
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy("seq"))
    return with_batch.withColumn("_rank", rank).where(F.col("_rank") <= rows).drop("_rank")


# Message type of a household sensor's low-battery report.
LOW_BATTERY_TYPE = "低电量"


def low_battery_devices(decoded: DataFrame, devices: DataFrame) -> DataFrame:
    """Household sensors reporting low battery: when first and last, how often,
    and whether the device is registered, for maintenance rounds."""
    from carewatch.operators.inactivity import ACTIVITY_APPS
    low = decoded.where(F.col("app_id").isin(*ACTIVITY_APPS) & (F.col("msg_type") == LOW_BATTERY_TYPE))
    per_device = low.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_low_battery"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    known = devices.select("device_id").distinct().withColumn("registered", F.lit(True))
    return (per_device.join(known, "device_id", "left")
            .withColumn("registered", F.coalesce("registered", F.lit(False))))


def alarm_latency_daily(alarms: DataFrame) -> DataFrame:
    """Per block and UTC day of the crossing: geofence alarms and how long after the
    crossing they are raised (alarm time minus device time), mean and worst."""
    latency = (F.col("alarm_time") - F.unix_millis("event_ts")) / F.lit(1000.0)
    return (alarms.groupBy("block", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_alarms"), F.avg(latency).alias("mean_latency_s"),
                 F.max(latency).alias("max_latency_s")))
