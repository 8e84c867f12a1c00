"""Log decoding and feed-health reports over a folder with the ``uplinks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.operators import decode, traffic
from carewatch.plans.inputs import inputs


def uplink_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed messages, one per decodable log position."""
    return inputs(spark, folder).decoded


def uplink_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable log positions with the first reason they fail."""
    return decode.rejected_messages(inputs(spark, folder).uplinks)


def uplink_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON fields of every decoded message as text attributes."""
    return decode.message_attributes(inputs(spark, folder).uplinks)


def app_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages and devices per application id and day."""
    return traffic.app_traffic_daily(inputs(spark, folder).decoded)


def daily_active_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active devices per application id and day."""
    return traffic.daily_active_devices_approx(inputs(spark, folder).decoded)


def uplink_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, decoded and positioning messages per 600 s arrival batch."""
    return traffic.batch_sizes(inputs(spark, folder).classified)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily replayed rows and payloads resent under a new log position."""
    return traffic.redelivery_report(inputs(spark, folder).uplinks)


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per application id."""
    return traffic.arrival_lag_quantiles(inputs(spark, folder).decoded)


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten decoded messages of each 600 s batch."""
    return traffic.batch_preview(inputs(spark, folder).decoded)


def ingest_log(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Batch ingest: decode the log once, write decoded messages and a quarantine.

    Each log row is parsed once; the classification, one row per position
    (raw text kept only for rejects), is staged below ``classified`` and
    the two tables are split from it: ``decoded`` and ``rejects`` below
    ``out_dir``. Every run writes new versions, so a rerun replaces what
    readers see rather than appending. Returns one row per outcome:
    decoded, rejected and replayed (rows minus positions).
    """
    from carewatch.plans.inputs import stage_messages
    from carewatch.sources.versions import write_version
    src = inputs(spark, folder)
    out = out_dir.rstrip("/")
    decoded, rejects = stage_messages(spark, src.uplinks, f"{out}/classified")
    decoded_path = write_version(decoded, f"{out}/decoded")
    rejects_path = write_version(rejects, f"{out}/rejects")
    tags = (spark.read.parquet(decoded_path).select(F.lit("decoded").alias("tag"))
            .unionByName(spark.read.parquet(rejects_path).select(F.lit("rejected").alias("tag")))
            .unionByName(src.uplinks.select(F.lit("row").alias("tag"))))
    totals = tags.agg(F.count_if(F.col("tag") == "decoded").alias("d"),
                      F.count_if(F.col("tag") == "rejected").alias("r"),
                      F.count_if(F.col("tag") == "row").alias("n"))
    outcomes = F.array(
        F.struct(F.lit("decoded").alias("outcome"), F.col("d").alias("n_rows")),
        F.struct(F.lit("rejected").alias("outcome"), F.col("r").alias("n_rows")),
        F.struct(F.lit("replayed").alias("outcome"), (F.col("n") - F.col("d") - F.col("r")).alias("n_rows")))
    return totals.select(F.explode(outcomes).alias("o")).select("o.outcome", "o.n_rows")


def uplink_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-ingest the log into a fresh folder of the shared space."""
    from carewatch.session import fresh_subdir
    return ingest_log(spark, folder, fresh_subdir(spark, "uplink-ingest"))
