"""Shared inputs of every plan: the decoded log and the parsed registries.

Each plan function takes a session and a folder of input tables, configures
the session (UTC, strict JSON) and composes operators lazily; nothing runs
until the result is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import decode, registry
from carewatch.session import configure
from carewatch.sources import tables


@dataclass
class Inputs:
    spark: SparkSession
    folder: str

    @property
    def uplinks(self) -> DataFrame:
        return tables.read_uplinks(self.spark, self.folder)

    @property
    def classified(self) -> DataFrame:
        return decode.classify(self.uplinks)

    @property
    def decoded(self) -> DataFrame:
        return decode.decoded_messages(self.uplinks)

    @property
    def device_lines(self) -> DataFrame:
        return tables.read_device_lines(self.spark, self.folder)

    @property
    def card_lines(self) -> DataFrame:
        return tables.read_card_lines(self.spark, self.folder)

    @property
    def gateway_lines(self) -> DataFrame:
        return tables.read_gateway_lines(self.spark, self.folder)

    @property
    def devices(self) -> DataFrame:
        return registry.device_registry(self.device_lines)

    @property
    def cards(self) -> DataFrame:
        return registry.card_registry(self.card_lines)

    @property
    def gateways(self) -> DataFrame:
        return registry.gateway_registry(self.gateway_lines)

    @property
    def roster(self) -> DataFrame:
        return registry.household_roster(self.devices)


def inputs(spark: SparkSession, folder: str) -> Inputs:
    configure(spark)
    return Inputs(spark, folder)


def check_positive_whole(name: str, value) -> int:
    """Validate a job parameter: a positive whole number."""
    if isinstance(value, bool) or not isinstance(value, int):
        if isinstance(value, str) and value.strip().lstrip("+").isdigit():
            value = int(value)
        else:
            raise ValueError(f"{name} must be a positive whole number, got {value!r}")
    if value <= 0:
        raise ValueError(f"{name} must be a positive whole number, got {value!r}")
    return value


def stage_messages(spark: SparkSession, uplinks: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Classify the log once and write it; return (decoded, rejects) read back.

    A job that writes several tables from the log parses every message once
    this way, and the written table also cuts the lineage, so a lost
    executor costs a re-read, not a re-parse of the whole log. The table is
    written as a new version below ``path``.
    """
    from pyspark.sql import functions as F
    from carewatch.operators import decode
    from carewatch.sources.versions import write_version
    staged = spark.read.parquet(write_version(decode.classified_positions(uplinks), path))
    decoded = staged.where(F.col("reason").isNull()).select(*decode.DECODED_COLUMNS)
    rejects = staged.where(F.col("reason").isNotNull()).select("seq", "arrival_ts", "reason", "value")
    return decoded, rejects
