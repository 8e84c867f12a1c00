"""Readers for a folder of input tables, with declared schemas.

A folder holds one Parquet table per input: ``uplinks`` (the message log),
``device_lines``, ``card_lines`` and ``gateway_lines`` (registry files as
text lines). Schemas are declared, never inferred; Parquet column pruning and
filter pushdown apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_uplinks(spark: SparkSession, folder: str) -> DataFrame:
    """The message log: seq, arrival_ts, msg_key, value."""
    return spark.read.schema(schemas.UPLINKS).parquet(table_path(folder, "uplinks"))


def read_device_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both household-sensor lists: line_id, list_name, line."""
    return spark.read.schema(schemas.DEVICE_LINES).parquet(table_path(folder, "device_lines"))


def read_card_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The card list: line_id, line."""
    return spark.read.schema(schemas.REGISTRY_LINES).parquet(table_path(folder, "card_lines"))


def read_gateway_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The card-reader list: line_id, line."""
    return spark.read.schema(schemas.REGISTRY_LINES).parquet(table_path(folder, "gateway_lines"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A registry kept as a plain text file: line_id (position) and line.

    ``spark.read.text`` keeps every line as it is, with no quoting rules,
    which is how registry files are meant to be read. Line ids are unique
    but not consecutive.
    """
    from pyspark.sql import functions as F
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
