"""Declared schemas of the inputs and of the shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The message log: one row per delivered broker record.
UPLINKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# The household-sensor lists: one row per text line, tagged with its list.
DEVICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("list_name", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

# The card list and the card-reader list: one row per text line.
REGISTRY_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Decoded messages, one per log position.
DECODED = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("device_id", T.StringType(), False),
    T.StructField("app_id", T.StringType(), False),
    T.StructField("msg_type", T.StringType(), True),
    T.StructField("device_time", T.StringType(), True),
    T.StructField("card_ids", T.ArrayType(T.StringType(), True), True),
])

# Quarantined messages with the first reason they fail.
REJECTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])

# The alarm envelope shared by both jobs.
ALARM = T.StructType([
    T.StructField("alarm_time", T.LongType(), False),
    T.StructField("event_type", T.IntegerType(), False),
    T.StructField("extend", T.MapType(T.StringType(), T.StringType()), False),
])
