"""Decode the message log into typed messages, and quarantine the rest.

Every log row is classified once: strict JSON parse (a VARIANT), shape check,
then the two required fields ``deveui`` and ``appId``. Copies of a log
position (a replay) are equal in every column and so decode alike; they are
collapsed after decoding, on the narrow decoded columns, so the shuffle that
removes them never carries the raw text of good messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import jsontext

#: Where the fields of a message stand in it.
FIELD_PATHS = {"deveui": "$.deveui", "app_id": "$.appId", "msg_type": "$.dataDecode.type", "device_time": "$.timestamp"}
CARD_IDS_PATH = "$.dataDecode.values.ids"
#: Fields without which a message is rejected.
REQUIRED_FIELDS = ("deveui", "app_id")
DECODED_COLUMNS = ["seq", "arrival_ts", "device_id", "app_id", "msg_type", "device_time", "card_ids"]


def classify(uplinks: DataFrame, with_attributes: bool = False, columns: Sequence[str] = DECODED_COLUMNS) -> DataFrame:
    """Every log row with its decoded fields and ``reason`` (null when decodable).

    Reasons, first that applies: 'null', 'not_json', 'not_object',
    'no_deveui', 'no_appid'. With ``with_attributes`` an ``attributes``
    column holds the top-level fields as a text map, from the same parse.
    Of the decoded columns only ``columns`` are given, as each field costs time.
    """
    names = [name for name in (*FIELD_PATHS, "card_ids") if name in (*REQUIRED_FIELDS, *columns)]
    parsed = uplinks.select("seq", "arrival_ts", "value",
                            jsontext.parse_json(F.col("value")).alias("doc"))
    doc = F.col("doc")
    fields = parsed.select(
        "seq", "arrival_ts", "value",
        jsontext.json_shape(F.col("value"), doc).alias("shape"),
        *_fields(doc, names),
        *([jsontext.top_level_fields(doc).alias("attributes")] if with_attributes else []))
    fields = _with_number_text(fields, names)
    shape = F.col("shape")
    reason: Column = (F.when(shape == "null", F.lit("null"))
                      .when(shape == "not_json", F.lit("not_json"))
                      .when(shape == "other", F.lit("not_object"))
                      .when(F.col("deveui").isNull(), F.lit("no_deveui"))
                      .when(F.col("app_id").isNull(), F.lit("no_appid")))
    decoded = fields.withColumn("device_id", F.lower("deveui")).withColumn("reason", reason)
    return decoded.select("seq", "arrival_ts", "value", "reason", *(c for c in DECODED_COLUMNS[2:] if c in columns),
                          *(["attributes"] if with_attributes else []))


def _fields(doc: Column, names: list[str]) -> list[Column]:
    """The named fields of a parsed message as text."""
    return [jsontext.field_text_array(doc, CARD_IDS_PATH).alias(name) if name == "card_ids"
            else jsontext.field_text(doc, FIELD_PATHS[name]).alias(name) for name in names]


def _with_number_text(fields: DataFrame, names: list[str]) -> DataFrame:
    """Give fields that were sent as numbers the text they were sent with.

    Only messages with such a field are parsed again, so the usual message,
    whose ids are strings, costs one parse.
    """
    card_ids = jsontext.text_from_field(F.col("value"), CARD_IDS_PATH.split(".")[-1])
    numeric = reduce(Column.__or__, [
        F.col(name).isNotNull() & jsontext.may_list_numbers(card_ids) if name == "card_ids" else jsontext.may_be_number(F.col(name))
        for name in names])
    # A lambda binds the second parse, so that it runs once for all fields.
    again = F.transform(F.array(jsontext.parse_json_exactly(F.col("value"))), lambda doc: F.struct(*_fields(doc, names)))[0]
    exact = F.when(F.coalesce(numeric, F.lit(False)) & (F.col("shape") == "object"), again)
    return fields.withColumn("exact", exact).select(
        *(F.when(F.col("exact").isNull(), F.col(c)).otherwise(F.col(f"exact.{c}")).alias(c) if c in names else F.col(c)
          for c in fields.columns))


def classified_positions(uplinks: DataFrame, with_attributes: bool = False) -> DataFrame:
    """``classify`` output with one row per log position.

    The raw text is kept for rejected rows only, so the de-duplicating
    shuffle stays narrow. Filtering happens after this aggregate, which
    keeps Catalyst from pushing the reason test below the parse and
    repeating the parse in it.
    """
    rows = (classify(uplinks, with_attributes)
            .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    return rows.dropDuplicates(["seq"])


def decoded_messages(uplinks: DataFrame) -> DataFrame:
    """One typed message per decodable log position.

    Columns: seq, arrival_ts, device_id (lower-cased), app_id, msg_type,
    device_time (text, not parsed), card_ids (array of text).
    """
    return (classified_positions(uplinks)
            .where(F.col("reason").isNull())
            .select(*DECODED_COLUMNS))


def rejected_messages(uplinks: DataFrame) -> DataFrame:
    """One row per undecodable log position: seq, arrival_ts, reason, value."""
    return (classified_positions(uplinks)
            .where(F.col("reason").isNotNull())
            .select("seq", "arrival_ts", "reason", "value"))


def message_attributes(uplinks: DataFrame) -> DataFrame:
    """Flatten each decoded message's top-level fields into text attributes.

    One row per message and non-null top-level field: seq, attr_key,
    attr_value. Strings give their content, numbers and literals their JSON
    text, objects and arrays compact JSON. A repeated field keeps its last
    value.
    """
    kept = classified_positions(uplinks, with_attributes=True).where(F.col("reason").isNull())
    return kept.select("seq", F.explode("attributes").alias("attr_key", "attr_value"))
