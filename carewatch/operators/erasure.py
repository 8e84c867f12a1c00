"""Erase people who withdrew their consent from stored messages and from what was derived from them.

``erased`` tables have one row for each ``card_id`` to erase. Everyone else's
rows stay as they are, byte by byte, and erasing again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions.text import field, split_fields

# A run of ASCII letters and digits, as ids appear in messages, and the text between two runs.
RUN, GAP = "[A-Za-z0-9]+", "[^A-Za-z0-9]+"


def erased_messages(uplinks: DataFrame, erased: DataFrame) -> DataFrame:
    """The message log with every erased id in a text replaced by as many digits 9.

    Ids are found wherever they stand, also in messages that are cut short.
    Only positions and ids are joined with the erased cards, not the texts, and
    of the ids only those that are as long as an erased one.
    """
    runs = F.array_distinct(F.regexp_extract_all("value", F.lit(RUN), F.lit(0)))
    lengths = erased.agg(F.collect_set(F.char_length("card_id")).alias("lengths"))
    ids = F.filter("runs", lambda run: F.array_contains("lengths", F.char_length(run)))
    found = (uplinks.select("seq", runs.alias("runs")).crossJoin(F.broadcast(lengths))
             .select("seq", F.explode(ids).alias("card_id")).join(erased.select("card_id").distinct(), "card_id")
             .groupBy("seq").agg(F.collect_set("card_id").alias("found")))
    pieces = F.regexp_extract_all("value", F.lit(f"{RUN}|{GAP}"), F.lit(0))
    cleaned = F.array_join(F.transform(pieces, lambda piece: F.when(
        F.array_contains("found", piece), F.repeat(F.lit("9"), F.char_length(piece))).otherwise(piece)), "")
    return (uplinks.join(found, "seq", "left")
            .select("seq", "arrival_ts", "msg_key", F.when(F.col("found").isNull(), F.col("value")).otherwise(cleaned).alias("value")))


def erased_card_lines(card_lines: DataFrame, erased: DataFrame) -> DataFrame:
    """The card list without the lines of erased cards."""
    return _without(card_lines, field(split_fields(F.col("line")), 1), erased)


def erased_positions(positions: DataFrame, erased: DataFrame) -> DataFrame:
    """A position table without erased cards."""
    return _without(positions, F.col("card_id"), erased)


def erased_alarms(alarms: DataFrame, erased: DataFrame) -> DataFrame:
    """Stored alarms without those that name an erased card."""
    named = F.coalesce(F.try_element_at("extend", F.lit("card_id")), F.try_element_at("extend", F.lit("older_id")))
    return _without(alarms, named, erased)


def _without(rows: DataFrame, card: F.Column, erased: DataFrame) -> DataFrame:
    gone = erased.select(F.col("card_id").alias("erased_card"))
    return rows.join(gone, card == F.col("erased_card"), "left_anti")
