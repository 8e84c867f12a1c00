"""Erasure and residents, against plain Python over the test tables. The messages and people of the small cases are made up."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from carewatch import schemas
from carewatch.operators import erasure
from carewatch.plans.erasure import erase_cards
from carewatch.plans.inputs import inputs

UTC = dt.timezone.utc


def test_erased_ids_vanish_from_every_message(spark, tables_dir, tmp_path):
    src = inputs(spark, tables_dir)
    gone = {r.card_id for r in src.cards.where("line_id % 3 = 0").collect() if re.fullmatch("[0-9]+", r.card_id)}
    erased = spark.createDataFrame([(c,) for c in [*gone, *sorted(gone)[:3]]], "card_id string")
    alarms = spark.createDataFrame([(1, 1, {"card_id": min(gone)}), (1, 1, {"card_id": "other"}), (2, 2, {"address": min(gone)})], schemas.ALARM)
    positions = spark.createDataFrame([(min(gone), "a"), ("other", "a")], "card_id string, block string")
    written = erase_cards(erased, str(tmp_path), src.uplinks, src.card_lines, positions, alarms)

    def clean(text):
        return text and re.sub("[A-Za-z0-9]+", lambda m: "9" * len(m[0]) if m[0] in gone else m[0], text)
    want = Counter((r.seq, r.arrival_ts, r.msg_key, clean(r.value)) for r in src.uplinks.collect())
    log = spark.read.parquet(written["uplinks"])
    assert Counter(map(tuple, log.collect())) == want
    assert Counter(map(tuple, erasure.erased_messages(log, erased).collect())) == want
    lines = {r.line for r in spark.read.parquet(written["card_lines"]).collect()}
    assert lines == {r.line for r in src.card_lines.collect() if r.line.split(",")[0] not in gone}
    assert [r.card_id for r in spark.read.parquet(written["positions"]).collect()] == ["other"]
    assert spark.read.parquet(written["alarms"]).count() == 2


def test_erased_ids_may_differ_in_length(spark):
    """The messages are made up for the test."""
    log = spark.createDataFrame([(1, None, None, "12 345 6789 x12"), (2, None, None, None), (3, None, None, "345,345")],
                                "seq long, arrival_ts timestamp, msg_key string, value string")
    for ids, want in (["12", "345"], ["99 999 6789 x12", None, "999,999"]), ([], ["12 345 6789 x12", None, "345,345"]):
        erased = spark.createDataFrame([(i,) for i in ids], "card_id string")
        assert [r.value for r in erasure.erased_messages(log, erased).orderBy("seq").collect()] == want
