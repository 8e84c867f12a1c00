"""Text rules at the end of a value, half-written table versions, and the shared folder.

The messages and lines are made up for the tests, some of them deliberately broken.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carewatch.functions import jsontext, text, timecols
from carewatch.operators import decode, geofence as g, traffic
from carewatch.session import fresh_subdir
from carewatch.sources import versions

SHAPES = [('{"a":1}', "object"), (' \t{"a":{}}\r\n', "object"), ('{"a":1}}', "not_json"), ('{"a":1} {"a":2}', "not_json"),
          ('{"a":1}] [{"a":2}', "not_json"), ('{"a":1},{"a":2}', "not_json"), ('{"a":1},2', "not_json"), ("[1]", "other"),
          ("null", "other"), ("1", "other"), ("1 2", "not_json"), ("", "not_json"), (" ", "not_json"), (None, "null"),
          ("{'a':1}", "not_json"), ('{"a":1', "not_json"), ('"x"', "other"), ("{}", "object"), ("]", "not_json")]


def test_text_after_a_message_is_no_json(spark):
    rows = spark.createDataFrame([(v, s) for v, s in SHAPES], "value string, want string")
    rows = rows.withColumn("doc", jsontext.parse_json(F.col("value")))
    found = rows.select("value", "want", jsontext.json_shape(F.col("value"), F.col("doc")).alias("shape"),
                        jsontext.field_text(F.col("doc"), "$.a").alias("a")).collect()
    assert [(r["value"], r["shape"]) for r in found] == SHAPES
    assert found[0]["a"] == "1"


NUMBERS = [("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ("12", "12"), ("100000000000000000000000000000000000000000.10",
           "100000000000000000000000000000000000000000.10"), ('"1.50"', "1.50"), ('"a, 1.50, \\"2\\","', 'a, 1.50, "2",'),
           ("true", "true"), (" 7.0 ", "7.0"), ("1E+2", "1E+2")]


def test_numbers_keep_the_text_they_were_sent_with(spark):
    values = [f'{{"appId":"A","deveui":{n},"timestamp":{n},"snr":3.20,"dataDecode":{{"values":{{"ids":[{n},null,"x"]}}}}}}'
              for n, _ in NUMBERS] + ['{"appId":"A","deveui":01.50}', '{"appId":"A","deveui":1,1.50:2}']
    log = spark.createDataFrame(list(enumerate(values)), "seq long, value string").withColumn(
        "arrival_ts", F.timestamp_seconds(F.lit(0)))
    found = {r["seq"]: r for r in decode.decoded_messages(log).collect()}
    assert sorted(found) == list(range(len(NUMBERS)))
    for seq, (_, text_sent) in enumerate(NUMBERS):
        row = found[seq]
        assert (row["device_id"], row["device_time"], row["card_ids"]) == (
            text_sent.lower(), text_sent, [text_sent, None, "x"])


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_line_ends_belong_to_the_last_field(spark, end):
    row = spark.range(1).select(
        F.size(text.split_fields(F.lit(f"d1,{end}"))).alias("fields"), text.plain_int(F.lit(f"0{end}")).alias("number"),
        timecols.device_time_reason(F.lit(f"2026-03-02T00:00:00.000Z{end}")).alias("reason")).first()
    assert tuple(row) == (2, None, "format")


def test_half_written_version_is_passed_over(spark):
    table = fresh_subdir(spark, "versions-test")
    versions.write_version(spark.range(3), table)
    os.makedirs(f"{table.removeprefix('file:')}/v000002")
    assert versions.read_latest(spark, table).count() == 3
    assert versions.write_version(spark.range(4), table).endswith("v000003")
    assert versions.read_latest(spark, table).count() == 4


def test_messages_without_a_type_count_as_not_positioning(spark):
    rows = spark.sql("SELECT 1L seq, timestamp'2026-03-02 00:00:00' arrival_ts, CAST(NULL AS string) reason, "
                     "'APP_FENCE' app_id, CAST(NULL AS string) msg_type")
    assert traffic.batch_sizes(rows).first()["n_positioning"] == 0
