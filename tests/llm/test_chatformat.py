"""Chat formatting: every layout, exact round trips, and the table query against plain Python.

The chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carewatch.llm import chatformat as cf
from carewatch.llm import queries

ODD_TEXTS = ["", None, "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", r"<\\|", "<", "|>", "a<|", "\n\n", "zwölf 日本 🙂" * 3, "x" * 300_000]

RECORDS = {
    "messages": {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "score": 1},
    "conversations": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    "instruction with input": {"instruction": "q", "input": "", "output": "a"},
    "instruction": {"instruction": "q", "output": "a"},
    "prompt": {"prompt": "q", "response": "a"},
    "completion": {"prompt": "q", "completion": "a", "text": None},
    "question": {"question": "q", "answer": "a"},
}


def test_every_layout_gives_the_same_turns(spark):
    rows = [(name, json.dumps(record)) for name, record in RECORDS.items()]
    rows += [("both", '{"instruction": "do", "input": "this", "output": "done"}'), ("null", None), ("cut", '{"prompt": "q'),
             ("unknown", '{"title": "x"}'), ("none", '{"messages": []}')]
    table = spark.createDataFrame(rows, "id string, record string")
    got = defaultdict(list)
    for r in cf.canonical_turns(table, "id", F.col("record")).orderBy("conv_id", "turn").collect():
        got[r.conv_id].append((r.layout, r.role, r.text))
    for name in RECORDS:
        assert got[name] == [(name, "user", "q"), (name, "assistant", "a")]
    assert got["both"][0] == ("instruction with input", "user", "do\n\nthis")
    assert all(got[name] == [(None, None, None)] for name in ("null", "cut", "unknown", "none"))


def _turn_rows():
    """Ids, turns, roles and texts with nulls, ties and repeated rows."""
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"), (2, None, "assistant", "first")]
    return rows + [(3, 0, None, None), (None, 0, "tool\nof <|trade|>", "x"), (4, 5, "assistant", "<|a")]


def _expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, said in conversations.items():
        said = [(role, text) for _, _, role, text in sorted(said)]
        out[conv] = said, "".join(text for role, text in said if role == "assistant")
    return out


def test_formatting_can_be_read_back(spark):
    rows = _turn_rows()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    got = cf.format_conversations(table.repartition(4)).select(
        "*", cf.read_turns(F.col("formatted")).alias("turns"),
        cf.read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()
    want = _expected(rows)
    assert len(got) == len(want)
    for r in got:
        said, trained = want[r.conv_id]
        assert [tuple(t) for t in r.turns] == said and "".join(r.trained) == trained
        assert r.formatted.count(cf.START) == r.formatted.count(cf.END) == len(said)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cf.format_conversations(none).count() == 0
    assert queries.conversation_digests(none, spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_digests_of_the_table(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    records = spark.createDataFrame([(-1, json.dumps(RECORDS["messages"]))], "conv_id long, record string")
    want = _expected([tuple(r) for r in rows.select("conv_id", "turn", "role", "text").collect()]
                     + [(-1, 0, "user", "q"), (-1, 1, "assistant", "a")])

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in queries.conversation_digests(rows, records).collect()}
    assert got.keys() == want.keys()
    for conv, (said, trained) in want.items():
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))
