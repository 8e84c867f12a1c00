"""Readers, Kafka shaping, clocks and the console preview.

Record keys, values and file lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from carewatch.operators import registry
from carewatch.sources import tables


def test_registry_text_file_lines_are_kept_as_they_are(spark, tmp_path):
    path = tmp_path / "cards.csv"
    path.write_text("card_id,class\nc1,0\n\nc2, 1\nc3,1,extra\n", encoding="utf-8")
    lines = tables.read_text_lines(spark, str(path))
    assert sorted(r.line for r in lines.collect()) == sorted(["card_id,class", "c1,0", "", "c2, 1", "c3,1,extra"])
    assert lines.select("line_id").distinct().count() == 5
    assert sorted(tuple(r)[1:] for r in registry.card_registry(lines).collect()) == [("c1", 0), ("c3", 1)]
