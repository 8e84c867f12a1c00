"""Vector codes against a plain restatement that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from carewatch.llm import queries, vectorcode as vc


def plain_codes(rows):
    """(id, label, vector) rows to {id: (code, error)} and the hash of the codebooks, in Python integers."""
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // 4 if kept else 0
    codes, errors, final = {i: "" for i, _, _ in kept}, {i: 0 for i, _, _ in kept}, []
    for part in range(4):
        points = [v[part * width:(part + 1) * width] for _, _, v in kept]
        book = [list(p) for p in points[:256]]

        def assign():
            table, own = np.array(book, dtype=np.int64), np.array(points, dtype=np.int64)
            return [int(((table - p) ** 2).sum(1).argmin()) for p in own]
        for _ in range(4):
            chosen = assign()
            for entry in set(chosen):
                members = [p for p, c in zip(points, chosen) if c == entry]
                book[entry] = [sum(column) // len(members) for column in zip(*members)]
        for (i, _, _), point, entry in zip(kept, points, assign()):
            codes[i] += f"{entry:02x}"
            errors[i] += sum((a - b) ** 2 for a, b in zip(point, book[entry]))
        final += [v for entry in book for v in entry]
    return {i: (codes[i], errors[i]) for i in codes}, hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()


def test_codes_of_the_table(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    want, books = plain_codes(rows)
    labels, of_label = {i: label for i, label, _ in rows}, {}
    for i, (_, error) in want.items():
        of_label[labels[i]] = of_label.get(labels[i], 0) + error
    got = queries.vector_codes(spark, tables_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert all(r.label_error == of_label[labels[r.vec_id]] and r.codebooks_sha256 == books for r in got)


def test_many_copies_ties_and_unusable_vectors(spark):
    rng = random.Random(5)
    rows = [(i, 0, [rng.choice([-0.5, 0.0, 0.25, 3.0]) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, 1, [0.125] * 8) for i in range(900)]
    rows += [(-1, 1, None), (-2, 1, [float("nan")] * 8), (-3, 1, [None] + [1.0] * 7), (-4, 1, [float("-inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, code int, v array<double>").repartition(3)
    want, books = plain_codes(rows)
    coded, found = vc.compress(table, "v", "vec_id")
    got = coded.selectExpr("row.vec_id", "row.code AS own", "code", "error").collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and found.sha256() == books


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [1.0, 2.0, 3.0, 4.0]), (2, [1.0]), (2, []), (3, [1e300, 0.0, -1e300, 1.0])]])
def test_odd_tables(spark, rows):
    coded, _ = vc.compress(spark.createDataFrame(rows, "id long, v array<double>"), "v", "id")
    assert coded.count() == sum(v is not None and len(v) == 4 for _, v in rows)


def test_hilbert_order_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(16) for y in range(16) for z in range(16)])
    steps = np.abs(np.diff(grid[vc.hilbert_order(grid)], axis=0)).sum(1)
    assert (steps == 1).all()
