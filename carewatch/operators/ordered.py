"""Per-key ordered steps that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The
steps here order rows by ``(batch, order...)`` within a key, and split the
work in two: a window partitioned by ``(key, batch)`` handles rows inside one
batch, and a tiny per-``(key, batch)`` summary, windowed by key alone,
carries values across batches. The summary has one row per key and batch, so
its size grows with time, not with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(df: DataFrame, key: list[str], batch: str, order: list[str],
              carried: dict[str, str], direction: str) -> DataFrame:
    """Add the previous (``direction='prev'``) or next (``'next'``) row's columns.

    ``carried`` maps a source column to its output name. Rows are ordered by
    ``batch`` then ``order`` within ``key``; the key's first (or last) row
    gets nulls.
    """
    names = list(carried)
    payload = F.struct(*[F.col(c) for c in names])
    order_struct = F.struct(*[F.col(c) for c in order])
    if direction == "prev":
        edge = F.max_by(payload, order_struct)
        across = F.lag("_edge").over(Window.partitionBy(*key).orderBy(batch))
        within = F.lag(payload).over(Window.partitionBy(*key, batch).orderBy(*order))
    else:
        edge = F.min_by(payload, order_struct)
        across = F.lead("_edge").over(Window.partitionBy(*key).orderBy(batch))
        within = F.lead(payload).over(Window.partitionBy(*key, batch).orderBy(*order))
    edges = (df.groupBy(*key, batch).agg(edge.alias("_edge"))
             .select(*key, batch, across.alias("_across")))
    with_within = df.withColumn("_within", within)
    joined = with_within.join(edges, [*key, batch], "inner")
    picked: Column = F.coalesce(F.col("_within"), F.col("_across"))
    out = joined.withColumn("_picked", picked)
    for name in names:
        out = out.withColumn(carried[name], F.col("_picked")[name])
    return out.drop("_within", "_across", "_picked")
