"""Recognise messages that were delivered before, from spans of seen log positions.

Positions without a gap between them make one span, so what has to be
remembered grows with the gaps in the log and not with its messages. Spans end
at the borders of blocks of positions, which keeps the work of a block apart
from that of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A block holds 2**20 log positions.
BLOCK_BITS = 20
SPANS_SCHEMA = "block long, first long, last long"


def no_spans(spark: SparkSession) -> DataFrame:
    """The seen positions before the first message."""
    return spark.createDataFrame([], SPANS_SCHEMA)


def _block(position: Column) -> Column:
    return F.shiftright(position, BLOCK_BITS)


def unseen(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Messages (one for each ``seq``) whose position lies in no seen span."""
    rows = messages.select(_block(F.col("seq")).alias("block"), F.col("seq").alias("first"), F.lit(None).cast("long").alias("last"),
                           F.struct("*").alias("message"))
    spans = seen.withColumn("message", F.lit(None).cast(rows.schema["message"].dataType))
    so_far = (Window.partitionBy("block").orderBy("first", F.col("message").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    covered = F.coalesce(F.max("last").over(so_far) >= F.col("first"), F.lit(False))
    return (rows.unionByName(spans).withColumn("covered", covered)
            .where(F.col("message").isNotNull() & ~F.col("covered")).select("message.*"))


def with_positions(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The seen spans after further messages, joined where they touch or overlap."""
    position = F.col("seq")
    spans = seen.unionByName(messages.select(_block(position).alias("block"), position.alias("first"), position.alias("last")))
    in_order = Window.partitionBy("block").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("long")).withColumn(
        "span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("block", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")
