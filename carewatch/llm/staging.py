"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewatch.session import fresh_subdir

#: Text is handed to Python in batches of about this many bytes.
BATCH_BYTES = 16 << 20


def text_session(spark: SparkSession) -> SparkSession:
    """Bound the batches that Python workers receive by bytes, not only by rows.

    Documents vary from nothing to megabytes, so a bound on rows alone does
    not bound a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps neither recompute it nor depend on the executors that made
    it, and Catalyst knows its size when it picks join strategies.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeping_columns(docs: DataFrame, used: Sequence[str], work: Callable[[DataFrame], DataFrame],
                    added: Sequence[str] = ()) -> DataFrame:
    """Apply ``work`` to the columns ``used``; returns its rows in the columns of ``docs``, and those that it added.

    All other columns travel in one struct, so that working columns may have
    any name without replacing one of them.
    """
    others = [c for c in docs.columns if c not in used]
    packed = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")] if others else []
    done = work(docs.select(*[F.col(f"`{c}`") for c in used], *packed))
    return done.select(*[F.col(f"`{c}`") if c in used else F.col(f"other_columns.`{c}`").alias(c) for c in docs.columns], *added)


def with_fields(schema: StructType, added: str) -> StructType:
    """A schema with further fields, given as in SQL."""
    return StructType(schema.fields + StructType.fromDDL(added).fields)
