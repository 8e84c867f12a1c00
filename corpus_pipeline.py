"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of input tables, and returns documents in the same columns, whatever further
columns they have. The last one adds ``shard`` and ``slot`` and replaces columns
of these names. Nulls, ties and repeated rows are handled as the operators
state; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import decontaminate, langid, mixing, sharding, simhash
from carewatch.llm.queries import SHARDS
from carewatch.llm.staging import staged
from carewatch.sources.tables import table_path

#: Adjacent benchmark words that a document may keep: one less than a window of the search.
BENCHMARK_WORDS = 12


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return langid.recognised(docs, langid.fit(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark items to a good part, and cut longer passages of them from the others."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.decontaminate(docs, items, longest=BENCHMARK_WORDS)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources in their target proportions; documents taken several times are repeated."""
    return mixing.mixed_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards of equal length."""
    order = [F.col("doc_id"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != "doc_id"])]
    return sharding.shuffle_into_shards(docs, order, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
