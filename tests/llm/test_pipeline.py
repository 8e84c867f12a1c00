"""The corpus pipeline and the table queries over the small test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

from carewatch.llm import queries


def test_stages_keep_the_columns(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables_dir).columns == docs.columns


def test_stages_leave_clashing_columns_alone(spark, small_dir):
    """The further columns have names that the operators use for their own work."""
    names = ("score", "has_letter", "lang_pred", "rejected", "row_hash", "row_check", "n_words", "hit_words", "mix_key",
             "mix_copies", "shuffle_number", "shuffle_number_group", "other.columns")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for _, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, small_dir)
            assert kept.columns[:len(docs.columns)] == docs.columns
            rows = kept.select("doc_id", *[F.col(f"`{name}`") for name in names]).collect()
            assert bool(rows) == (table is docs)
            assert all(r[i] == f"{name}{r[0]}" for r in rows for i, name in enumerate(names, 1))


def test_benchmark_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    """The texts are made up for the test."""
    passage, short = " ".join(f"q{i}" for i in range(15)), "alpha beta"
    spark.createDataFrame([(1, passage), (2, short)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = " ".join(f"w{i}" for i in range(400))
    texts = [f"{own} {passage} end", " ".join([own] + [f"{short} x"] * 7), own, passage, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r[0]: r[1] for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()}
    assert left == {0: f"{own}  end", 1: texts[1], 2: own, 4: None}


def test_pipeline_places_every_row_once(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).select("doc_id", "shard", "slot").collect()
    assert rows and len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_queries_return_every_row(spark, tables_dir):
    for query, table in ((queries.captured_pages, "pages"), (queries.page_texts, "pages"),
                         (queries.document_languages, "documents"), (queries.benchmark_overlap, "documents"),
                         (queries.document_shards, "documents"), (queries.near_duplicates, "documents"),
                         (queries.document_quality, "documents"), (queries.repeated_passages, "documents"),
                         (queries.repeated_strings, "documents"), (queries.source_mix, "documents")):
        assert query(spark, tables_dir).count() == spark.read.parquet(f"{tables_dir}/{table}.parquet").count()
