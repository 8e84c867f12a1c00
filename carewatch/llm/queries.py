"""The corpus operators over a folder of tables.

Each function takes ``(spark, folder)``, reads ``documents``, ``pages``,
``benchmark`` or ``labels`` from the folder and returns one row per document or
page with the operator's decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import (chatformat, decontaminate, langid, linededup, mainhtml, merkle, mixing, quality, sharding, simhash, substrings,
                           vectorcode, warc)
from carewatch.llm.staging import staged
from carewatch.sources.tables import table_path

SHARDS = 24
#: Characters from which a line may hold a whole passage: about three lines of print.
LONG_LINE = 200


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, told by id, that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def captured_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every capture back through the archive's index."""
    archive = warc.write_archive(_table(spark, folder, "pages"), warc.new_archive(spark))
    return archive.captures().select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    model = langid.fit(docs.where(~_held_out(F.col("doc_id"))))
    return (langid.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.mark_hits(docs, _table(spark, folder, "benchmark"))
    items = F.concat_ws(",", F.array_sort("hit_items"))
    return marked.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                         decontaminate.is_contaminated().alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a reproducible shuffle."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    texts = mainhtml.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document; texts labelled as good are the trusted ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = quality.log_ratios(docs, _table(spark, folder, "labels").where("quality = 1"))
    return quality.judge(docs, ratios).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of three lines or more that came before."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return linededup.drop_repeated_passages(docs, long_line=LONG_LINE).select("doc_id", "n_lines", "n_removed", "text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses if strings of 100 bytes that came before are removed."""
    cut = substrings.drop_repeated_strings(_table(spark, folder, "documents"), keep_text=False)
    return cut.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    taken = mixing.mix(_table(spark, folder, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def conversation_digests(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Format conversations with one template, then read turns and trained texts back from the result.

    ``rows`` holds one turn each (conv_id, turn, role, text), ``records`` whole
    conversations as JSON of any known layout (conv_id, record).
    """
    turns = (chatformat.canonical_turns(rows, "conv_id", F.struct("turn", "role", "text"))
             .unionByName(chatformat.canonical_turns(records, "conv_id", F.col("record"))))
    said = chatformat.read_turns(F.col("formatted"))
    trained = F.array_join(chatformat.read_trained(F.col("formatted"), F.col("loss_spans")), "")
    read = chatformat.format_conversations(turns).select(
        "conv_id", said.alias("turns"), trained.alias("trained"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    all_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(all_text, 256).alias("turns_sha256"), F.char_length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def document_digest() -> Column:
    """Hash of a row of ``documents``."""
    return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))


def manifest_proofs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Prove every document against a manifest of all documents, grouped by language.

    ``found`` (doc_id, found_leaf) holds hashes of documents as they were found
    later. Those, and otherwise the original ones, are checked against the root.
    """
    leaves = docs.select("doc_id", "lang", document_digest().alias("leaf")).join(found, "doc_id", "left")
    proven = merkle.prove(leaves, "leaf", "lang", "doc_id")
    checked = merkle.fold(F.coalesce("row.found_leaf", "row.leaf"), F.col("proof"))
    return (proven.select("row.doc_id", "row.leaf", "subroot", "root",
                          F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), checked.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed code of every embedding, with its error and that of all embeddings of its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vectorcode.compress(vectors, "embedding", "vec_id")
    coded = staged(coded.select("row.vec_id", "row.label", "code", "error"), "codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
