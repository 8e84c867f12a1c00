"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from carewatch.llm import merkle, queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of hashes, and the concatenated siblings of each."""
    proofs, nodes = ["" for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 2):
            run = nodes[at:at + 2]
            for own, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(h for j, (h, _) in enumerate(run) if j != own)
            parents.append((digest("".join(h for h, _ in run)), [m for _, members in run for m in members]))
        nodes = parents
    return nodes[0][0], proofs


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    """(doc_id, source, lang, n_chars, text) rows to doc_id: (leaf, subroot, root, hash of all siblings)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append((row[0], digest("".join(map(field, row)))))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [tree([leaf for _, leaf in groups[lang]]) for lang in langs]
    root, upper = tree([subroot for subroot, _ in subtrees])
    return {doc: (leaf, subroot, root, digest(proof + above))
            for lang, (subroot, proofs), above in zip(langs, subtrees, upper)
            for (doc, leaf), proof in zip(groups[lang], proofs)}


@pytest.mark.parametrize("sizes", [[1], [2], [3], [1, 1, 5], [1023, 2, 1025], [2050, 7]])
def test_proofs_of_odd_sizes(spark, sizes):
    rows = [(n * 10_000 + i, "s", None if n == 0 else f"l{n}", i, f"text {i}") for n, size in enumerate(sizes) for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3)
    got = queries.manifest_proofs(table, table.select("doc_id", F.lit(None).cast("string").alias("found_leaf")).limit(0))
    want = expected(rows)
    seen = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got.collect()}
    assert seen == want and got.where("verified").count() == len(rows)


def test_a_changed_row_leads_to_another_root(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.where("doc_id % 3 = 0").withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    got = queries.manifest_proofs(docs, found.select("doc_id", queries.document_digest().alias("found_leaf"))).collect()
    want = expected([tuple(r) for r in docs.select("doc_id", "source", "lang", "n_chars", "text").collect()])
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    assert all(r.verified == (r.doc_id % 3 != 0) == (r.folded_root == r.root) for r in got)


def test_repeated_rows_nulls_and_clashing_columns(spark):
    """Columns carry the names that the tree itself uses; the values are made up."""
    rows = [("a", None, None, 1), ("a", None, None, 1), (None, "g", 2, 2), ("b", "g", 2, 3), ("c", "g", 1, 4)]
    table = spark.createDataFrame(rows, "digest string, tree string, place int, root int")
    got = merkle.prove(table, leaf="digest", group="tree", order="place")
    assert sorted(map(str, got.select("row.*").collect())) == sorted(map(str, table.collect()))
    folded = got.select(F.col("root") == merkle.fold(F.coalesce("row.digest", F.lit("")), F.col("proof"))).collect()
    assert len(folded) == 5 and all(r[0] for r in folded)
    assert got.select("root").distinct().count() == 1
    assert merkle.prove(table.limit(0), "digest", "tree", "place").count() == 0
