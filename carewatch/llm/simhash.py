"""Near-duplicate documents by SimHash distance, with ring-shaped pigeonhole filtering.

A fingerprint has 64 bits, each the majority vote of the hashes of a
document's word shingles. Two documents are linked if their fingerprints differ
in few bits.

Comparing all pairs is out of the question. The bits are cut into ``d + 1``
segments placed on a ring, for a distance limit of ``d``. If two fingerprints
differ in at most ``d`` bits, there is a segment from which every chain of ``l``
consecutive segments differs in at most ``l * d / (d + 1)`` bits. So the first
segment is equal and the next differs in one bit at most, which leaves one half
of it equal. Fingerprints meet only if they share a segment and a half of the
next one. A pair that meets must pass the budget of every longer chain, and the
longest chain is the full distance.

Equal fingerprints are merged before the search. A bucket returns a spanning
forest of its links, so a group of many near copies costs as many rows as
it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.llm.components import connected_components
from carewatch.llm.staging import keeping_columns, staged, text_session

BITS = 64
SEED = 42
#: Buckets with more fingerprints are compared in blocks by several tasks.
BLOCK_ROWS = 4096


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased. Words are runs of characters other than space and
    the control characters 9 to 13.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in spans])
    votes = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = votes.sum(axis=0, dtype=np.int64) * 2 > len(votes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` of every row. A null text has no words."""
    text_session(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash((text.as_py() or "").encode(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


class Ring:
    """Segments of the fingerprint bits and the budgets of their chains."""

    def __init__(self, distance: int) -> None:
        if not 1 <= distance < 16:
            raise ValueError("the distance limit must be from 1 to 15")
        self.distance, self.count = distance, distance + 1
        edges = [BITS * i // self.count for i in range(self.count + 1)]
        self.spans = list(zip(edges, edges[1:]))

    def keys(self, value: Column) -> Column:
        """Array of the buckets that a fingerprint belongs to."""
        keys = []
        for i, (low, high) in enumerate(self.spans):
            low2, high2 = self.spans[(i + 1) % self.count]
            middle = (low2 + high2) // 2
            first = _bits(value, low, high)
            for j, (start, end) in enumerate(((low2, middle), (middle, high2))):
                tag = F.lit(2 * i + j).cast("long")
                keys.append(F.shiftleft(tag, 56).bitwiseOR(F.shiftleft(first, 24)).bitwiseOR(_bits(value, start, end)))
        return F.array(*keys)

    def chains(self) -> list[list[int]]:
        """For every first segment, the masks of its chains of 1, 2, ... segments."""
        single = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in self.spans]
        return [[sum(single[(i + k) % self.count] for k in range(length)) for length in range(1, self.count + 1)]
                for i in range(self.count)]

    def linked(self, first: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Which differences ``x`` keep within every chain's budget from segment ``first`` on."""
        kept = np.arange(len(x))
        masks = np.array(self.chains(), np.uint64)
        for length in range(2, self.count + 1):
            budget = length * self.distance // self.count
            kept = kept[np.bitwise_count(x[kept] & masks[first[kept], length - 1]) <= budget]
        return kept


def _bits(value: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))


def near_links(values: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``values`` has the distinct fingerprints. The links are a spanning forest
    of each bucket: they connect what the full set of links would connect.
    """
    ring = Ring(distance)
    rows = values.select("fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("bucket"))
    rows = rows.withColumn("cell", F.lit(0))
    crowded = staged(rows.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
                     .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "crowded-buckets")
    if not crowded.isEmpty():
        rows = _in_blocks(rows, crowded)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            value, bucket, cell = columns
            last = np.flatnonzero((bucket != bucket[-1]) | (cell != cell[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = [c[cut:] for c in columns]
            yield _forest(ring, *(c[:cut] for c in columns))
        if rest is not None:
            yield _forest(ring, *rest)

    return (rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInArrow(searched, "a long, b long"))


def _in_blocks(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Deal crowded buckets into blocks; every pair of blocks meets in a cell of its own."""
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: (F.least(block, other) * F.col("blocks") + F.greatest(block, other)).cast("int"))
    return (rows.drop("cell").join(crowded, "bucket", "left")
            .select("fingerprint", "bucket", F.explode(F.coalesce(cells, F.array(F.lit(0)))).alias("cell")))


def _forest(ring: Ring, value: np.ndarray, bucket: np.ndarray, cell: np.ndarray) -> pa.RecordBatch:
    """Compare the members of each bucket and keep, per tree, links to its smallest member."""
    root = np.arange(len(value))
    group = np.zeros(len(value), np.int64)
    if len(value):
        group[1:] = np.cumsum((bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1]))
    bits, first = value.view(np.uint64), (bucket >> 57).astype(np.int64)
    near, step = np.arange(len(value)), 1
    while len(near := near[near + step < len(value)]) and len(near := near[group[near] == group[near + step]]):
        left = near[ring.linked(first[near], bits[near] ^ bits[near + step])]
        right = left + step
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        step += 1
    tied = np.flatnonzero(root != np.arange(len(value)))
    return pa.RecordBatch.from_arrays([pa.array(value[tied]), pa.array(value[root[tied]])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id among the rows that can be reached
    over links, the row itself included. Rows without words have fingerprint 0
    and are linked like others. Null ids belong to their group but do not name
    it. Repeated rows are returned as often as they come.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    trees = connected_components(near_links(distinct.select("fingerprint"), distance))
    members = (distinct.join(trees.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    names = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = members.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Null ids come last. Rows that share an id are told apart by a hash of the
    text. Of rows that share both, the one with the smallest other columns
    stays. Only the keys of rows are joined with the texts.
    """
    return keeping_columns(docs, [id_col, text_col], lambda rows: _one_of_each_group(rows, id_col, text_col, shingle_words, distance))


def _one_of_each_group(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, distance: int) -> DataFrame:
    names, key = docs.columns, ["row_hash", "row_check"]
    keyed = docs.withColumns({"row_hash": F.xxhash64(id_col, text_col), "row_check": F.hash(id_col, text_col)})
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), *key)
    groups = staged(near_duplicate_groups(keyed.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text",
                                          shingle_words, distance), "near-duplicate-groups")
    dropped = groups.where("id <> component_id").select("id.row_hash", "id.row_check")
    repeated = staged(groups.where("id = component_id").groupBy("id.row_hash", "id.row_check").count()
                      .where("count > 1").select(*key), "repeated-rows")
    kept = keyed.join(staged(dropped, "near-duplicates"), key, "left_anti")
    if repeated.isEmpty():
        return kept.select(*names)
    first = (kept.join(repeated, key, "left_semi").groupBy(*key).agg(F.min(F.struct(*names)).alias("row"))
             .select("row.*"))
    return kept.join(repeated, key, "left_anti").select(*names).unionByName(first)
