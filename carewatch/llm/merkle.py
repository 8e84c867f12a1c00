"""A Merkle tree over a table: one root that changes with any row, and a proof for every row.

Rows are leaves, in order, of one tree for each group. The roots of the groups,
in order, are the leaves of one more tree. Every two neighbours have one
parent, the hash of their concatenated hashes; a last one without a neighbour
is hashed alone.

A parent's children are spread into one column for each slot by conditional
aggregates. All columns together give its hash. All columns but a child's own
are what the child's proof needs at this level. Neighbouring rows share a
block, so ten levels need one shuffle, and each further ten handle a
thousandth of the rows.

A proof is text: one step for each level, from the leaf up, separated by commas.
A step is the hashes of all children in order with ``*`` for the own one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.llm.staging import staged

FANOUT = 2
#: Levels that are built on one block of neighbouring rows.
BLOCK_LEVELS = 10
BLOCK_ROWS = FANOUT ** BLOCK_LEVELS


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    steps = F.filter(F.split(proof, ","), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("*"), digest), 256))


def siblings(proof: Column) -> Column:
    """The hashes of a proof, from the leaf up and from left to right, concatenated."""
    return F.translate(proof, "*,", "")


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """The root over all rows and a proof for each.

    Returns ``row`` (all columns of ``rows``, whatever their names), ``subroot``
    (the root of the row's group), ``root`` and ``proof`` (up to ``root``).
    Groups are ordered by their text, bytewise, and a null group comes first.
    Within a group rows are ordered by ``order``, null first, then by ``leaf``;
    rows equal in both are interchangeable. Repeated rows are leaves of their
    own. A null leaf counts as an empty text. An empty table has no rows and no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staged(rows.select(
        name.alias("tree"), F.col(order).alias("key"), F.coalesce(F.col(leaf), F.lit("")).alias("digest"),
        F.monotonically_increasing_id().alias("tie"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "leaves")
    in_groups = _climb(*_placed(leaves))
    subroots = staged(in_groups.groupBy("tree").agg(F.first("root").alias("digest")), "subroots")
    top = _climb(*_placed(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.lit(0).cast("long").alias("tie"),
        F.struct(F.col("tree").alias("subtree")).alias("row"))))
    top = top.select(F.col("row.subtree").alias("tree"), F.col("root").alias("top_root"), F.col("steps").alias("top_steps"))
    return in_groups.join(top, "tree").select(
        "row", F.col("root").alias("subroot"), F.col("top_root").alias("root"),
        F.concat("steps", "top_steps").alias("proof"))


def _placed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Number the nodes of each tree in order of key, digest and tie, with the levels of the tree and of the highest one.

    Nodes are dealt into ranges of that order. A node's place is its place
    within its range, after all nodes of its tree in earlier ranges.
    """
    order = ["key", "digest", "tie"]
    ranged = staged(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("n").over(of_tree).alias("size"))
    within = Window.partitionBy("tree", "range").orderBy(*order)
    levels = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    placed = (ranged.withColumn("number", F.row_number().over(within)).join(offsets, ["tree", "range"])
            .select("tree", (F.col("offset") + F.col("number") - 1).alias("place"), levels.alias("levels"), "digest", "row"))
    return placed, offsets.agg(F.max(levels)).first()[0] or 0


def _climb(nodes: DataFrame, highest: int) -> DataFrame:
    """Root and proof steps of every node: tree, row, root, steps."""
    blocks = staged(_block_roots(nodes, min(highest, BLOCK_LEVELS)), "blocks")
    below = blocks.select("tree", "place", "digest", "levels", F.inline("members"))
    if highest <= BLOCK_LEVELS:
        return below.select("tree", "row", F.col("digest").alias("root"), "steps")
    above = _climb(blocks.select("tree", "place", "levels", "digest", F.struct("place").alias("row")),
                   highest - BLOCK_LEVELS)
    above = above.select("tree", F.col("row.place").alias("place"), "root", F.col("steps").alias("upper_steps"))
    joined = blocks.select("tree", "place", "members").join(above, ["tree", "place"])
    return (joined.select("tree", "root", "upper_steps", F.inline("members"))
            .select("tree", "row", "root", F.concat("steps", "upper_steps").alias("steps")))


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """Build the lowest levels of all trees: one node for each block, with the steps of its members.

    A tree with fewer levels is complete before the last one, and its root is handed up unchanged.
    """
    member = F.struct("row", F.lit("").alias("steps"))
    level = (nodes.withColumn("block", _parent(BLOCK_ROWS)).repartition("tree", "block")
             .select("tree", "block", "levels", "place", "digest", F.array(member).alias("members")))
    for _ in range(height):
        slot = F.pmod("place", F.lit(FANOUT))
        spread = [F.first(F.when(slot == i, F.col(c)), ignorenulls=True).alias(f"{c}_{i}")
                  for i in range(FANOUT) for c in ("digest", "members")]
        parents = level.groupBy("tree", "block", F.col("levels").alias("left"), _parent(FANOUT).alias("place")).agg(*spread)
        digests = [F.coalesce(f"digest_{i}", F.lit("")) for i in range(FANOUT)]
        grows = F.col("left") > 0

        def stepped(i: int) -> Column:
            others = F.concat(*[F.lit("*") if j == i else d for j, d in enumerate(digests)], F.lit(","))
            step = F.when(grows, others).otherwise("")
            known = F.transform(f"members_{i}", lambda m: F.struct(m["row"].alias("row"), F.concat(m["steps"], step).alias("steps")))
            return F.coalesce(known, F.array().cast(level.schema["members"].dataType))
        level = parents.select(
            "tree", "block", F.greatest(F.col("left") - 1, F.lit(0)).alias("levels"), "place",
            F.when(grows, F.sha2(F.concat(*digests), 256)).otherwise(digests[0]).alias("digest"),
            F.concat(*[stepped(i) for i in range(FANOUT)]).alias("members"))
    return level.drop("block")


def _parent(nodes: int) -> Column:
    return F.call_function("div", F.col("place"), F.lit(nodes))
