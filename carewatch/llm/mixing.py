"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. The ratio of target to size says
how often each of its documents is taken: the whole part for certain, the
fraction as an inclusion probability. Independent draws would miss the target by
a random amount, more so as document sizes are very uneven. The cube method draws
the sample so that the totals come out right.

The probabilities of all documents form a point in a cube. A move along a
direction that changes neither the expected number of words nor the expected
number of documents keeps both totals. Each move ends when a probability
reaches 0 or 1, which decides that document. Three undecided documents always
leave such a direction, so only two stay undecided. These and a few others, held
back for that purpose, are rounded to whatever comes nearest to the target (the
landing).

Documents are dealt into groups of bounded size per source, each group is
decided by one task, and what the groups leave undecided is dealt anew.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.llm.staging import keeping_columns, staged

#: Documents that one flight decides at a time.
GROUP_ROWS = 5000
#: Documents of each source that are left to the landing, beside those a flight leaves.
LANDING_ROWS = 12
_EPS = 1e-9


def words(text: Column) -> Column:
    """Number of runs of characters other than space and control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, one row each. Sources in code
    point order, null last, carry ``weights`` in turn and share the size of the
    whole corpus in that proportion. No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight. That is
    ``min(most * size, level * weight)`` at the one level where targets add up.

    The level follows from running sums over the sources, ordered by where each
    one meets its cap. Sources without words get 0.
    """
    one = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_cap = one.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(one) - capped) / open_weight
    # The first source that its cap does not stop fixes the level for all after it.
    reached = F.when(level * F.col("weight") <= F.col("cap"), level)
    levels = ranked.withColumn("level", reached).withColumn("level", F.max("level").over(one))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def flight(chance: list[float], size: list[float], rng: random.Random) -> list[float]:
    """Move inclusion probabilities until at most two are left between 0 and 1.

    The sums of ``chance`` and of ``chance * size`` stay what they were.
    """
    chance = list(chance)
    undecided: list[int] = []
    for i, p in enumerate(chance):
        if _EPS < p < 1 - _EPS:
            undecided.append(i)
        while len(undecided) == 3:
            a, b, c = undecided
            way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(way):
                way = (1.0, -1.0, 0.0)
            ahead = min(((1 - chance[k]) / w if w > 0 else chance[k] / -w) for k, w in zip(undecided, way) if w)
            back = min((chance[k] / w if w > 0 else (1 - chance[k]) / -w) for k, w in zip(undecided, way) if w)
            step = ahead if rng.random() * (ahead + back) < back else -back
            for k, w in zip(undecided, way):
                moved = chance[k] + step * w
                chance[k] = 0.0 if moved < _EPS else 1.0 if moved > 1 - _EPS else moved
            undecided = [k for k in undecided if 0 < chance[k] < 1]
    return chance


def landing(chance: list[float], size: list[float]) -> list[float]:
    """Round the probabilities so that both totals change least, words before documents."""
    left = [i for i, p in enumerate(chance) if 0 < p < 1]
    total = count = np.zeros(1)
    for i in left:
        total, count = np.concatenate([total, total + size[i]]), np.concatenate([count, count + 1])
    words_off = np.abs(total - sum(chance[i] * size[i] for i in left)) / max(1.0, float(np.mean(size or [1])))
    best = int(np.argmin(words_off + 0.02 * np.abs(count - sum(chance[i] for i in left))))
    chance = list(chance)
    for place, i in enumerate(left):
        chance[i] = float(best >> place & 1)
    return chance


def balanced_sample(rows: DataFrame, stratum: str, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide every row's ``chance`` (0 to 1): ``row_key``, ``taken`` (0 or 1).

    ``rows`` has ``row_key`` (long), ``stratum``, ``size`` and ``chance``. In
    each stratum the taken rows' count and total size come near their
    expectation. The result depends on the values and the seed alone.
    """
    def decide(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("row_key")
            size, chance = group["size"].astype(float).tolist(), group["chance"].tolist()
            flown = max(0, len(chance) - LANDING_ROWS) if last else len(chance)
            chance[:flown] = flight(chance[:flown], size, random.Random(f"{seed}-{group['row_key'].iloc[0]}"))
            return group.assign(chance=landing(chance, size) if last else chance)
        return run

    decided = []
    rows = rows.select("row_key", F.col(stratum).alias("stratum"), "size", "chance")
    while True:
        counts = staged(rows.groupBy("stratum").count()
                        .select(F.col("stratum").alias("counted"), F.ceil(F.col("count") / group_rows).alias("groups")),
                        "sampling-groups")
        last = counts.where("groups > 1").isEmpty()
        part = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.col("groups"))
        dealt = rows.join(counts, F.col("stratum").eqNullSafe(F.col("counted"))).withColumn("part", part)
        moved = staged(dealt.select("row_key", "stratum", "size", "chance", "part").groupBy("stratum", "part")
                       .applyInPandas(decide(last), dealt.select("row_key", "stratum", "size", "chance", "part").schema)
                       .drop("part"), "sampling-flight")
        settled = F.col("chance").isin(0.0, 1.0)
        decided.append(moved.where(settled).select("row_key", F.col("chance").cast("int").alias("taken")))
        if last:
            break
        rows, seed = moved.where(~settled), seed + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``id``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are words. Every source's taken words come near its target, and no
    document is taken more than ``most`` times. A null source is a source of
    its own. Null and repeated ids are allowed: rows that agree in id, source
    and text share one decision. An empty table stays empty.
    """
    sized = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               words(F.col(text_col)).alias("size"),
                               F.xxhash64(id_col, source_col, text_col).alias("row_key")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, most), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .withColumn("whole", F.floor(ratio + _EPS)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0))))
    drawn = wanted.groupBy("row_key").agg(F.first("source").alias("source"), F.sum("size").alias("size"),
                                          F.first("chance").alias("chance"))
    taken = balanced_sample(drawn, "source", seed)
    return (wanted.join(taken, "row_key")
            .select("id", "size", "source_size", "target", (F.col("whole") + F.col("taken")).alias("copies"), "row_key"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, in the columns of ``docs``."""
    return keeping_columns(docs, [id_col, text_col, source_col],
                           lambda rows: _repeated(rows, id_col, text_col, source_col, weights, most, seed))


def _repeated(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], most: int,
              seed: int) -> DataFrame:
    copies = staged(mix(docs, id_col, text_col, source_col, weights, most, seed)
                    .select(F.col("row_key").alias("mix_key"), F.col("copies").alias("mix_copies")).distinct(),
                    "document-copies")
    keyed = docs.withColumn("mix_key", F.xxhash64(id_col, source_col, text_col))
    return (keyed.join(copies, "mix_key").where("mix_copies > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies")))
            .select(*[keyed[c] for c in docs.columns]))
