"""A reproducible shuffle of a table into equal shards.

Every row gets a global number, a keyed permutation moves that number, and
the moved number gives shard and slot by division. Anyone who knows the row
count, the key and a row's number can compute where the row lies, and the
inverse permutation tells which row fills a slot.

The permutation is a Feistel network over pairs ``(left, right)`` with
``left < a`` and ``right < b``, where ``a * b`` is barely above the row count.
Numbers that land beyond the count are permuted again until they fall inside
(cycle walking). Fewer than ``a`` numbers lie outside, so the longest such walk
is known before the job starts.

All steps are built-in expressions.
"""

from __future__ import annotations

import math
import struct

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Row numbers are dealt in this many groups, ordered within each group.
NUMBERING_GROUPS = 4096


def _round_value(half: int, key: int, modulus: int) -> int:
    """``pmod(xxhash64(half, key), modulus)`` as Spark computes it."""
    first = xxhash.xxh64_intdigest(struct.pack("<q", half), 42)
    return _signed(xxhash.xxh64_intdigest(struct.pack("<q", key), first)) % modulus


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class Permutation:
    """A keyed permutation of the numbers below ``n``."""

    def __init__(self, n: int, seed: int = 0) -> None:
        self.n, self.seed = n, seed
        self.a = max(1, math.isqrt(max(n - 1, 0)) + 1)
        self.b = max(1, -(-n // self.a))

    def _keys(self) -> list[int]:
        return [self.seed * 1_000_003 + i for i in range(ROUNDS)]

    def once(self, x: int) -> int:
        """One pass of the network, which may leave the range."""
        left, right = divmod(x, self.b)
        for i, key in enumerate(self._keys()):
            if i % 2:
                right = (right + _round_value(left, key, self.b)) % self.b
            else:
                left = (left + _round_value(right, key, self.a)) % self.a
        return left * self.b + right

    def __call__(self, x: int) -> int:
        x = self.once(x)
        while x >= self.n:
            x = self.once(x)
        return x

    def inverse(self, y: int) -> int:
        """The number that the permutation moves to ``y``."""
        y = self._back(y)
        while y >= self.n:
            y = self._back(y)
        return y

    def _back(self, x: int) -> int:
        left, right = divmod(x, self.b)
        for i, key in reversed(list(enumerate(self._keys()))):
            if i % 2:
                right = (right - _round_value(left, key, self.b)) % self.b
            else:
                left = (left - _round_value(right, key, self.a)) % self.a
        return left * self.b + right

    def longest_walk(self) -> int:
        """Passes after which every number below ``n`` is back inside.

        A walk can only pass through the fewer than ``a`` numbers outside, so
        following those is enough. Some of them may go round in a circle outside,
        which no walk from inside enters; they are left out once they are back.
        """
        outside, passes = [(y, y) for y in range(self.n, self.a * self.b)], 1
        while outside:
            moved = [(start, self.once(y)) for start, y in outside]
            outside = [(start, y) for start, y in moved if y >= self.n and y != start]
            passes += 1
        return passes

    def column(self, number: Column) -> Column:
        """The moved number as a built-in expression."""
        a, b, n = F.lit(self.a).cast("long"), F.lit(self.b).cast("long"), F.lit(self.n).cast("long")
        keys = F.array(*[F.struct(F.lit(k).cast("long").alias("key"), F.lit(i % 2 == 1).alias("odd"))
                         for i, k in enumerate(self._keys())])

        def mix(pair: Column, key: Column) -> Column:
            left, right = pair["left"], pair["right"]
            moved_right = F.pmod(right + F.pmod(F.xxhash64(left, key["key"]), b), b)
            moved_left = F.pmod(left + F.pmod(F.xxhash64(right, key["key"]), a), a)
            return F.struct(F.when(key["odd"], left).otherwise(moved_left).alias("left"),
                            F.when(key["odd"], moved_right).otherwise(right).alias("right"))

        def once(x: Column) -> Column:
            start = F.struct(F.call_function("div", x, b).alias("left"), F.pmod(x, b).alias("right"))
            return F.aggregate(keys, start, mix, lambda p: p["left"] * b + p["right"])

        walk = F.sequence(F.lit(1), F.lit(self.longest_walk()))
        return F.aggregate(walk, once(number), lambda x, _: F.when(x < n, x).otherwise(once(x)))


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a gapless global row number that does not depend on how the rows are stored.

    Rows are grouped by a hash of ``order``, so no task sees more than its
    share. A group's offset is the number of rows in the groups before it.
    """
    group, offset, place = f"{name}_group", f"{name}_offset", f"{name}_place"
    grouped = df.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(NUMBERING_GROUPS)))
    before = Window.partitionBy(F.lit(0)).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy(group).count()
               .select(group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(offset)))
    within = Window.partitionBy(group).orderBy(*order)
    # At most NUMBERING_GROUPS rows of two numbers are broadcast.
    return (grouped.withColumn(place, F.row_number().over(within))
            .join(F.broadcast(offsets), group)
            .withColumn(name, F.col(offset) + F.col(place) - 1)
            .drop(group, offset, place))


def shuffle_into_shards(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: shard sizes differ by one at most, slots have no gaps.

    ``order`` identifies a row; rows equal in all of it are interchangeable.
    Null keys are ordinary values. Columns of ``df`` named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    number = "shuffle_number"
    while any(c.startswith(number) for c in df.columns):
        number = f"_{number}"
    rows = number_rows(df.drop("shard", "slot"), order, number)
    place = Permutation(df.count(), seed).column(F.col(number))
    return (rows.withColumn(number, place)
            .withColumn("shard", F.pmod(number, F.lit(shards)).cast("int"))
            .withColumn("slot", F.call_function("div", F.col(number), F.lit(shards)))
            .drop(number))
