"""Compress vectors to one byte for each of four parts, with exact integer arithmetic.

Each part position has a codebook of up to 256 entries that a few rounds of
k-means move. Vectors are scaled to whole numbers, so every distance, sum and
tie is exact, and the result does not depend on how the rows are spread.

Vectors are written once, a few thousand to a row. For each part position they
are sorted along a Hilbert curve and cut into flat blocks, which keep the box
around their points and the points' sum. In every round the distances from
a box to all entries leave a shortlist of entries that can be nearest to any of
its points. A block with a single one is counted by its stored sum. Only the
others compare their points, and with the shortlist alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewatch.llm.staging import staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_POINTS = 32
#: Scaled components stay within this bound, so that sums of squares fit 64 bits.
LARGEST = 1 << 28
#: Bits of each component that place a point on the Hilbert curve.
CURVE_BITS = 4


@dataclass
class Codebooks:
    """For each part position, a matrix of whole numbers with one row for each entry."""
    entries: list[np.ndarray]

    def sha256(self) -> str:
        """Hash of all components in order of part, entry and position, as decimals with commas."""
        return hashlib.sha256(",".join(str(v) for part in self.entries for v in part.ravel().tolist()).encode()).hexdigest()


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve through the points' box passes them."""
    n, dims = points.shape
    if n < 2 or dims == 0:
        return np.arange(n)
    low = points.min(axis=0)
    width = max(int((points.max(axis=0) - low).max()), 1)
    axes = ((points - low) * ((1 << CURVE_BITS) - 1) // width).astype(np.int64).T.copy()
    # Undo the curve's turns from the coarsest bit to the finest: where a bit is set, flip the
    # lower bits of the first axis, otherwise swap the lower bits that differ with it.
    for bit in reversed(range(1, CURVE_BITS)):
        below = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swap)
            axis ^= swap
    for i in range(1, dims):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(n, np.int64)
    for bit in range(1, CURVE_BITS):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    return np.lexsort([(axis >> bit) & 1 for bit in range(CURVE_BITS) for axis in axes[::-1]])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    reach = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    # Doubles hold whole numbers up to 2**53 exactly, and their matrix product is much faster.
    kind = np.float64 if 4 * reach * reach * max(points.shape[1], 1) < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)[None, :]).astype(np.int64)


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> Iterator[tuple[slice, int | np.ndarray]]:
    """For each block of sorted points its nearest entry, or one for each point where they may differ.

    An entry can only be nearest if it is no further from the box than some
    entry is from the box's far corner. The shortlist keeps the entries'
    order, so ties go to the lower one.
    """
    for first in range(0, len(low), 64):
        lo, hi = low[first:first + 64, None, :], high[first:first + 64, None, :]
        gap = np.maximum(np.maximum(lo - entries, entries - hi), 0)
        far = np.maximum(np.abs(entries - lo), np.abs(entries - hi))
        can_be = (gap * gap).sum(2) <= (far * far).sum(2).min(1)[:, None]
        for i, row in enumerate(can_be, first):
            place, shortlist = slice(i * BLOCK_POINTS, (i + 1) * BLOCK_POINTS), np.flatnonzero(row)
            if len(shortlist) == 1:
                yield place, int(shortlist[0])
            else:
                yield place, shortlist[squared_distances(points[place], entries[shortlist]).argmin(1)]


def _whole_vectors(column: pa.ListArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those scaled to whole numbers."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    usable = sizes == dims
    flat = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(int(usable.sum()), dims)  # nulls have become NaN
    finite = np.isfinite(rows).all(axis=1)
    usable[usable] = finite
    return usable, np.floor(np.clip(rows[finite] * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def _cut(dims: int) -> list[slice]:
    edges = [dims * i // PARTS for i in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _blocks(vectors: DataFrame, vector: str, dims: int) -> DataFrame:
    """The usable vectors, a few thousand to a row: all other columns as lists, and the blocks of each part."""
    others = [f for f in vectors.schema.fields if f.name != vector]
    lists = ", ".join(f"`c{i}` array<{f.dataType.simpleString()}>" for i, f in enumerate(others))
    binaries = [f"{name}{part}" for part in range(PARTS) for name in ("order", "points", "low", "high", "sums")]
    schema = StructType.fromDDL(", ".join([lists, *[f"{b} binary" for b in binaries]]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = _whole_vectors(batch.column(len(others)), dims)
            if not len(whole):
                continue
            kept = batch.filter(pa.array(usable))
            arrays = [pa.ListArray.from_arrays([0, len(whole)], kept.column(i)) for i in range(len(others))]
            starts = np.arange(0, len(whole), BLOCK_POINTS)
            for part in _cut(dims):
                order = hilbert_order(whole[:, part])
                points = whole[order, part]
                for data in (order, points, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
                             np.add.reduceat(points, starts)):
                    arrays.append(pa.array([data.astype(np.int64 if data is not points else np.int32).tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return vectors.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{vector}`")).mapInArrow(pack, schema)


def _unpacked(row: dict, part: int, width: int) -> list[np.ndarray]:
    order = np.frombuffer(row[f"order{part}"], np.int64)
    points = np.frombuffer(row[f"points{part}"], np.int32).astype(np.int64).reshape(len(order), width)
    blocks = -(-len(order) // BLOCK_POINTS)
    return [order, points, *[np.frombuffer(row[f"{name}{part}"], np.int64).reshape(blocks, width) for name in ("low", "high", "sums")]]


def _first_codebooks(vectors: DataFrame, vector: str, vector_id: str) -> tuple[Codebooks, int]:
    """The parts of the usable vectors with the smallest ids, and the length of a vector."""
    column = F.col(f"`{vector}`").cast("array<double>")
    usable = column.isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    finite = vectors.select(F.col(f"`{vector_id}`").alias("id"), column.alias("v")).where(usable)
    smallest = finite.orderBy("id", "v").limit(1).collect()
    dims = len(smallest[0].v) if smallest else 0
    rows = finite.where(F.size("v") == dims).orderBy("id", "v").limit(ENTRIES).collect()
    matrix = np.array([r.v for r in rows], np.float64).reshape(len(rows), dims)
    whole = np.floor(np.clip(matrix * SCALE, -LARGEST, LARGEST)).astype(np.int64)
    return Codebooks([whole[:, part] for part in _cut(dims)]), dims


def _moved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down."""
    widths = [part.shape[1] for part in books.entries]
    sums = [f"s{i}" for i in range(max(widths))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(part), max(widths) + 1), np.int64) for part in books.entries]
        for row in (row for batch in batches for row in batch.to_pylist()):
            for part, entries in enumerate(books.entries):
                _, points, low, high, stored = _unpacked(row, part, widths[part])
                for i, (place, entry) in enumerate(nearest(points, low, high, entries)):
                    if isinstance(entry, int):
                        totals[part][entry, 0] += len(points[place])
                        totals[part][entry, 1:widths[part] + 1] += stored[i]
                    else:
                        np.add.at(totals[part][:, 0], entry, 1)
                        np.add.at(totals[part][:, 1:widths[part] + 1], entry, points[place])
        for part, table in enumerate(totals):
            used = np.flatnonzero(table[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part)), pa.array(used), *[pa.array(column) for column in table[used].T]],
                names=["part", "entry", "n", *sums])

    binaries = [name for name in blocks.columns if not name.startswith("c")]
    counted = blocks.select(*binaries).mapInArrow(count, ", ".join(f"{c} long" for c in ("part", "entry", "n", *sums)))
    moved = [part.copy() for part in books.entries]
    # At most PARTS * ENTRIES rows.
    for row in counted.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).collect():
        moved[row.part][row.entry] = [row[c] // row.n for c in sums[:widths[row.part]]]
    return Codebooks(moved)


def compress(vectors: DataFrame, vector: str, vector_id: str) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Returns all columns but the vector, as ``row``, with ``code`` (two hex digits
    for each part) and ``error`` (the squared distance to what the code stands
    for). The codebooks start from the vectors with the smallest ids, null first.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are those of another length than the first one's, as they have no
    distance to it. Components beyond 2**18 count as that. Repeated rows all
    stay. A table without usable vectors gives no codes and empty codebooks.
    """
    books, dims = _first_codebooks(vectors, vector, vector_id)
    blocks = staged(_blocks(vectors, vector, dims), "vectors")
    for _ in range(ROUNDS if len(books.entries[0]) else 0):
        books = _moved(blocks, books)
    widths = [part.shape[1] for part in books.entries]
    others = [f for f in vectors.schema.fields if f.name != vector]
    columns = ", ".join(f"`c{i}` {f.dataType.simpleString()}" for i, f in enumerate(others))
    schema = StructType.fromDDL(f"{columns}, code string, error long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                row = one.select([n for n in one.schema.names if not n.startswith("c")]).to_pylist()[0]
                codes, error = [], 0
                for part, entries in enumerate(books.entries):
                    order, points, low, high, _ = _unpacked(row, part, widths[part])
                    code = np.empty(len(order), np.int64)
                    for place, entry in nearest(points, low, high, entries):
                        code[order[place]] = entry
                    gap = points - entries[code[order]]
                    distance = np.empty(len(order), np.int64)
                    distance[order] = (gap * gap).sum(1)
                    codes.append(code)
                    error = error + distance
                text = [bytes(c).hex() for c in np.stack(codes, axis=1).astype(np.uint8)]
                kept = [one.column(i).flatten() for i in range(len(others))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(text), pa.array(error)], names=schema.names)

    coded = blocks.mapInArrow(encode, schema)
    row = F.struct(*[F.col(f"c{i}").alias(f.name) for i, f in enumerate(others)])
    return coded.select(row.alias("row"), "code", "error"), books
