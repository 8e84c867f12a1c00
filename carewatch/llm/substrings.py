"""Removal of byte strings that occur earlier in the corpus.

Each byte covered by a string of ``length`` bytes that also starts earlier goes.
Sorting every suffix of a corpus would write many times its size to disk. So
only a sample of positions is sorted, chosen by content: among the hashes of the
short strings inside a window of ``length`` bytes, the smallest is the window's
anchor. Equal windows have equal anchors, wherever they stand, and neighbouring
windows mostly share one. A run of windows with one anchor is sorted as one row.

The sort is Spark's, which spills to disk. One pass over the sorted rows decides
the windows of each run from those of the run next to it:

* a run whose whole text came earlier is covered as a whole;
* a run whose anchor is found nowhere else holds no repeated window;
* the rest are runs at the edge of a repeated passage. They are cut into shorter
  runs, by anchors from longer strings, and sorted again, down to single windows.

Equal runs of a batch are merged before they are shuffled, so a passage with many
copies costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.llm.staging import staged, text_session
from carewatch.llm.textbytes import Powers, mixed, pieces, prefix_sums, span_hashes, utf8_values

#: Bytes of the strings that anchors are chosen from at each level, as shares of the window; the last is a window itself.
LEVELS = (0.32, 0.8, 0.94, 1.0)
PIECE_BYTES = 1 << 18
#: A row's place: start (32 bits), document tag (16), number of windows (14), may repeat itself (1), known copy (1).
_MOST_WINDOWS = (1 << 14) - 1
_ROW = "anchor long, run long, id long, place long"


def _places(start: np.ndarray, tag: np.ndarray, windows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    return (start << 32) | (tag << 16) | (windows << 2) | (repeats.astype(np.int64) << 1)


def _start(place: np.ndarray) -> np.ndarray:
    return place >> 32


def _covered_bytes(place: np.ndarray, length: int) -> np.ndarray:
    return ((place >> 2) & _MOST_WINDOWS) - 1 + length


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts that lie one after the other.

    Returns, per run, the anchor, the hash of the text, the first window, the
    number of windows, and whether two windows of the run may be equal. That
    takes two places with the anchor's value. With anchors as long as a window,
    every window is a run.
    """
    width = length - anchor + 1
    if len(data) < length:
        return tuple(np.zeros((5, 0), np.int64))
    sums, at = prefix_sums(data, powers), np.arange(len(data) - anchor + 1)
    values = span_hashes(sums, at, at + anchor, powers)
    lowest = _sliding(np.minimum, values, width)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(lowest)]
    inside = at[:len(lowest)] + length <= ends
    whole = np.flatnonzero(inside)
    if not len(whole):
        return tuple(np.zeros((5, 0), np.int64))
    value = lowest[whole]
    new = np.ones(len(whole), bool)
    if width > 1:
        new[1:] = (value[1:] != value[:-1]) | (whole[1:] != whole[:-1] + 1)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(whole)))
    if count.max() > _MOST_WINDOWS:
        begin = np.concatenate([np.arange(b, b + c, _MOST_WINDOWS) for b, c in zip(begin, count)])
        count = np.diff(np.append(begin, len(whole)))
    first = whole[begin]
    text = span_hashes(sums, first, first + count - 1 + length, powers)

    # Places that are some window's anchor, and neighbours among them with one value.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, np.where(inside, lowest, 0), edge]), width) == values)
    twin = np.flatnonzero(values[chosen[1:]] == values[chosen[:-1]])
    left, right = chosen[twin], np.append(chosen[twin + 1], len(data))
    repeats = right[np.searchsorted(left, first)] <= first + count - 1 + width - 1
    return value[begin].view(np.int64), text.view(np.int64), first, count, repeats


def _merged(anchor: np.ndarray, run: np.ndarray, ids: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle.

    All but the first of equal runs are known to be copies. Neighbouring copies
    become one row, and these rows are spread evenly.
    """
    order = np.lexsort((place, ids, run, anchor))
    same = (run[order[1:]] == run[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
    first = order[np.append(True, ~same)[:len(order)]]
    copy_ids, copy_place = _joined(ids[order[1:][same]], place[order[1:][same]])
    spread = mixed((copy_ids ^ copy_place).view(np.uint64)).view(np.int64)
    columns = [(anchor[first], spread), (run[first], np.zeros_like(spread)), (ids[first], copy_ids),
               (place[first], copy_place | 1)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["anchor", "run", "id", "place"])


def _joined(ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join runs of one document that follow each other, as far as a row can count windows."""
    order = np.lexsort((place, ids))
    ids, place = ids[order], place[order]
    count = (place >> 2) & _MOST_WINDOWS
    follows = (ids[1:] == ids[:-1]) & (_start(place[1:]) == _start(place[:-1]) + count[:-1])
    # A new row at least every so many windows keeps each sum within its bits.
    total, half = np.cumsum(count), _MOST_WINDOWS // 2
    follows &= (total[1:] // half == total[:-1] // half) & (count[:-1] <= half)
    begin = np.flatnonzero(np.append(True, ~follows)[:len(ids)])
    if not len(begin):
        return ids, place
    return ids[begin], (place[begin] & ~(_MOST_WINDOWS << 2)) | (np.add.reduceat(count, begin) << 2)


def _runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """The runs of every document, or of the parts of it that ``places`` names.

    ``docs`` has ``id``, ``tag``, ``text`` and perhaps ``places``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            owner = np.arange(len(batch))
            ids, tags = (np.asarray(batch.column(i)) for i in (0, 1))
            data, offsets = utf8_values(batch.column(2))
            begin = np.zeros(len(batch), np.int64)
            if batch.num_columns > 3:
                owner, begin, data, offsets = _parts(batch.column(3), data, offsets, length)
            found = []
            for first, last in pieces(offsets, PIECE_BYTES):
                own = offsets[first:last + 1] - offsets[first]
                value, text, start, count, repeats = window_runs(data[offsets[first]:offsets[last]], own, length, anchor, powers)
                part = np.searchsorted(own, start, "right") - 1
                row = owner[first + part]
                place = _places(begin[first + part] + start - own[part], tags[row], count, repeats)
                found.append((value, text, ids[row], place))
            if found:
                yield _merged(*map(np.concatenate, zip(*found)))

    return docs.mapInArrow(run, _ROW)


def _parts(column: pa.Array, data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut out the text of the runs that ``column`` lists: document, start in it, bytes and offsets of each."""
    owner = np.repeat(np.arange(len(column)), np.diff(np.asarray(column.offsets)))
    places = np.asarray(column.flatten())
    begin, size = _start(places), _covered_bytes(places, length)
    ends = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(ends[-1]) + np.repeat(offsets[owner] + begin - ends[:-1], size)
    return owner, begin, data[at], ends


def _resolved(rows: DataFrame) -> DataFrame:
    """Sort runs by anchor, text and position: ``id``, ``place`` and ``covered``.

    Rows that are not covered are those to be looked at window by window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last run's first row waits for the next one, which may share its anchor.
        waiting, shared = None, False
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if waiting is not None:
                columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
            anchor, text, ids, place = columns
            new_anchor = np.ones(len(anchor) + 1, bool)
            new_anchor[1:-1] = anchor[1:] != anchor[:-1]
            new = new_anchor[:-1].copy()
            new[1:] |= text[1:] != text[:-1]
            first = np.flatnonzero(new)
            alike = np.zeros(len(first) + 1, bool)
            alike[0] = shared
            alike[1:-1] = anchor[first[1:]] == anchor[first[:-1]]
            compare = (place & 2).astype(bool)
            compare[first[:-1]] |= alike[:-2] | alike[1:-1]
            copy = (place & 1).astype(bool)
            covered = ~new | copy
            out = covered | compare
            out[first[-1]] = False
            waiting, shared = [c[first[-1]:first[-1] + 1] for c in columns], bool(alike[-2])
            yield _decided(ids[out], place[out], covered[out])
        if waiting is not None and (shared or waiting[3][0] & 3):
            yield _decided(waiting[2], waiting[3], (waiting[3] & 1).astype(bool))

    return (rows.repartition("anchor").sortWithinPartitions("anchor", "run", "id", "place")
            .mapInArrow(run, "id long, place long, covered boolean"))


def _decided(ids: np.ndarray, place: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place), pa.array(covered)], ["id", "place", "covered"])


def _spans(places: np.ndarray, length: int) -> np.ndarray:
    """Maximal covered spans of one document as rows of start and end."""
    places = np.sort(places)
    start = _start(places)
    end = np.maximum.accumulate(start + _covered_bytes(places, length))
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1) if len(start) else np.zeros(0, int)
    return np.column_stack([start[new], end[last]])


def _by_document(rows: DataFrame) -> DataFrame:
    tag = F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))
    return rows.groupBy("id", tag.cast("long").alias("tag")).agg(F.collect_list("place").alias("places"))


def _tag(text: Column) -> Column:
    """Tells documents that share an id apart."""
    return F.hash(text).bitwiseAND(F.lit(0xFFFF)).cast("long")


def _distinct(docs: DataFrame) -> DataFrame:
    """One row per id and text. If any id repeats, ``copies`` tells how many rows each one stands for."""
    repeated = staged(docs.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    merged = docs.join(repeated, "id", "left_semi").groupBy("id", "tag", "text").agg(F.count("*").alias("copies"))
    return docs.join(repeated, "id", "left_anti").withColumn("copies", F.lit(1).cast("long")).unionByName(merged)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                          keep_text: bool = True) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further to the front of
    the same one. What counts is the input, not what is left of it, and strings
    do not run across documents. Returns ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and, unless
    ``keep_text`` is false, ``kept_text``, in which a character that is cut in
    two shows as the replacement character.

    Ids are whole numbers. Null texts are empty. Documents with a null id come
    after all others and, like rows that share an id, count as one document per
    distinct text.
    """
    text_session(docs.sparkSession)
    largest = (1 << 63) - 1
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(largest)).alias("id"),
                       _tag(text).alias("tag"), text.alias("text"))
    # A row must not count as an earlier copy of an equal row, or no copy of the text would be left.
    docs = _distinct(docs)
    # Texts are dealt by document once; every level and the removal read that same exchange.
    texts = docs.repartition("id", "tag")
    parts, covered = docs.select("id", "tag", "text"), None
    for share in LEVELS:
        decided = _resolved(_runs(parts, length, max(1, round(share * length))))
        found = decided.where("covered").select("id", "place")
        covered = found if covered is None else covered.unionByName(found)
        if share < 1:
            parts = (texts.join(_by_document(decided.where("NOT covered")), ["id", "tag"])
                     .select("id", "tag", "text", "places"))

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"][:5 + keep_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, places in zip(*batch.columns):
                data, key = value.as_py().encode(), key.as_py()
                spans = _spans(np.asarray(places.values), length) if places.is_valid else np.zeros((0, 2), int)
                edges = [0, *spans.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((None if key == largest else key, len(data), len(data) - len(kept), len(spans),
                             hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace"))[:len(names)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)], names)

    joined = texts.join(_by_document(covered), ["id", "tag"], "left")
    if "copies" in joined.columns:
        joined = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return joined.select("id", "text", "places").mapInArrow(run, ", ".join(f"{n} {'string' if n.startswith('kept') else 'long'}" for n in names))
