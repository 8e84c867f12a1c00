"""Quality filter: is a text more like trusted texts than like the raw corpus?

Words and word pairs are hashed into buckets. One multinomial over the buckets is
estimated from trusted texts and one from the whole corpus. A document's score is
the mean log ratio of the two over its words and pairs, so long and short texts
compare. A fixed threshold decides every document.

Simple counts catch what is bad whatever its words are: texts that are too short
or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.staging import staged, text_session, with_fields
from carewatch.llm.textbytes import Powers, mixed, per_value, pieces, prefix_sums, span_hashes, utf8_values, word_spans

BUCKET_BITS = 13
#: Trusted texts the target is estimated from, at most.
TRUSTED_ROWS = 20_000
#: Words per bucket, spread as in the raw corpus, that are added to the trusted counts.
SMOOTHING = 1.0
#: Mean log ratio below which a document is dropped.
THRESHOLD = -0.08
#: Neutral words added to every text, so that few words do not decide alone.
NEUTRAL = 20
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


class Piece:
    """The words of some consecutive texts of a batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, powers: Powers) -> None:
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1
        starts, ends, self.owner = word_spans(data, offsets)
        self.words = span_hashes(prefix_sums(data, powers), starts, ends, powers)
        self.first = np.searchsorted(self.owner, np.arange(self.rows + 1))
        self.n_words = np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of ``size`` words within one text, and the run's hash."""
        n = max(len(self.words) - size + 1, 0)
        value = np.zeros(n, np.uint64)
        for i in range(size):
            value = mixed(value + self.words[i:i + n] * np.uint64(2 * i + 3))
        inside = np.flatnonzero(self.owner[:n] == self.owner[size - 1:size - 1 + n])
        return inside, value[inside]

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all words and word pairs, and the text each belongs to."""
        at, pairs = self.windows(2)
        values = np.concatenate([mixed(self.words), pairs]) >> np.uint64(64 - BUCKET_BITS)
        return values.astype(np.int64), np.concatenate([self.owner, self.owner[at]])

    def repeated_words(self, size: int = 5) -> np.ndarray:
        """Per text, the words inside runs of ``size`` words that it holds twice or more."""
        at, value = self.windows(size)
        value = mixed(value + self.owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        found = np.zeros(len(value), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        edge = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edge, at[found], 1)
        np.add.at(edge, at[found] + size, -1)
        return per_value(np.cumsum(edge)[:-1] > 0, self.first)

    def repeated_lines(self) -> np.ndarray:
        """Per text, the lines with a word that equal an earlier line of it."""
        counts = np.zeros(self.rows, np.int64)
        raw = self.data.tobytes()
        for i in range(self.rows):
            lines = [line for line in raw[self.offsets[i]:self.offsets[i + 1]].split(b"\n") if line.strip()]
            counts[i] = len(lines) - len(set(lines))
        return counts

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Mean of a bucket table over each text's words, pairs and some neutral words."""
        buckets, owner = self.buckets()
        total = np.bincount(owner, table[buckets], self.rows)
        return total / (np.bincount(owner, minlength=self.rows) + NEUTRAL)


def _pieces(column: pa.Array, powers: Powers) -> Iterator[tuple[int, int, Piece]]:
    data, offsets = utf8_values(column)
    for first, last in pieces(offsets):
        own = offsets[first:last + 1]
        yield first, last, Piece(data[own[0]:own[-1]], own - own[0], powers)


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log ratio of trusted to raw frequency for each bucket.

    ``trusted`` has the ids of trusted rows in ``id_col``. If there are more
    than ``rows``, those with the smallest id hashes are used. The raw counts
    cover every row. Without trusted rows all ratios are 0.
    """
    text_session(docs.sparkSession)
    picked = trusted.select(F.col(id_col).alias("picked")).where("picked IS NOT NULL").distinct()
    picked = staged(picked.orderBy(F.xxhash64("picked"), "picked").limit(rows), "trusted-rows")
    # The limit above bounds what is broadcast.
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(picked), F.col("id") == F.col("picked"), "left")
              .select("text", F.col("picked").isNotNull().alias("trusted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = Powers(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = np.array(batch.column(1).to_pylist(), bool)
            for first, last, piece in _pieces(batch.column(0), powers):
                buckets, owner = piece.buckets()
                counts[0] += np.bincount(buckets, minlength=counts.shape[1])
                counts[1] += np.bincount(buckets[good[first:last][owner]], minlength=counts.shape[1])
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         ["bucket", "raw", "good"])

    sums = marked.mapInArrow(run, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good"))
    raw, good = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, n_raw, n_good in sums.collect():
        raw[bucket] += n_raw
        good[bucket] += n_good
    if not good.any():
        return np.zeros(len(good))
    raw = (raw + 1e-6) / (raw + 1e-6).sum()
    good += SMOOTHING * len(good) * raw
    return np.log(good / good.sum()) - np.log(raw)


def judge(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add counts and verdict to ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    10 words, or more than a fifth of them repeated), ``score`` and ``kept``.
    Null and empty texts have no words and fail. Columns with these names are
    replaced.
    """
    text_session(docs.sparkSession)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    docs = docs.drop(*added)
    place = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            parts = [np.zeros((6, 0))]
            for _, _, piece in _pieces(batch.column(place), powers):
                letters = ((piece.data & 0xC0) != 0x80) & ~_SPACES[piece.data]
                parts.append(np.stack([piece.n_words, per_value(letters, piece.offsets),
                                       per_value(_SYMBOLS[piece.data], piece.offsets), piece.repeated_lines(),
                                       piece.repeated_words(), piece.mean(shared.value)]))
            values = np.concatenate(parts, axis=1)
            counts, score = values[:5].astype(np.int64), values[5]
            failed = (counts[0] < 10) | (100 * counts[4] > 20 * counts[0])
            columns = [*counts, failed, score, ~failed & (score >= threshold)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)],
                                             [*batch.schema.names, *added])

    return docs.mapInArrow(run, with_fields(docs.schema, (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "score double, kept boolean")))
