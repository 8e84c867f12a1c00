"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams, which
are hashed into a fixed number of buckets. A linear layer with softmax turns
the average into language probabilities. Embeddings and layer are trained
together by stochastic gradient descent on a bounded sample of labelled texts.

Part of the sample is held back. It fixes the temperature that makes the
probabilities honest and the score below which a prediction is rejected.

For prediction, the linear layer is applied to the embeddings once. A text's
logits are then an average of table rows, computed for a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.staging import keeping_columns, text_session, with_fields
from carewatch.llm.textbytes import pieces, utf8_values

BUCKET_BITS = 15
GRAMS = (2, 3, 4)
DIMENSIONS = 12
#: Labelled texts used for training, over all languages.
SAMPLE_ROWS = 3000
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _buckets(data: np.ndarray, gram: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte."""
    n = len(data) - gram + 1
    value = np.full(max(n, 0), gram, np.uint32)
    for i in range(gram):
        value = (value ^ data[i:i + n]) * _FACTORS[i]
        value ^= value >> np.uint32(15)
    return value >> np.uint32(32 - BUCKET_BITS)


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z and put spaces around every value, so each has an n-gram of every length."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + 4 * np.arange(len(lengths))
    framed = np.full(len(data) + 4 * len(lengths), 0x20, np.uint8)
    places = np.arange(len(data)) + np.repeat(starts - offsets[:-1] + 2, lengths)
    framed[places] = np.where((data >= 65) & (data <= 90), data | 0x20, data)
    return framed, np.append(starts, len(framed))


@dataclass
class LanguageModel:
    """Per-bucket logits, with the temperature already divided out."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the most likely language and its probability for every text."""
        data, offsets = utf8_values(column)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for first, last in pieces(offsets):
            framed, starts = _framed(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            logits = np.zeros((last - first, len(self.languages)))
            for gram in GRAMS:
                buckets = _buckets(framed, gram)
                ends = starts[1:] - gram + 1
                # N-grams across two texts are left out: sums run from each start to each end.
                edges = np.minimum(np.column_stack([starts[:-1], ends]).ravel(), len(buckets))
                for k in range(len(self.languages)):
                    values = np.append(self.table[k].take(buckets), np.float32(0))
                    logits[:, k] += np.add.reduceat(values, edges)[::2]
            total = sum(np.diff(starts) - gram + 1 for gram in GRAMS)
            chances = _softmax(logits / total[:, None] + self.bias)
            best[first:last], score[first:last] = chances.argmax(1), chances.max(1)
        return best, score


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and their shares."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    framed, _ = _framed(data, np.array([0, len(data)]))
    buckets, counts = np.unique(np.concatenate([_buckets(framed, g) for g in GRAMS]), return_counts=True)
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, rows: int) -> list[tuple]:
    """About ``rows`` different labelled texts as features, spread over the languages.

    Texts are picked by a hash of their content, so reruns pick the same ones.
    Copies count once: they neither crowd out other texts nor keep a language
    that consists of few texts from being picked.
    The features are made on the executors, and a text has no more of them
    than there are buckets.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = F.approx_count_distinct(F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(different.alias("n")).collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, rows / len(counts) / n)])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    picked = picked.groupBy("lang", F.xxhash64("text").alias("same")).agg(F.first("text").alias("text")).select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([b.tobytes() for b, _ in made], pa.binary()),
                 pa.array([s.tobytes() for _, s in made], pa.binary())], ["lang", "buckets", "shares"])

    found = picked.mapInArrow(run, "lang string, buckets binary, shares binary").collect()
    return sorted((r["lang"], bytes(r["buckets"]), bytes(r["shares"])) for r in found)


def train(sample: list[tuple], epochs: int = 8, rate: float = 60.0, precision: float = 0.99,
          seed: int = 0) -> LanguageModel:
    """Fit embeddings and layer on four fifths of the sample and calibrate on the rest."""
    languages = sorted({lang for lang, _, _ in sample})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BUCKET_BITS), np.float32), np.zeros(1), 0.0)
    rng = np.random.default_rng(seed)
    texts = [(languages.index(lang), np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for lang, b, s in sample]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    held, used = texts[:len(texts) // 5], texts[len(texts) // 5:]
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(used)):
            truth, buckets, shares = used[i]
            average = shares @ vectors[buckets]
            error = _softmax(average @ layer + bias)
            error[truth] -= 1
            vectors[buckets] -= step * np.outer(shares, layer @ error)
            layer -= 0.05 * np.outer(average, error)
            bias -= 0.005 * error
    logits = np.array([s @ vectors[b] @ layer + bias for _, b, s in held or used])
    truths = np.array([t for t, _, _ in held or used])
    heat = _temperature(logits, truths)
    chances = _softmax(logits / heat)
    return LanguageModel(languages, np.ascontiguousarray((vectors @ layer / heat).T.astype(np.float32)), bias / heat,
                         _threshold(chances.max(1), chances.argmax(1) == truths, precision))


def _temperature(logits: np.ndarray, truths: np.ndarray) -> float:
    """The divisor under which the true languages are most likely."""
    def loss(heat: float) -> float:
        return -np.log(_softmax(logits / heat)[np.arange(len(truths)), truths] + 1e-12).mean()
    return min(np.geomspace(0.2, 5, 41), key=loss)


def _threshold(score: np.ndarray, right: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the predictions are right.

    Scores of one half and more are never rejected.
    """
    order = np.argsort(-score)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(score) + 1))
    return float(min(0.5, score[order[good[-1]]])) if len(good) else 0.5


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on a sample of about ``rows`` labelled rows of ``docs``."""
    return train(labelled_sample(docs, text_col, lang_col, rows))


def recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language is not rejected, in the columns of ``docs``."""
    return keeping_columns(docs, [text_col], lambda rows: identify(rows, model, text_col).where("NOT rejected"))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to ``docs``.

    Texts that are null or have no letter get ``und`` with score 0 and are
    rejected. Others get one of the model's languages, rejected if the score is
    below the model's threshold. Columns with the added names are replaced.
    """
    text_session(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "rejected", "has_letter").withColumn(
        "has_letter", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    place = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            best, score = shared.value.predict(batch.column(place))
            letters = np.array(batch.columns[-1].to_pylist(), bool)
            score = np.where(letters, np.clip(score, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), pa.array(score),
                 pa.array(~letters | (score < shared.value.reject_below))],
                [*batch.schema.names[:-1], "lang_pred", "score", "rejected"])

    return docs.mapInArrow(run, with_fields(docs.drop("has_letter").schema,
                                            "lang_pred string, score double, rejected boolean"))
