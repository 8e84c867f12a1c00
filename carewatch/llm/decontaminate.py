"""Finding and removing training text that repeats benchmark items.

The items' words form a suffix automaton. Every document streams through it
word by word, which gives the longest match with any item at each word. A
document word is hit if it lies inside an occurrence of an item's window.

Benchmarks are small next to a corpus. Each automaton holds a bounded number of
words and is sent to the executors. More items than that are searched for in
several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.llm.automaton import WORD_BYTES, WindowAutomaton, word_list
from carewatch.llm.staging import keeping_columns, staged, text_session, with_fields

#: Item words in one automaton, about 1 KB of memory each.
AUTOMATON_WORDS = 100_000


def mark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 13,
              item_id: str = "item_id", item_text: str = "text",
              automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (word positions from 0) and ``hit_items`` (ids as text) to ``docs``.

    Null texts have no words. Items without words never occur. Items that
    share an id count as one; an item with a null id hits words but is not
    listed. Columns of ``docs`` with the added names are replaced.
    """
    text_session(docs.sparkSession)
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    passes = max(1, -(-words // automaton_words))
    marked = docs.drop("n_words", "hit_words", "hit_items")
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()
        automaton = WindowAutomaton(((r["id"], word_list((r["text"] or "").encode())) for r in part), window)
        marked = _one_pass(marked, text_col, automaton, first=i == 0)
        if i + 1 < passes:
            marked = staged(marked, "benchmark-hits")
    return marked


def _one_pass(docs: DataFrame, text_col: str, automaton: WindowAutomaton, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    place = docs.columns.index(text_col)
    kept = [i for i, name in enumerate(docs.columns) if name not in ("n_words", "hit_words", "hit_items")]
    found_before = None if first else [docs.columns.index(c) for c in ("hit_words", "hit_items")]
    added = pa.schema([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
                       ("hit_items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value.hits
        for batch in batches:
            counts, positions, names = [], [], []
            for row, text in enumerate(batch.column(place)):
                words = word_list((text.as_py() or "").encode())
                covered, found = search(words)
                if found_before:
                    covered |= set(batch.column(found_before[0])[row].as_py())
                    found |= set(batch.column(found_before[1])[row].as_py())
                counts.append(len(words))
                positions.append(sorted(covered))
                names.append(sorted(found - {None}))
            columns = [pa.array(v, f.type) for v, f in zip((counts, positions, names), added)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + columns,
                                             [batch.schema.names[i] for i in kept] + added.names)

    schema = with_fields(docs.select(*[docs.columns[i] for i in kept]).schema,
                         "n_words long, hit_words array<int>, hit_items array<string>")
    return docs.mapInArrow(run, schema)


def is_contaminated(coverage: float = 0.05) -> Column:
    """Whether hit words make up at least ``coverage`` of a marked document, and there are any."""
    hit = F.size("hit_words")
    return (hit > 0) & (hit >= F.col("n_words") * F.lit(coverage).cast("decimal(9,6)"))


def cut_spans(text: str | None, positions: list[int]) -> str | None:
    """A text without the words at ``positions`` and what stands between adjacent ones."""
    if not text or not positions:
        return text
    data, drop = text.encode(), set(positions)
    plain, kept, end = data.translate(WORD_BYTES), bytearray(), 0
    for index, word in enumerate(plain.split()):
        start = plain.index(word, end)
        if not (index in drop and index - 1 in drop):
            kept += data[end:start]
        end = start + len(word)
        if index not in drop:
            kept += data[start:end]
    return (bytes(kept) + data[end:]).decode()


def long_runs(positions: list[int], longest: int) -> list[int]:
    """Those of the sorted ``positions`` that lie in a run of more than ``longest`` adjacent ones."""
    found, begin = [], 0
    for end in range(1, len(positions) + 1):
        if end == len(positions) or positions[end] != positions[end - 1] + 1:
            if end - begin > longest:
                found += positions[begin:end]
            begin = end
    return found


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 13,
                  coverage: float = 0.05, longest: int | None = None, **names: str) -> DataFrame:
    """The documents without benchmark text, in the columns of ``docs``.

    Documents whose hit words reach ``coverage`` go. If ``longest`` is given,
    the others lose every run of more than ``longest`` adjacent hit words and
    keep the rest.
    """
    return keeping_columns(docs, [text_col], lambda rows: _clean(
        mark_hits(rows, items, text_col, window, **names).where(~is_contaminated(coverage)), text_col, longest))


def _clean(kept: DataFrame, text_col: str, longest: int | None) -> DataFrame:
    if longest is not None:
        cut = F.udf(lambda text, positions: cut_spans(text, long_runs(positions or [], longest)), "string")
        # Only texts that may lose words are handed to Python.
        hit = F.size("hit_words") > longest
        kept = kept.withColumn(text_col, F.when(hit, cut(F.when(hit, F.col(text_col)), F.when(hit, F.col("hit_words"))))
                               .otherwise(F.col(text_col)))
    return kept
