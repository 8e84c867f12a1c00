"""Removal of repeated passages of three lines or more, and of whole short texts.

Every three consecutive lines of a document form a window, and windows overlap.
A window that occurred before, in a document with a smaller id or earlier in the
same one, covers its lines. What is covered is removed. Single common lines and
pairs stay, as they are no evidence of copying. A text of fewer than three
lines is one window, so copies of it are found.

Some texts have whole passages in one line. On request, a long line counts as
several lines, one for each sentence; with fewer than three sentences it is a
window of its own.

Only hashes of windows are shuffled until the texts are put together again. All
steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.llm.staging import keeping_columns, staged

WINDOW = 3
#: Windows that come more often than one in this many of all windows are joined apart.
CROWDED = 10_000
SENTENCE_END = r"(?<=[.!?…] |[。！？])(?!\z)"


def _parts(text: Column, long_line: int | None) -> Column:
    """The lines of a text, each as an array: its sentences if it is long, else the line itself."""
    if long_line is None:
        return F.transform(F.split(text, "\n", -1), lambda line: F.array(line))
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(
        F.char_length(line) >= long_line, F.split(line, SENTENCE_END, -1)).otherwise(F.array(line)))


def _digest(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("h"), F.hash(value).alias("g"))


def _hashed(text: Column, size: int, long_line: int | None) -> Column:
    """Digests of all pieces of a text; the first piece of a long line of few sentences has the line's, too."""
    def line(parts: Column) -> Column:
        count = F.array_size(parts)
        is_long = F.lit(False) if long_line is None else F.char_length(F.get(parts, F.lit(0))) >= long_line
        alone = (count < size) & ((count > 1) | is_long)
        return F.transform(parts, lambda part, i: F.struct(
            _digest(F.when(count > 1, F.btrim(part)).otherwise(part)).alias("piece"),
            F.when(alone & (i == 0), F.struct(count.alias("count"), _digest(parts).alias("digest"))).alias("line")))
    return F.flatten(F.transform(_parts(text, long_line), line))


def _windows(hashed: Column, size: int) -> Column:
    """Place and digest of every window. A place is ``size`` times the first piece, plus the number of further ones."""
    def window(first: Column | int, count: Column | int, digest: Column) -> Column:
        return F.struct((F.lit(first) * size + count - 1).cast("int").alias("place"), digest.h.alias("h"), digest.g.alias("g"))

    pieces, total = hashed["piece"], F.array_size(hashed)
    runs = F.arrays_zip(*[F.slice(pieces, i + 1, F.greatest(total - size + 1, F.lit(0))) for i in range(size)])
    lines = F.filter(F.transform(hashed, lambda piece, i: F.struct(i.alias("first"), piece["line"].alias("line"))),
                     lambda piece: piece["line"].isNotNull())
    return F.concat(F.transform(runs, lambda run, i: window(i, size, _digest(run))),
                    F.transform(lines, lambda p: window(p["first"], p["line"]["count"], p["line"]["digest"])),
                    F.filter(F.array(window(0, total, _digest(pieces))), lambda _: total < size))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = WINDOW, long_line: int | None = None) -> DataFrame:
    """Remove later copies of ``size`` or more consecutive lines, and of whole shorter texts.

    With ``long_line``, lines of that many characters or more count as one line for each sentence.

    Adds ``n_lines`` and ``n_removed``, the lines that are gone or lost
    sentences, and replaces ``text_col`` by what is left. Lines end at ``\\n``
    and count as they are, empty ones included. A null text has no lines and
    stays null. Rows are ordered by id, nulls first, then by a hash of the text.
    Rows that share id and text are one document and lose the same lines.
    """
    return keeping_columns(docs.drop("n_lines", "n_removed"), [id_col, text_col],
                           lambda rows: _without_repeats(rows, id_col, text_col, size, long_line), ["n_lines", "n_removed"])


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, size: int, long_line: int | None) -> DataFrame:
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = (docs.select(F.col(id_col).alias("id"), key.alias("key"), _hashed(F.col(text_col), size, long_line).alias("hashed"))
            .select("id", "key", F.explode(_windows(F.col("hashed"), size)).alias("window")))
    windows = staged(rows.select("id", "key", "window.place", "window.h", "window.g"), "line-windows")
    order = F.struct("id", "key", "place")
    first = staged(windows.groupBy("h", "g").agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count("*").alias("n"))
                   .where("first <> last").select("h", "g", "first", "n"), "repeated-windows")
    # Fewer than CROWDED windows can each be more than one in CROWDED of all, so they may be broadcast.
    # Their many places need no partner then, and are dealt by document instead of by window.
    crowded = F.col("n") > windows.count() / CROWDED
    common = F.broadcast(first.where(crowded).select("h", "g", F.col("first").alias("common_first")))
    is_rare = F.col("common_first").isNull()
    dealt = windows.join(common, ["h", "g"], "left").select(
        "id", "key", "place", "common_first", F.when(is_rare, F.col("h")).otherwise(F.xxhash64("key", "place")).alias("h"),
        F.when(is_rare, F.col("g")).alias("g"))
    later = (dealt.join(first.where(~crowded).select("h", "g", "first"), ["h", "g"], "left")
             .where(F.struct("id", "key", "place") > F.coalesce("common_first", "first")))
    covered = (later.groupBy(F.col("key").alias("covered_key"))
               .agg(F.collect_set("place").alias("covered_places")))
    begin = lambda place: F.floor(place / size).cast("int")
    gone = F.array_distinct(F.flatten(F.transform(
        "covered_places", lambda p: F.sequence(begin(p), begin(p) + p % size))))
    covered = staged(covered.select("covered_key", gone.alias("covered_pieces")), "covered-lines")

    names = docs.columns
    numbered = F.flatten(F.transform(_parts(F.col(text_col), long_line), lambda parts, i: F.transform(
        parts, lambda part: F.struct(i.alias("line"), part.alias("text")))))
    joined = (docs.withColumn("covered_key", key).join(covered, "covered_key", "left")
              .withColumn("all_pieces", F.when(F.col("covered_pieces").isNotNull(), numbered)))
    piece = lambda i: F.get("all_pieces", i)
    left = F.array_except(F.sequence(F.lit(0), F.array_size("all_pieces") - 1), "covered_pieces")
    joined = (joined.withColumn("left_pieces", F.transform(left, piece))
              .withColumn("cut_lines", F.array_size(F.array_distinct(F.transform("covered_pieces", lambda i: piece(i)["line"])))))
    # Each piece meets the line of the one before it. The last line meets no piece, and array_join skips that null.
    before = F.concat(F.array(F.lit(None).cast("int")), F.col("left_pieces")["line"])
    text = F.when(F.col("covered_pieces").isNull(), F.col(text_col)).otherwise(F.array_join(F.zip_with(
        "left_pieces", before, lambda p, line: F.concat(F.when(p["line"] != line, "\n").otherwise(""), p["text"])), ""))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in names],
                         F.coalesce(F.array_size(F.split(F.col(text_col), "\n", -1)), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce("cut_lines", F.lit(0)).cast("long").alias("n_removed"))
