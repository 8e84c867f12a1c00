"""One chat template for training records of many layouts.

Records name their parts in different ways: lists of messages, prompts with
completions, instructions with inputs, or one row for each turn. A layout lists
the nested field paths that it needs and says where roles and texts stand. The
hashes of the field paths that a record has are its fingerprint, and the first
layout whose hashes are all among them converts it into turns.

The template writes ``<|im_start|>role``, a line end, the text and
``<|im_end|>``, a line end. Inside roles and texts every ``<|`` gets a backslash
in its middle, one more than it may have had, so only the template itself
writes ``<|``, and reading takes the same backslash out.

All steps are built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line end in a role, as the first line end closes the role.
ROLE_BREAK = "<|br|>"
#: The role whose texts a model learns to write.
TRAINED = "assistant"
TURNS = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` gives a role and the fields of its text for each turn, or
    ``role`` and ``text`` name fields: of every message in the list
    ``messages``, or of a record that is a single turn, whose number is in ``turn``.
    """
    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    turn: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        if self.messages:
            return f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"
        if self.turn:
            return self.turn, self.role, self.text
        return tuple(path for _, fields in self.turns for path in fields)


LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("turn", turn="turn", role="role", text="text"),
    Layout("instruction with input", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("system prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question", (("user", ("question",)), ("assistant", ("answer",)))),
)
PATHS = tuple(sorted({path for layout in LAYOUTS for path in layout.paths}))


def canonical_turns(records: DataFrame, record_id: str, record: Column) -> DataFrame:
    """Turn rows (conv_id, layout, turn, role, text) of records whose layouts may all differ.

    ``record`` is JSON text or a struct of columns. A record that is null, no
    JSON or of no known layout gives one row with a null ``layout``, so that no
    record is lost; one with an empty list of messages gives one row without a
    role and text. Several texts of one turn are joined by an empty line,
    without null or empty ones. Fields that no layout names are ignored.
    """
    is_text = isinstance(records.select(record).schema[0].dataType, StringType)
    doc, fingerprint = F.col("doc"), F.col("fingerprint")
    parsed = records.select(F.col(record_id).alias("conv_id"),
                            (F.try_parse_json(record) if is_text else F.to_variant_object(record)).alias("doc"))
    present = F.array(*[F.when(_has(doc, path), F.xxhash64(F.lit(path))) for path in PATHS])
    turns, name = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for layout in reversed(LAYOUTS):
        needed = F.array(*[F.xxhash64(F.lit(path)) for path in layout.paths])
        fits = F.size(F.array_except(needed, fingerprint)) == 0
        turns = F.when(fits, _converted(doc, layout)).otherwise(turns)
        name = F.when(fits, layout.name).otherwise(name)
    return (parsed.withColumn("fingerprint", F.array_compact(present))
            .select("conv_id", name.alias("layout"), F.explode_outer(turns).alias("said"))
            .select("conv_id", "layout", "said.turn", "said.role", "said.text"))


def _has(doc: Column, path: str) -> Column:
    """Whether a record has a field; of a list, its first message tells."""
    return F.try_variant_get(doc, f"$.{path.replace('[]', '[0]')}", "variant").isNotNull()


def _converted(doc: Column, layout: Layout) -> Column:
    def text_at(value: Column, field: str) -> Column:
        return F.try_variant_get(value, f"$.{field}", "string")

    def turn(said: Column, number: Column) -> Column:
        role = text_at(said, layout.role)
        for old, new in layout.roles:
            role = F.when(role == old, new).otherwise(role)
        return F.struct(number.cast("bigint").alias("turn"), role.alias("role"), text_at(said, layout.text).alias("text"))

    if layout.messages:
        return F.transform(F.try_variant_get(doc, f"$.{layout.messages}", "array<variant>"), turn)
    if layout.turn:
        return F.array(turn(doc, F.try_variant_get(doc, f"$.{layout.turn}", "bigint")))
    return F.array(*[F.struct(
        F.lit(number).cast("bigint").alias("turn"), F.lit(role).alias("role"),
        F.concat_ws("\n\n", *[F.nullif(text_at(doc, field), F.lit("")) for field in fields]).alias("text"))
        for number, (role, fields) in enumerate(layout.turns)])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each conversation of turn rows, with its loss mask.

    Takes conv_id, turn, role and text; other columns are ignored. Returns
    conv_id, ``formatted`` and ``loss_spans``: start and length, in UTF-8 bytes of
    ``formatted``, of every text that a model learns to write. Turns of equal
    number follow in order of role and formatted text, repeated rows all stay,
    a null role or text is empty, and rows without an id are one conversation.

    A conversation becomes one text, so its rows meet in one task by nature.
    """
    role = F.replace(_guarded(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    parts = turns.select("conv_id", "turn", F.coalesce(F.col("role") == TRAINED, F.lit(False)).alias("is_trained"),
                         F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                         _guarded(F.coalesce("text", F.lit(""))).alias("body"))
    piece = F.concat("head", "body", F.lit(f"{END}\n"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    before = F.coalesce(F.sum(F.octet_length(piece)).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((before + F.octet_length("head")).alias("start"), F.octet_length("body").cast("long").alias("length"))
    placed = parts.select("conv_id", F.row_number().over(in_order).alias("place"), piece.alias("piece"),
                          F.when(F.col("is_trained"), span).alias("span"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return (placed.groupBy("conv_id").agg(pieces.alias("pieces"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"),
                    F.array_compact("pieces.span").alias("loss_spans")))


def _guarded(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unguarded(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    def turn(piece: Column) -> Column:
        role = F.replace(F.substring_index(piece, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))
        said = F.regexp_extract(piece, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)
        return F.struct(_unguarded(role).alias("role"), _unguarded(said).alias("text"))
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.filter(pieces, lambda _, i: i > 0), turn)


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order, as an array."""
    def spans_of(data: Column) -> Column:
        return F.transform(loss_spans, lambda s: _unguarded(F.decode(
            F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")))
    # The bytes are a lambda's argument, so they are taken once and not for every span.
    return F.flatten(F.transform(F.array(formatted.cast("binary")), spans_of))
