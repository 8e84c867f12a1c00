"""Strict JSON decoding as column expressions.

A message is JSON text under RFC 8259. ``try_parse_json`` gives a VARIANT and
is strict about quoting, numbers, control characters, comments and trailing
commas, but stops after the first complete value. So a message is parsed as
the first element of an array whose second element is the message's hash.
Text after a complete value puts something else in second place. Everything
stays inside the JVM: no Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four white-space characters RFC 8259 allows around tokens.
JSON_WHITESPACE = " \t\n\r"
# A string, or a number that stands where a value may stand. Strings are
# matched whole, so that numbers inside them are left alone.
STRING_OR_NUMBER = (r'("(?:[^"\\]++|\\.)*+")'
                    r"|(?<=[:,\[ \t\n\r])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\n\r]*+[,\]}])")
# No JSON text holds this character as it is.
MARK = "\x01"


def parse_json(value: Column) -> Column:
    """VARIANT of ``[value, hash]``, or null when that is not JSON."""
    return _parse_with_hash(value, value)


def parse_json_exactly(value: Column) -> Column:
    """Like ``parse_json`` for valid JSON, but numbers become strings that keep
    their text, as in ``1.50`` or ``1e3``. It costs more than twice as much."""
    marked = F.regexp_replace(value, STRING_OR_NUMBER, f"$1{MARK}$2{MARK}")
    quoted = F.replace(F.replace(marked, F.lit(MARK * 2), F.lit("")), F.lit(MARK), F.lit('"'))
    return _parse_with_hash(quoted, value)


def _parse_with_hash(text: Column, value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def may_be_number(text: Column) -> Column:
    """Whether the text that ``field_text`` gave may come from a JSON number."""
    return text.rlike(r"^-?[0-9][0-9.]*(?:E-?[0-9]+)?$")


def may_list_numbers(value: Column) -> Column:
    """False when no array in a JSON text has a number as an element."""
    return value.rlike(r"[\[,][ \t\n\r]*-?[0-9]")


def text_from_field(value: Column, name: str) -> Column:
    """The part of a JSON text that holds every field called ``name``; the whole text where that is not certain."""
    rest = F.substr(value, F.instr(value, F.lit(f'"{name}"')))  # From position 0, so whole, if the name is not found.
    return F.when(value.contains("\\"), value).otherwise(rest)


def may_hold(value: Column, named: tuple[tuple[str, ...], ...]) -> Column:
    """False when a JSON text lacks a string from one of the groups in ``named``.

    The searched strings have nothing that JSON must escape. A text with an
    escape always passes, as any character may be written as one.
    """
    groups = (reduce(Column.__or__, [value.contains(text) for text in texts]) for texts in named)
    return value.contains("\\") | reduce(Column.__and__, groups)


def json_shape(value: Column, parsed: Column) -> Column:
    """Classify a text: 'null', 'not_json', 'object', or 'other' (valid, not an object).

    ``parsed`` must be ``parse_json(value)``. Trimming is only tried when the
    text does not start with a brace.
    """
    complete = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(value))
    is_object = value.startswith("{") | F.ltrim(value, F.lit(JSON_WHITESPACE)).startswith("{")
    return (F.when(value.isNull(), F.lit("null"))
            .when(~complete, F.lit("not_json"))
            .when(is_object, F.lit("object"))
            .otherwise(F.lit("other")))


def _inner(path: str) -> str:
    """A path in the message as a path in what ``parse_json`` gives."""
    return f"$[0]{path[1:]}"


def field_text(parsed: Column, path: str) -> Column:
    """Text of the value at a JSON path: strings as is, literals as their text,
    numbers in their shortest form (``parse_json_exactly`` keeps theirs), objects and arrays as compact JSON; null when absent or
    JSON null. Field names match case exactly."""
    return F.try_variant_get(parsed, _inner(path), "string")


def field_text_array(parsed: Column, path: str) -> Column:
    """The array at a JSON path with each element as text (nulls kept), or
    null when the value there is absent or not an array."""
    return F.try_variant_get(parsed, _inner(path), "array<string>")


def top_level_fields(parsed: Column) -> Column:
    """Top-level fields of an object as a text map, JSON nulls dropped.

    Values are as in ``field_text``; a repeated field keeps its last value.
    """
    return F.map_filter(F.try_variant_get(parsed, _inner("$"), "map<string,string>"),
                        lambda k, v: v.isNotNull())
