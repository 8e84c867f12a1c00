"""Registry line splitting as column expressions.

Registry files are plain comma-separated lines with no quoting, trimming or
header detection. A line splits on every comma and loses its trailing empty
fields (the rule of Java's ``String.split``), so ``a,,`` has one field and
``a,,c`` three.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal integer: optional sign, then ASCII digits only. ``\z`` is the end of
# the text; ``$`` would also match before a final line end.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Fields of a line, trailing empty fields removed."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, null when the line is shorter."""
    return F.get(fields, position - 1)


def n_fields(fields: Column) -> Column:
    """Number of fields left; an empty line counts as none."""
    return F.when((F.size(fields) == 1) & (F.get(fields, 0) == ""), F.lit(0)).otherwise(F.size(fields))


def plain_int(text: Column) -> Column:
    """32-bit integer of a plain signed decimal text; null for anything else
    (white space, decimals, words, out of range)."""
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast("int"))
