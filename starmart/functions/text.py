"""Text cleaning applied when raw records are staged.

Blank text becomes NULL, other text keeps its spacing, and over-long text is
cut to a byte budget on a character boundary.  Everything is a Column
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MAX_TEXT_BYTES


def empty_as_null(col: Column) -> Column:
    """'' becomes NULL; anything else is kept."""
    return F.nullif(col, F.lit(""))


# The white-space characters of a blank value: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def blanks_as_null(col: Column) -> Column:
    """Text made only of white space (or nothing) becomes NULL; other text is not trimmed."""
    return F.when(F.btrim(col, F.lit(WHITE_SPACE)) != F.lit(""), col)


def utf8_bytes(col: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(col)


def truncate_utf8(col: Column, max_bytes: int = MAX_TEXT_BYTES) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits ``max_bytes``.

    A UTF-8 character is at most four bytes long, so one of the byte prefixes
    of length n, n-1, n-2 and n-3 ends on a character boundary; the longest
    valid one is the answer.
    """
    raw = F.encode(col, "UTF-8")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
        if max_bytes - k >= 0
    ]
    return F.when(F.octet_length(col) <= max_bytes, col).otherwise(F.coalesce(*cuts))


def clean_text(col: Column, max_bytes: int = MAX_TEXT_BYTES) -> Column:
    """Blank text to NULL, then cut to ``max_bytes``."""
    return truncate_utf8(blanks_as_null(col), max_bytes)
