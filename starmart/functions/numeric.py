"""Number conversions of the staging load and the song match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(18,0)"

NARROWING_MODES = ("half_up", "truncate")


def narrow_to_whole(col: Column, narrowing: str = "half_up") -> Column:
    """A number narrowed to decimal(18,0).

    ``half_up`` rounds to the nearest whole number, halves away from zero;
    ``truncate`` cuts toward zero.  The value goes through a wide decimal
    first so that truncation sees the number as written.
    """
    if narrowing not in NARROWING_MODES:
        raise ValueError(f"narrowing must be one of {NARROWING_MODES}, got {narrowing!r}")
    wide = col.cast("decimal(38,10)")
    if narrowing == "half_up":
        return F.round(wide, 0).cast(WHOLE)
    return (wide - wide % 1).cast(WHOLE)


def whole_seconds(col: Column) -> Column:
    """A duration rounded to whole seconds, halves up, as decimal(18,0)."""
    return F.round(col.cast("decimal(38,10)"), 0).cast(WHOLE)


def percentage(part: Column, total: Column) -> Column:
    """100 * part / total as an unrounded double."""
    return part.cast("double") * F.lit(100.0) / total.cast("double")


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double."""
    return part.cast("double") / whole.cast("double")


def number_text(col: Column) -> Column:
    """A double as the text a JSON writer gives it: integral values end in '.0'."""
    integral = (col == F.floor(col)) & (F.abs(col) < F.lit(1e15))
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        integral, F.concat(col.cast("decimal(38,0)").cast("string"), F.lit(".0"))
    ).otherwise(col.cast("string"))
