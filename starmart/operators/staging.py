"""Staging: cleanse and type source records into the two staging layouts.

Text is cleaned (blank to NULL, cut to 256 UTF-8 bytes), numbers are
narrowed to the staging types and epoch milliseconds become UTC wall-clock
timestamps.  Casts run in ANSI mode, so a value that does not fit its column
fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.numeric import narrow_to_whole, number_text
from starmart.functions.text import clean_text
from starmart.functions.time import from_epoch_millis

_TEXT = T.StringType()


def stage_events(
    log_events: DataFrame,
    max_bytes: int = schemas.MAX_TEXT_BYTES,
    narrowing: str = "half_up",
) -> DataFrame:
    """Log records in the ``staging_events`` layout, one row per record, repeats kept."""
    c = F.col
    cols: dict[str, Column] = {}
    for f in schemas.STAGING_EVENTS.fields:
        name = f.name
        if name == "itemInSession":
            cols[name] = c(name).cast("int")
        elif name == "length":
            cols[name] = narrow_to_whole(c(name), narrowing)
        elif name == "registration":
            cols[name] = clean_text(number_text(c(name)), max_bytes)
        elif name in ("sessionId", "status"):
            cols[name] = c(name).cast("bigint").cast("string")
        elif name == "ts":
            cols[name] = from_epoch_millis(c(name))
        else:
            cols[name] = clean_text(c(name).cast("string"), max_bytes)
    return log_events.select(*[v.alias(k) for k, v in cols.items()])


def stage_songs(
    song_catalog: DataFrame,
    max_bytes: int = schemas.MAX_TEXT_BYTES,
    precise: bool = False,
) -> DataFrame:
    """Song records in the ``staging_songs`` layout, one row per record.

    Coordinates become whole degrees (halves away from zero) unless
    ``precise`` keeps them as doubles.
    """
    c = F.col
    cols: dict[str, Column] = {}
    for f in schemas.STAGING_SONGS.fields:
        name = f.name
        if name in ("artist_latitude", "artist_longitude"):
            cols[name] = c(name).cast("double") if precise else narrow_to_whole(c(name), "half_up")
        elif name == "num_songs":
            cols[name] = c(name).cast("string")
        elif name == "duration":
            cols[name] = c(name).cast("double")
        elif name == "year":
            cols[name] = c(name).cast("smallint")
        else:
            cols[name] = clean_text(c(name).cast("string"), max_bytes)
    return song_catalog.select(*[v.alias(k) for k, v in cols.items()])


def map_json_fields(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Feed the n-th listed field to the n-th column name.

    Raises before touching any row when the lists differ in length.
    """
    if len(keys) != len(columns):
        raise ValueError(f"{len(keys)} keys cannot map onto {len(columns)} columns")
    return df.select(*[F.col(f"`{k}`").alias(col) for k, col in zip(keys, columns)])
