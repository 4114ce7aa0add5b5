"""Dimensions with one row per key, and the listener history.

The plain builders keep every distinct record, so a key with conflicting
records has several rows.  These variants pick one row per key with a
deterministic rule, always as a partial aggregation (``max``/``min`` of a
struct), so even a very frequent key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.sequences import hour_bucket, with_previous
from starmart.functions.time import to_epoch_millis
from starmart.operators.star import NEXT_SONG

USER_ATTRS = ["first_name", "last_name", "gender", "level"]


def _nulls_last(cols: list[str]) -> Column:
    """Struct whose ascending order is the columns' order with NULLs last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first in ascending ``order``, NULLs last, text by code point."""
    picked = df.groupBy(key).agg(F.min(_nulls_last(order)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in order])


def artists_one_per_key(artists: DataFrame) -> DataFrame:
    """One artists row per artist_id: first by name, location, latitude text, longitude."""
    out = first_per_key(artists, "artist_id", ["name", "location", "latitude", "longitude"])
    return out.select("artist_id", "name", "location", "latitude", "longitude")


def songs_one_per_key(songs: DataFrame) -> DataFrame:
    """One songs row per song_id: first by title, artist_id, year text, duration."""
    out = first_per_key(songs, "song_id", ["title", "artist_id", "year", "duration"])
    return out.select("song_id", "title", "artist_id", "year", "duration")


def users_latest(events: DataFrame) -> DataFrame:
    """One users row per listener, from their latest song play.

    Ties on the time go to the largest (level, first name, last name, gender),
    NULL lowest.
    """
    plays = events.where((F.col("page") == NEXT_SONG) & F.col("userId").isNotNull())
    latest = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("_l")
    )
    return latest.select(
        "user_id",
        F.col("_l.firstName").alias("first_name"),
        F.col("_l.lastName").alias("last_name"),
        F.col("_l.gender").alias("gender"),
        F.col("_l.level").alias("level"),
    )


def users_history(events: DataFrame) -> DataFrame:
    """Type-2 history of the users dimension.

    Each listener's song plays in time order (ties by level, first name, last
    name, gender, NULL lowest); a version starts at the first play and at each
    play whose attributes differ from the previous play's (NULLs equal).
    valid_to is the next version's start, NULL and ``is_current`` for the last.
    """
    plays = events.where((F.col("page") == NEXT_SONG) & F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("ts"),
        to_epoch_millis(F.col("ts")).alias("_ms"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()
    attrs = F.struct(*USER_ATTRS)
    with_attrs = plays.withColumn("_attrs", attrs)
    prev = with_previous(
        with_attrs, "user_id", ["ts", "level", "first_name", "last_name", "gender"], ["_attrs"],
        hour_bucket(F.col("_ms")),
    )
    starts = prev.where(
        F.col("prev__attrs").isNull() | ~F.col("_attrs").eqNullSafe(F.col("prev__attrs"))
    ).select("user_id", *USER_ATTRS, F.col("ts").alias("valid_from"))
    w = Window.partitionBy("user_id").orderBy(F.col("valid_from"), *[F.col(c).asc_nulls_first() for c in ["level", "first_name", "last_name", "gender"]])
    nxt = F.lead("valid_from").over(w)
    return starts.select(
        "user_id", *USER_ATTRS, "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
