"""Star-schema builders over the staging tables.

``songplays`` is the fact: distinct staged events matched to catalog songs on
title, artist name and whole-second length, with a surrogate id.  ``users``,
``songs``, ``artists`` and ``time`` are the dimensions, each a DISTINCT over
its columns, so conflicting source records give several rows per key unless
the one-per-key variants in ``starmart.operators.dimensions`` are used.

Options switch on stricter readings of the star schema:
``next_song_only`` keeps only song plays, ``location="event"`` keeps the
listener's location, ``true_weekday`` fills the weekday with the day of the
week, and ``precise`` keeps exact coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.numeric import whole_seconds
from starmart.functions.time import calendar_parts
from starmart.operators.constraints import require_not_null
from starmart.operators.keys import dense_ids

NEXT_SONG = "NextSong"

FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
]


def match_key(songs: DataFrame) -> DataFrame:
    """Catalog rows with the whole-second duration they are matched on."""
    return songs.withColumn("_seconds", whole_seconds(F.col("duration")))


def match_events_to_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Pairs of a staged event and a catalog row it matches.

    Title, artist name and whole-second length must be equal (exact text,
    NULL never matches).  An event matching several catalog rows gives
    several pairs; unmatched events vanish.  Output columns are the event's
    columns prefixed ``e_`` and the song's prefixed ``s_``.
    """
    e = events.select(*[F.col(c).alias(f"e_{c}") for c in events.columns])
    s = match_key(songs)
    s = s.select(*[F.col(c).alias(f"s_{c}") for c in s.columns])
    cond = (
        (F.col("e_song") == F.col("s_title"))
        & (F.col("e_artist") == F.col("s_artist_name"))
        & (F.col("e_length") == F.col("s__seconds"))
    )
    return e.join(s, cond, "inner")


def songplay_candidates(
    events: DataFrame,
    songs: DataFrame,
    next_song_only: bool = False,
    location: str = "artist",
) -> DataFrame:
    """The eight fact columns of every matching (event, song) pair, duplicates kept."""
    if location not in ("artist", "event"):
        raise ValueError("location must be 'artist' or 'event'")
    ev = events.where(F.col("page") == NEXT_SONG) if next_song_only else events
    ev = ev.select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length")
    sg = songs.select("song_id", "artist_id", "artist_location", "title", "artist_name", "duration")
    pairs = match_events_to_songs(ev, sg)
    return pairs.select(
        F.col("e_ts").alias("start_time"),
        F.col("e_userId").alias("user_id"),
        F.col("e_level").alias("level"),
        F.col("s_song_id").alias("song_id"),
        F.col("s_artist_id").alias("artist_id"),
        F.col("e_sessionId").alias("session_id"),
        (F.col("s_artist_location") if location == "artist" else F.col("e_location")).alias("location"),
        F.col("e_userAgent").alias("user_agent"),
    )


def checked_candidates(
    events: DataFrame,
    songs: DataFrame,
    next_song_only: bool = False,
    location: str = "artist",
    check: bool = True,
) -> DataFrame:
    """Fact columns of all matching pairs, guarded against NULL in required ones."""
    candidates = songplay_candidates(events, songs, next_song_only, location)
    if check:
        candidates = require_not_null(candidates, schemas.required_columns(schemas.SONGPLAYS)[1:], "songplays")
    return candidates


def distinct_songplays(events: DataFrame, songs: DataFrame, check: bool = True) -> DataFrame:
    """The rows of the song-play fact without their ids, for questions that do not read them."""
    return checked_candidates(events, songs, check=check).distinct()


def build_songplays(
    events: DataFrame,
    songs: DataFrame,
    next_song_only: bool = False,
    location: str = "artist",
    start: int = 0,
    buckets: int | None = None,
    check: bool = True,
) -> DataFrame:
    """The song-play fact: distinct matched plays numbered from ``start``."""
    candidates = checked_candidates(events, songs, next_song_only, location, check)
    return dense_ids(candidates, "songplay_id", start=start, buckets=buckets)


def build_users(events: DataFrame, check: bool = True) -> DataFrame:
    """Distinct listener attributes over song plays that have a listener."""
    rows = (
        events.where((F.col("page") == NEXT_SONG) & F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )
    return require_not_null(rows, schemas.required_columns(schemas.USERS), "users") if check else rows


def build_songs(songs: DataFrame, check: bool = True, missing_year: str | None = None) -> DataFrame:
    """Distinct song metadata with a song id; the year becomes its decimal text.

    ``missing_year`` stands for a year that the source lacks ('0' is how the
    catalog writes an unknown one); without it such a song fails the check.
    """
    year = F.coalesce(F.col("year").cast("string"), F.lit(missing_year))
    rows = (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", year.alias("year"), "duration")
        .distinct()
    )
    return require_not_null(rows, schemas.required_columns(schemas.SONGS), "songs") if check else rows


def build_artists(songs: DataFrame, precise: bool = False, check: bool = True) -> DataFrame:
    """Distinct artist metadata with an artist id.

    By default latitude is the whole-degree text and longitude the
    whole-degree double; ``precise`` keeps both as the exact doubles of
    ``stage_songs(precise=True)``.
    """
    lat = F.col("artist_latitude").cast("double" if precise else "string")
    rows = (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            lat.alias("latitude"),
            F.col("artist_longitude").cast("double").alias("longitude"),
        )
        .distinct()
    )
    return require_not_null(rows, ["artist_id", "name"], "artists") if check else rows


def build_time(events: DataFrame, true_weekday: bool = False, check: bool = True) -> DataFrame:
    """One row per distinct song-play timestamp with its calendar parts."""
    ts = (
        events.where(F.col("page") == NEXT_SONG)
        .select(F.col("ts").alias("start_time"))
        .distinct()
    )
    parts = calendar_parts(F.col("start_time"), true_weekday)
    rows = ts.select("start_time", *[v.alias(k) for k, v in parts.items()])
    return require_not_null(rows, ["start_time"], "time") if check else rows


def build_star(events: DataFrame, songs: DataFrame, start: int = 0, check: bool = True) -> dict[str, DataFrame]:
    """All five star tables, in load order."""
    return {
        "songplays": build_songplays(events, songs, start=start, check=check),
        "users": build_users(events, check=check),
        "songs": build_songs(songs, check=check),
        "artists": build_artists(songs, check=check),
        "time": build_time(events, check=check),
    }
