"""Table layouts of the music-streaming warehouse.

Every table is declared once here as a ``StructType``; readers apply these
schemas instead of inferring them, and writers cast to them position by
position.  Keys and sort keys describe the storage layout the loaders use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Text width of the staging columns, in UTF-8 bytes.
MAX_TEXT_BYTES = 256

# The eighteen activity-log fields, in the order the log files list them.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# The ten song-file fields, in the order the song files list them.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "song_id", "title", "duration", "year",
]

STAGING_EVENTS = T.StructType([
    T.StructField("artist", S),
    T.StructField("auth", S),
    T.StructField("firstName", S),
    T.StructField("gender", S),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", S),
    T.StructField("length", T.DecimalType(18, 0)),
    T.StructField("level", S),
    T.StructField("location", S),
    T.StructField("method", S),
    T.StructField("page", S),
    T.StructField("registration", S),
    T.StructField("sessionId", S),
    T.StructField("song", S),
    T.StructField("status", S),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("userAgent", S),
    T.StructField("userId", S),
])

STAGING_SONGS = T.StructType([
    T.StructField("num_songs", S),
    T.StructField("artist_id", S),
    T.StructField("artist_latitude", T.DecimalType(18, 0)),
    T.StructField("artist_longitude", T.DecimalType(18, 0)),
    T.StructField("artist_location", S),
    T.StructField("artist_name", S),
    T.StructField("song_id", S),
    T.StructField("title", S),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.ShortType()),
])

# Staged songs when coordinates are kept as exact doubles.
STAGING_SONGS_PRECISE = T.StructType([
    T.StructField(f.name, T.DoubleType()) if f.name in ("artist_latitude", "artist_longitude") else f
    for f in STAGING_SONGS.fields
])

SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.LongType(), False),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("user_id", S, False),
    T.StructField("level", S, False),
    T.StructField("song_id", S, False),
    T.StructField("artist_id", S, False),
    T.StructField("session_id", S, False),
    T.StructField("location", S),
    T.StructField("user_agent", S),
])

USERS = T.StructType([
    T.StructField("user_id", S, False),
    T.StructField("first_name", S, False),
    T.StructField("last_name", S, False),
    T.StructField("gender", S, False),
    T.StructField("level", S, False),
])

SONGS = T.StructType([
    T.StructField("song_id", S, False),
    T.StructField("title", S, False),
    T.StructField("artist_id", S, False),
    T.StructField("year", S, False),
    T.StructField("duration", T.DoubleType(), False),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", S, False),
    T.StructField("name", S, False),
    T.StructField("location", S),
    T.StructField("latitude", S),
    T.StructField("longitude", T.DoubleType()),
])

ARTISTS_PRECISE = T.StructType([
    T.StructField("artist_id", S, False),
    T.StructField("name", S, False),
    T.StructField("location", S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TIME = T.StructType([
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("hour", T.IntegerType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("week", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("weekday", T.IntegerType(), False),
])

# Star tables in load order, with their declared key and sort key.
STAR_TABLES = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
STAGING_TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
}
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
SORT_KEYS = PRIMARY_KEYS
# songplays and users are distributed by the listener, so joins on it stay local.
DISTRIBUTION_KEYS = {"songplays": "user_id", "users": "user_id"}


def required_columns(schema: T.StructType) -> list[str]:
    """Columns declared NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]


def nullable(schema: T.StructType) -> T.StructType:
    """The same layout with every column nullable, as Spark stores parquet."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, with quoted names."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
