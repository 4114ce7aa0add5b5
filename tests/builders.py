"""Small hand-built source rows for tests.

The listeners, songs and artists below are made up for the tests.
"""

from __future__ import annotations

from starmart.sources.tables import LOG_EVENTS, SONG_CATALOG

# 2018-11-01 20:57:10.796 UTC
TS = 1541105830796


def event(**overrides) -> tuple:
    row = {
        "file_path": "log_data/2018/11/2018-11-01-events-00.json",
        "artist": "Test Artist",
        "auth": "Logged In",
        "firstName": "Ada",
        "gender": "F",
        "itemInSession": 0,
        "lastName": "Byron",
        "length": 152.92,
        "level": "free",
        "location": "Alpha-Beta, XX-YY",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1540919166796.0,
        "sessionId": 7,
        "song": "Test Song",
        "status": 200,
        "ts": TS,
        "userAgent": "agent/1",
        "userId": "10",
    }
    row.update(overrides)
    return tuple(row[f] for f in LOG_EVENTS.fieldNames())


def song(**overrides) -> tuple:
    row = {
        "file_path": "song_data/A/B/C/TRABC000000000001.json",
        "num_songs": 1,
        "artist_id": "AR0000000000000001",
        "artist_latitude": 35.14968,
        "artist_longitude": -84.5,
        "artist_location": "Somewhere",
        "artist_name": "Test Artist",
        "song_id": "SO0000000000000001",
        "title": "Test Song",
        "duration": 152.92,
        "year": 0,
    }
    row.update(overrides)
    return tuple(row[f] for f in SONG_CATALOG.fieldNames())


def events_df(spark, rows):
    return spark.createDataFrame(rows, LOG_EVENTS)


def songs_df(spark, rows):
    return spark.createDataFrame(rows, SONG_CATALOG)
