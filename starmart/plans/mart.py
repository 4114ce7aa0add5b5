"""A wide table of song plays for analysts, stored by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import canonical_songs
from starmart.operators.dimensions import songs_one_per_key
from starmart.operators.keys import ROW_HASHES, row_hashes
from starmart.operators.recovery import recover_song_matches
from starmart.operators.star import NEXT_SONG, build_songs, match_key
from starmart.plans.warehouse import Warehouse

PLAYED = ["song", "artist", "seconds"]


def songs_behind_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per (song, artist, seconds) as played whose catalog song is known.

    ``found`` tells whether the catalog has it exactly or only alike. Songs that
    plays cannot tell apart share one ``song_id``, whose ``artist_id`` and
    ``song_year`` are given.
    """
    exact = match_key(songs.where("song_id is not null")).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("_seconds").cast("decimal(18,0)").alias("seconds"), "song_id"
    ).dropna().groupBy(*PLAYED).agg(F.lit("exact").alias("found"), F.min("song_id").alias("song_id"))
    alike = recover_song_matches(events, songs).select(*PLAYED, F.lit("alike").alias("found"), "song_id")
    of_song = songs_one_per_key(build_songs(songs)).select(F.col("song_id").alias("canonical_id"), "artist_id", F.col("year").alias("song_year"))
    return exact.unionByName(alike).join(canonical_songs(songs), "song_id").join(of_song, "canonical_id").select(
        *PLAYED, "found", F.col("canonical_id").alias("song_id"), "artist_id", "song_year"
    )


#: Tasks that share the plays of one month.
TASKS_PER_MONTH = 64


def listening_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every distinct staged song play once, with its listener and the song behind it, if known.

    Equal plays have the same song behind them, so repeats are dropped after the
    song is found: the shuffle that brings them together also deals the plays by month.
    """
    plays = events.where(F.col("page") == NEXT_SONG).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "gender", "level", "location",
        F.col("sessionId").alias("session_id"), "song", "artist", F.col("length").alias("seconds"), *row_hashes(events.columns),
    )
    known = songs_behind_plays(events, songs).toDF(*[f"_{c}" for c in PLAYED], "found", "song_id", "artist_id", "song_year")
    same = (F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist")) & F.col("seconds").eqNullSafe(F.col("_seconds"))
    found = plays.join(known, same, "left").select(
        *plays.columns, F.coalesce("found", F.lit("none")).alias("found"), "song_id", "artist_id", "song_year",
        F.year("start_time").alias("year"), F.month("start_time").alias("month"),
        F.pmod(ROW_HASHES[0], F.lit(TASKS_PER_MONTH)).alias("_part"),
    )
    return found.repartition("year", "month", "_part").distinct().drop("_part", *ROW_HASHES)


def store_listening_mart(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Store the plays split by year and month; returns the stored table."""
    plays = listening_plays(events, songs)
    plays.write.mode("overwrite").partitionBy("year", "month").format("parquet").option("compression", "zstd").saveAsTable(wh.table("listening_mart"))
    return wh.read("listening_mart")
