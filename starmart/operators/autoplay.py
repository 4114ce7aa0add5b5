"""What listeners play right after a song."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import ratio
from starmart.operators.activity import NEXT_SONG, is_listener
from starmart.operators.keys import each_once
from starmart.operators.sequences import hour_bucket, with_previous


def songs_played_next(log_events: DataFrame, k: int = 10) -> DataFrame:
    """For each song (artist, song) the ``k`` songs most often played right after it in the same session.

    ``times`` counts the pairs of plays and ``share`` is their part of all pairs
    that start with the song, those beyond ``k`` included. Ties go by name. A
    play without a song or artist parts its neighbours: it follows nothing and
    nothing follows it.
    """
    order = ["ts", "itemInSession", "artist", "song"]
    plays = log_events.where((F.col("page") == NEXT_SONG) & is_listener()).select(
        "*", F.struct("userId", "sessionId").alias("session"), hour_bucket(F.col("ts")).alias("hour"))
    plays = each_once(plays, "session", "hour", *order, near=["session", "hour"])
    followed = with_previous(plays, "session", order, ["artist", "song"], F.col("hour"))
    pairs = followed.select(
        F.col("prev_artist").alias("artist"), F.col("prev_song").alias("song"),
        F.col("artist").alias("next_artist"), F.col("song").alias("next_song"),
    ).dropna().groupBy("artist", "song", "next_artist", "next_song").agg(F.count(F.lit(1)).alias("times"))
    totals = pairs.groupBy("artist", "song").agg(F.sum("times").alias("total"))
    best = Window.partitionBy("artist", "song").orderBy(F.desc("times"), "next_artist", "next_song")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(totals, ["artist", "song"]).select(
        "artist", "song", "rank", "next_artist", "next_song", "times", ratio(F.col("times"), F.col("total")).alias("share")
    )
