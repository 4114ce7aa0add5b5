"""Data-quality and catalog reports over the sources and the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.numeric import ratio, whole_seconds
from starmart.functions.text import truncate_utf8
from starmart.functions.time import from_epoch_millis
from starmart.operators.star import NEXT_SONG, match_key


def duplicate_log_rows(log_events: DataFrame) -> DataFrame:
    """Records that occur more than once (all columns equal, NULLs equal) with their copies."""
    cols = log_events.columns
    return (
        log_events.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_log_rows(log_events: DataFrame) -> DataFrame:
    """Records filed under another day than the UTC day of their time, by lateness."""
    file_date = F.to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    ev = log_events.select(
        file_date.alias("file_date"),
        F.to_date(from_epoch_millis(F.col("ts"))).alias("event_date"),
    ).where(F.col("file_date") != F.col("event_date"))
    return ev.groupBy("file_date", "event_date").agg(F.count(F.lit(1)).alias("rows")).select(
        "file_date", "event_date",
        F.datediff("file_date", "event_date").cast("int").alias("days_late"), "rows",
    )


def staging_quality_report(log_events: DataFrame, staged: DataFrame,
                           max_bytes: int = schemas.MAX_TEXT_BYTES) -> DataFrame:
    """Per log field: NULLs as given, blank and over-long texts, and NULLs after staging.

    One aggregation pass over each table, unpivoted into 18 rows.
    """
    fields = schemas.LOG_FIELDS
    text_fields = {f.name for f in log_events.schema.fields if isinstance(f.dataType, T.StringType)}
    raw_aggs = []
    for c in fields:
        col = F.col(c)
        raw_aggs.append(F.count_if(col.isNull()).alias(f"rn_{c}"))
        if c in text_fields:
            raw_aggs.append(F.count_if(col.rlike(r"^\s*$")).alias(f"bl_{c}"))
            raw_aggs.append(F.count_if(F.octet_length(col) > max_bytes).alias(f"lg_{c}"))
        else:
            raw_aggs.append(F.lit(0).cast("bigint").alias(f"bl_{c}"))
            raw_aggs.append(F.lit(0).cast("bigint").alias(f"lg_{c}"))
    raw = log_events.agg(*raw_aggs)
    st = staged.agg(*[F.count_if(F.col(c).isNull()).alias(f"sn_{c}") for c in fields])
    stack = ", ".join(f"'{c}', `rn_{c}`, `bl_{c}`, `lg_{c}`" for c in fields)
    raw_rows = raw.selectExpr(f"stack({len(fields)}, {stack}) AS (column_name, raw_nulls, blank_values, long_values)")
    st_stack = ", ".join(f"'{c}', `sn_{c}`" for c in fields)
    st_rows = st.selectExpr(f"stack({len(fields)}, {st_stack}) AS (column_name, staged_nulls)")
    return raw_rows.join(st_rows, "column_name").select(
        "column_name",
        F.col("raw_nulls").cast("bigint"),
        F.col("blank_values").cast("bigint"),
        F.col("long_values").cast("bigint"),
        F.col("staged_nulls").cast("bigint"),
    )


def _matched_flags(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged song-play events, repeats kept, each with ``matched``: true when it matches a catalog row.

    The catalog side is reduced to its distinct match keys, so an event joins
    at most one key row and no event is multiplied.
    """
    keys = match_key(songs).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("_seconds").isNotNull()
    ).select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.col("_seconds").alias("_s")
    ).distinct().withColumn("matched", F.lit(True))
    ev = events.where(F.col("page") == NEXT_SONG)
    cond = (ev["song"] == keys["_t"]) & (ev["artist"] == keys["_a"]) & (ev["length"] == keys["_s"])
    joined = ev.join(keys, cond, "left")
    return joined.select(*[ev[c] for c in ev.columns], F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))


def unmatched_song_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Song-play events matching no catalog song, per (song, artist, whole seconds).

    Events are counted before the catalog is asked, so a hot song is one row there.
    """
    played = events.where(F.col("page") == NEXT_SONG).groupBy("song", "artist", F.col("length").alias("seconds")).agg(
        F.count(F.lit(1)).alias("events")
    )
    keys = match_key(songs).select("title", "artist_name", "_seconds")
    matches = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")) & (F.col("seconds") == F.col("_seconds"))
    return played.join(keys, matches, "left_anti")


def match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day: song-play events, those finding their song, and the rate."""
    flagged = _matched_flags(events, songs)
    out = flagged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("matched")).alias("matched")
    )
    return out.select("day", "events", "matched", ratio(F.col("matched"), F.col("events")).alias("rate"))


def catalog_match_collisions(songs: DataFrame) -> DataFrame:
    """(title, artist, whole seconds) keys shared by two or more song ids."""
    s = songs.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select("title", "artist_name", whole_seconds(F.col("duration")).cast("bigint").alias("seconds"), "song_id")
    out = s.groupBy("title", "artist_name", "seconds").agg(
        F.countDistinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("records")
    )
    return out.where(F.col("song_ids") >= 2)


def songs_by_release_year(song_catalog: DataFrame) -> DataFrame:
    """Per release year (0 = unknown): distinct songs, records and mean duration."""
    s = song_catalog.where(F.col("song_id").isNotNull())
    return s.groupBy("year").agg(
        F.countDistinct("song_id").alias("songs"),
        F.count(F.lit(1)).alias("records"),
        F.avg("duration").alias("mean_duration"),
    )


def artist_catalog_stats(song_catalog: DataFrame) -> DataFrame:
    """Per catalog artist id: songs, records, names, duration range and whether it is located."""
    return song_catalog.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("artist_name").alias("names"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("mean_duration"),
        F.max(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()).alias("located"),
    )


def truncate_text_bytes(texts: DataFrame, max_bytes: int = schemas.MAX_TEXT_BYTES) -> DataFrame:
    """Each distinct text (column ``original``) with its longest whole-character prefix
    within ``max_bytes`` UTF-8 bytes and that prefix's byte length."""
    d = texts.where(F.col("original").isNotNull()).distinct()
    cut = truncate_utf8(F.col("original"), max_bytes)
    return d.select("original", cut.alias("cut")).select(
        "original", "cut", F.octet_length("cut").cast("int").alias("cut_bytes")
    )
