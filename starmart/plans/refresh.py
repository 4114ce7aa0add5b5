"""Upkeep of a stored star schema: what new raw files add, and what leaving listeners take away.

The stored fact is a join of events and songs. New rows can match on either
side, so a refresh joins the new events with all songs and the new songs with
all events; no stored event is matched with a stored song again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.keys import ROW_HASHES, row_hashes, stored_ids
from starmart.operators.star import FACT_COLUMNS, NEXT_SONG, checked_candidates
from starmart.plans.catalog import arranged, bucket_count
from starmart.plans.journal import journaled_append, materialize, record, replace_tables, settle, steps
from starmart.plans.loads import STAR_ORDER, load_staging, next_songplay_id, star_tables
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw_json import good_rows

CANCELLED = "Cancellation Confirmation"


def _missing(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The different rows that are not stored yet; NULLs are equal. Of the stored rows only hashes travel."""
    hashes = row_hashes(rows.columns)
    known = stored.select(*hashes).distinct()
    return rows.distinct().select("*", *hashes).join(known, ROW_HASHES, "left_anti").select(*rows.columns)


def refresh_star(wh: Warehouse, lines: DataFrame, files: DataFrame, run_id: str | None = None,
                 missing_year: str | None = "0") -> DataFrame:
    """Load new raw log lines and song files into staging and add what they bring to the star tables.

    The star tables must hold what their builders give over the staging rows
    loaded before; afterwards they do so over all rows, each row once. Stored
    rows stay as they are, and new plays get ids after the largest stored one.
    All additions are materialized, and so checked, before the first star
    table changes. A run that stopped can be repeated with its ``run_id``.

    Returns one row per star table: table_name, rows_before, rows_added, rows_after.
    """
    spark, run = wh.spark, run_id or wh.new_run_id()
    load_staging(wh, lines, files, run)
    new_events = good_rows(spark.read.parquet(wh.pending(run, "log_lines")), schemas.STAGING_EVENTS)
    new_songs = good_rows(spark.read.parquet(wh.pending(run, "song_files")), schemas.STAGING_SONGS)
    events, songs = wh.read("staging_events"), wh.read("staging_songs")

    done = steps(spark, wh.db, run)
    if not any(name in done for name in STAR_ORDER):
        plays = checked_candidates(new_events, songs).unionByName(checked_candidates(events, new_songs))
        added = _missing(plays.select(*FACT_COLUMNS), wh.read("songplays"))
        materialize(added, wh.pending(run, "songplays"))
        builders = star_tables(new_events, new_songs, missing_year=missing_year)
        for name in STAR_ORDER[1:]:
            materialize(_missing(builders[name](), wh.read(name)), wh.pending(run, name))

    buckets, report = bucket_count(spark, wh.db), []
    for name in STAR_ORDER:
        rows = spark.read.parquet(wh.pending(run, name))
        if settle(spark, wh.db, run, name, wh.table(name), done.get(name)):
            before, added = done[name]["rows_before"], done[name]["rows"]
        else:
            before = wh.read(name).count()
            if name == "songplays":
                rows = stored_ids(rows, "songplay_id", start=next_songplay_id(wh))
            added = journaled_append(spark, wh.db, run, name, wh.table(name), arranged(name, rows, buckets))
        report.append((name, before, added, before + added))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def erase_listeners(wh: Warehouse, user_ids: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Erase listeners from staging_events, songplays, users and time for good.

    ``user_ids`` has a column ``user_id``; by default all listeners go who
    cancelled. The tables are written anew, so none of their files still holds
    an erased row. Remaining plays keep their ids, and a time stays while a
    remaining play has it; rows without a listener stay. If the run stops, repeat
    it with its ``run_id``: replacing starts once all new rows are stored.

    Files outside the tables are not touched: raw sources, quarantined lines and
    the pending folders of earlier loads need an expiry rule of their own.

    Returns one row per table: table_name, rows_removed, rows_left.
    """
    spark, run = wh.spark, run_id or wh.new_run_id()
    events = wh.read("staging_events")
    if user_ids is None:
        user_ids = events.where(F.col("page") == CANCELLED).select(F.col("userId").alias("user_id"))
    tables = ["staging_events", "songplays", "users", "time"]
    done = steps(spark, wh.db, run)
    if "replace:ready" in done:
        erased = spark.read.parquet(wh.pending(run, "erased"))
    else:
        erased = materialize(user_ids.where("user_id is not null").select("user_id").distinct(), wh.pending(run, "erased"))
        for name in tables:
            record(spark, wh.db, run, f"erase:{name}", "started", wh.read(name).count(), 0)
        done = steps(spark, wh.db, run)
    remaining = events.join(erased, events["userId"] == erased["user_id"], "left_anti")
    play_times = remaining.where(F.col("page") == NEXT_SONG).select(F.col("ts").alias("start_time")).distinct()
    builders = {
        "staging_events": lambda: remaining,
        "songplays": lambda: wh.read("songplays").join(erased, "user_id", "left_anti").select(*schemas.SONGPLAYS.names),
        "users": lambda: wh.read("users").join(erased, "user_id", "left_anti").select(*schemas.USERS.names),
        "time": lambda: wh.read("time").join(play_times, "start_time", "left_semi"),
    }
    # what remains is still in the order of its buckets, so it is not dealt anew
    left = replace_tables(spark, run, wh.db, lambda name: wh.pending(run, name), builders)
    report = [(name, done[f"erase:{name}"]["rows_before"] - left[name], left[name]) for name in tables]
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")
