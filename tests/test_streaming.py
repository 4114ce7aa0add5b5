"""Streaming jobs agree with their batch definitions however the input is split into batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.jobs import activity_jobs, star_jobs
from starmart.operators.staging import stage_songs
from starmart.plans import loads
from starmart.plans.warehouse import Warehouse
from starmart.sources import tables
from starmart.streaming import queries as sq
from starmart.streaming.sinks import ON_DISK, STATE_STORE
from tests.builders import event, events_df
from tests.compare import diff
from tests.conftest import sf_dir

PARTS = 3


@pytest.fixture(scope="module")
def split_logs(spark):
    """sf0.001 log_events in three parts by arrival (the log file's day), in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    ev = tables.log_events(spark, sf_dir("sf0.001"))
    files = sorted(r[0] for r in ev.select("file_path").distinct().collect())
    cuts = [files[i * len(files) // PARTS] for i in range(1, PARTS)]
    bounds = [None, *cuts, None]
    for i in range(PARTS):
        part = ev
        if bounds[i] is not None:
            part = part.where(F.col("file_path") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("file_path") < bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/events/part{i}")
    return f"{folder}/events"


def _work():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_plays_per_window_matches_batch_counts(spark, split_logs):
    got = sq.plays_per_window(spark, split_logs, _work())
    ev = tables.log_events(spark, sf_dir("sf0.001"))
    plays = ev.where(F.col("page") == "NextSong").distinct()
    start = F.date_trunc("hour", F.timestamp_add("MILLISECOND", F.col("ts"), F.expr("TIMESTAMP_NTZ'1970-01-01'")))
    ref = plays.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    ).select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
             "plays", "listeners")
    assert not diff(got.collect(), ref.collect())


def test_sliding_windows_count_each_play_four_times(spark, split_logs):
    got = sq.sliding_plays(spark, split_logs, _work())
    plays = tables.log_events(spark, sf_dir("sf0.001")).where(F.col("page") == "NextSong").distinct().count()
    assert got.agg(F.sum("plays")).collect()[0][0] == 4 * plays


def test_restart_from_checkpoint_gives_the_same_result(spark, split_logs):
    work = _work()
    partial = f"{work}/input"
    first = sorted(os.listdir(split_logs))[:2]
    os.makedirs(partial)
    for name in first:
        os.symlink(f"{split_logs}/{name}", f"{partial}/{name}")
    sq.daily_active_users(spark, partial, work)
    for name in sorted(os.listdir(split_logs))[2:]:
        os.symlink(f"{split_logs}/{name}", f"{partial}/{name}")
    resumed = sq.daily_active_users(spark, partial, work)
    ref = activity_jobs.daily_active_users(spark, sf_dir("sf0.001")).select("day", "active", "players")
    assert not diff(resumed.collect(), ref.collect())


def test_dedup_keeps_each_record_once(spark, split_logs):
    got = sq.dedup_events(spark, split_logs, _work())
    ref = tables.log_events(spark, sf_dir("sf0.001")).distinct()
    assert not diff(got.collect(), ref.collect())


def test_session_windows_match_gap_sessions_of_plays(spark, split_logs):
    got = sq.session_windows(spark, split_logs, _work())
    plays = tables.log_events(spark, sf_dir("sf0.001")).where(
        (F.col("page") == "NextSong") & (F.col("userId") != "")).distinct()
    # a session continues while plays follow each other by less than 30 minutes
    from starmart.operators.sequences import sessionize
    s = sessionize(plays.select("userId", "ts"), "userId", "ts", 30 * 60_000 - 1)
    ref = s.groupBy("userId", "session_start_ms").agg(F.max("ts").alias("_end"), F.count(F.lit(1)).alias("plays"))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01'")
    ref = ref.select("userId", F.timestamp_add("MILLISECOND", F.col("session_start_ms"), epoch).alias("session_start"),
                     F.timestamp_add("MILLISECOND", F.col("_end") + 30 * 60_000, epoch).alias("session_end"), "plays")
    assert not diff(got.collect(), ref.collect())


def test_streamed_songplays_equal_the_batch_fact(spark, split_logs):
    songs = stage_songs(tables.song_catalog(spark, sf_dir("sf0.001")))
    wh = Warehouse.create(spark, "stream_fact")
    got = sq.songplays_stream(spark, split_logs, songs, wh, f"{wh.root}/stream")
    ref = star_jobs.songplays(spark, sf_dir("sf0.001"))
    cols = [c for c in ref.columns if c != "songplay_id"]
    assert not diff(got.select(cols).collect(), ref.select(cols).collect())
    assert got.select("songplay_id").distinct().count() == ref.count()


def test_seen_records_are_kept_on_disk_as_hashes(spark, tmp_path):
    """Made-up records: equal ones count once, those that lack different fields stay apart."""
    rows = [event(), event(), event(song=None), event(artist=None), event(userAgent="agent/2")]
    events_df(spark, rows).write.parquet(f"{tmp_path}/log")
    before = spark.conf.get(STATE_STORE)
    found = sq.dedup_events(spark, f"{tmp_path}/log", f"{tmp_path}/work")
    assert sorted(map(str, found.collect())) == sorted(map(str, events_df(spark, rows).distinct().collect()))
    assert ON_DISK in (tmp_path / "work/checkpoint/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE) == before
