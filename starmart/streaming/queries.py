"""Structured Streaming versions of the log jobs.

Event time is ``timestamp_millis(ts)``; windows are aligned to the epoch, so
hourly and daily windows fall on whole UTC hours and days, and results are
reported as UTC wall-clock ``timestamp_ntz`` values.  A 30-day watermark
bounds the state of deduplication and windowed counts while accepting the
lateness the logs have.  Every job takes a work folder: the checkpoint and
the sink live there, so running the job again with the same folder resumes
where it stopped.  Results do not depend on how the input is split into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.time import from_epoch_millis
from starmart.operators.constraints import require_not_null
from starmart.operators.keys import ROW_HASHES, dense_ids, row_hashes
from starmart.operators.staging import stage_events
from starmart.operators.star import songplay_candidates
from starmart.plans.journal import journaled_append, materialize, settle, steps
from starmart.plans.catalog import QUARANTINE_LINES, conform, create_staging
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import LOG_EVENTS, LOG_LINES
from starmart.streaming.sinks import Snapshots, UpsertLog, run_to_end, stream_table

NEXT_SONG = "NextSong"
LATENESS = "30 days"
LOG_COLUMNS = LOG_EVENTS.fieldNames()


def event_time(ts: str = "ts") -> Column:
    return F.timestamp_millis(F.col(ts))


def utc_wall_clock(col: Column) -> Column:
    """An instant as its UTC wall-clock timestamp_ntz, whatever the session zone."""
    return from_epoch_millis(F.unix_millis(col))


def deduplicated(events: DataFrame, *columns: str, lateness: str = LATENESS) -> DataFrame:
    """``columns`` and ``event_time`` of stream rows; rows equal in every column are kept once, within the watermark.

    The state holds a time and two hashes for each row, not the row.
    """
    timed = events.withColumn("event_time", event_time()).withWatermark("event_time", lateness)
    return timed.select(*columns, "event_time", *row_hashes(LOG_COLUMNS)).dropDuplicates(["event_time", *ROW_HASHES])


def plays_per_window(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Plays and distinct listeners per one-hour event-time window."""
    plays = deduplicated(stream_table(spark, source, LOG_EVENTS).where(F.col("page") == NEXT_SONG), "userId")
    per_listener = plays.groupBy(F.window("event_time", "1 hour").alias("w"), "userId").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("ws"), F.col("w.end").alias("we"), "userId", "n")
    sink = UpsertLog(f"{work}/sink", ["ws", "userId"])
    run_to_end(per_listener.writeStream.outputMode("update").foreachBatch(sink.write), f"{work}/checkpoint")
    rows = sink.read(spark, ["ws", "we", "userId", "n"])
    return rows.groupBy("ws", "we").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count_if(F.col("userId") != "").alias("listeners")
    ).select(utc_wall_clock(F.col("ws")).alias("window_start"), utc_wall_clock(F.col("we")).alias("window_end"),
             "plays", "listeners")


def sliding_plays(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Plays per level in one-hour windows sliding every 15 minutes."""
    plays = deduplicated(stream_table(spark, source, LOG_EVENTS).where(F.col("page") == NEXT_SONG), "level")
    counts = plays.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    ).select(F.col("w.start").alias("ws"), F.col("w.end").alias("we"), "level", "plays")
    sink = UpsertLog(f"{work}/sink", ["ws", "level"])
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink.write), f"{work}/checkpoint")
    rows = sink.read(spark, ["ws", "we", "level", "plays"])
    return rows.select(utc_wall_clock(F.col("ws")).alias("window_start"),
                       utc_wall_clock(F.col("we")).alias("window_end"), "level", "plays")


def session_windows(spark: SparkSession, source: str, work: str, gap: str = "30 minutes") -> DataFrame:
    """Listener sessions by inactivity gap over streamed plays: start, end (last play + gap), plays.

    Session windows cannot emit updates, so the query runs in complete mode
    and the sink keeps the newest full result.
    """
    plays = deduplicated(
        stream_table(spark, source, LOG_EVENTS).where((F.col("page") == NEXT_SONG) & (F.col("userId") != "")), "userId"
    )
    sessions = plays.groupBy("userId", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("plays")
    ).select("userId", F.col("s.start").alias("ss"), F.col("s.end").alias("se"), "plays")
    sink = Snapshots(f"{work}/sink")
    run_to_end(sessions.writeStream.outputMode("complete").foreachBatch(sink.write), f"{work}/checkpoint")
    rows = sink.read(spark)
    return rows.select("userId", utc_wall_clock(F.col("ss")).alias("session_start"),
                       utc_wall_clock(F.col("se")).alias("session_end"), "plays")


def daily_active_users(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Distinct active and playing listeners per UTC day."""
    ev = stream_table(spark, source, LOG_EVENTS).where(F.col("userId") != "")
    timed = ev.withColumn("event_time", event_time()).withWatermark("event_time", LATENESS)
    per_user = timed.groupBy(F.window("event_time", "1 day").alias("w"), "userId").agg(
        F.max(F.col("page") == NEXT_SONG).alias("played")
    ).select(F.col("w.start").alias("ds"), "userId", "played")
    sink = UpsertLog(f"{work}/sink", ["ds", "userId"])
    run_to_end(per_user.writeStream.outputMode("update").foreachBatch(sink.write), f"{work}/checkpoint")
    rows = sink.read(spark, ["ds", "userId", "played"])
    return rows.groupBy(F.to_date(utc_wall_clock(F.col("ds"))).alias("day")).agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("played")).alias("players")
    )


def late_drop_counts(spark: SparkSession, source: str, work: str, lateness: str = "1 hour",
                     max_files: int | None = 1) -> DataFrame:
    """Plays per one-hour window, dropping rows later than ``lateness`` behind the latest event time.

    Rows are taken in arrival order, ``max_files`` files per micro-batch, so
    the watermark advances as the files arrive.  An aggregation alone may
    still count a late row; the deduplication step filters every row behind
    the watermark, so late rows reliably stop counting (and each record
    counts once).  What is left is counted batch by batch and summed up in the
    end, so the counts need no state of their own.
    """
    plays = stream_table(spark, source, LOG_EVENTS, max_files).where(F.col("page") == NEXT_SONG)
    timed = deduplicated(plays, lateness=lateness)
    sink = UpsertLog(f"{work}/sink", ["ws", "_batch"])

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
        sink.write(counts.select(F.col("w.start").alias("ws"), F.col("w.end").alias("we"), "plays"), batch_id)

    run_to_end(timed.writeStream.outputMode("append").foreachBatch(count), f"{work}/checkpoint")
    rows = sink.read(spark, ["ws", "_batch", "we", "plays"]).groupBy("ws", "we").agg(F.sum("plays").alias("plays"))
    return rows.select(utc_wall_clock(F.col("ws")).alias("window_start"),
                       utc_wall_clock(F.col("we")).alias("window_end"), "plays")


def dedup_events(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Each distinct log record once, however far apart its copies arrive.

    The seen-record state has no watermark, so it keeps two hashes of every
    distinct record, on disk; the parquet file sink commits each batch exactly once.
    """
    ev = stream_table(spark, source, LOG_EVENTS).select("*", *row_hashes(LOG_COLUMNS)).dropDuplicates(ROW_HASHES).select(*LOG_COLUMNS)
    out = f"{work}/sink"
    run_to_end(ev.writeStream.format("parquet").option("path", out).outputMode("append"), f"{work}/checkpoint", state_on_disk=spark)
    return spark.read.schema(LOG_EVENTS).parquet(out)


def songplays_stream(spark: SparkSession, source: str, songs: DataFrame, wh: Warehouse, work: str) -> DataFrame:
    """Streamed log events matched to a fixed catalog; new distinct plays appended with fresh ids."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table('songplays')} ({schemas.ddl(schemas.SONGPLAYS)}) USING parquet"
    )
    events = stage_events(stream_table(spark, source, LOG_EVENTS))
    candidates = songplay_candidates(events, songs).dropDuplicates(
        ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    )
    stream_id = "songplays"

    def commit(batch: DataFrame, batch_id: int) -> None:
        run = f"{stream_id}-{batch_id:012d}"
        done = steps(spark, wh.db, run)
        if settle(spark, wh.db, run, "songplays", wh.table("songplays"), done.get("songplays")):
            return
        top = wh.read("songplays").agg(F.max("songplay_id")).collect()[0][0]
        start = 0 if top is None else int(top) + 1
        checked = require_not_null(batch, schemas.required_columns(schemas.SONGPLAYS)[1:], "songplays")
        rows = materialize(conform(dense_ids(checked, "songplay_id", start=start), schemas.SONGPLAYS),
                           wh.pending(run, "songplays"))
        journaled_append(spark, wh.db, run, "songplays", wh.table("songplays"), rows)

    run_to_end(candidates.writeStream.outputMode("append").foreachBatch(commit), f"{work}/checkpoint")
    return wh.read("songplays")
