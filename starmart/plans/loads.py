"""Batch loads: raw files into staging, staging into the star schema.

Every append goes through the journal (``starmart.plans.journal``), so a
rerun with the same run id resumes instead of appending twice, and errors
propagate instead of being swallowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.operators.keys import stored_ids
from starmart.operators.star import (
    build_artists, build_songplays, build_songs, build_time, build_users, checked_candidates,
)
from starmart.operators.recovery import split_objects
from starmart.plans.catalog import (
    ORIGINS, QUARANTINE_FILES, QUARANTINE_LINES, arranged, bucket_count, conform, create_staging, table_counts,
)
from starmart.plans.journal import ensure_journal, journaled_append, materialize, record, replace_tables, settle, steps
from starmart.plans.warehouse import Warehouse
from starmart.sources.json_tree import below, count_files, log_lines_under, mapped_keys, read_text_files
from starmart.sources.raw_json import (
    GOOD, TYPE, bad_files, bad_lines, classify_log_lines, classify_song_files, good_rows,
)

STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]


def _counts(wh: Warehouse, counts: dict[str, int]) -> DataFrame:
    return wh.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def row_digest() -> Column:
    """Tells staged log rows apart; NULLs and their places count."""
    return F.unhex(F.md5(F.to_json(F.struct(*schemas.STAGING_EVENTS.names))))


def row_origins(classified: DataFrame) -> DataFrame:
    """The file and digest of every staging row among classified log lines."""
    return classified.where(F.col("outcome") == GOOD).select("file_path", row_digest().alias("row_digest"))


def load_staging_events(wh: Warehouse, lines: DataFrame, run_id: str | None = None,
                        narrowing: str = "half_up", keys: list[str] | None = None) -> int:
    """Append the good rows of raw log lines to staging_events and quarantine the bad lines.

    Lines are classified once into a pending folder; all appends read it. The
    file of each row is kept, so that the file can be replaced later.
    ``keys`` names the JSON key that feeds each column, by default the column's name.
    Returns the number of staging rows appended.
    """
    create_staging(wh.spark, wh.db)
    run = run_id or wh.new_run_id()
    done = steps(wh.spark, wh.db, run)
    classified = materialize(classify_log_lines(lines, narrowing=narrowing, keys=keys), wh.pending(run, "log_lines"))
    n = 0
    if not settle(wh.spark, wh.db, run, "staging_events", wh.table("staging_events"), done.get("staging_events")):
        n = journaled_append(wh.spark, wh.db, run, "staging_events", wh.table("staging_events"),
                             good_rows(classified, schemas.STAGING_EVENTS))
    else:
        n = done["staging_events"]["rows"]
    if not settle(wh.spark, wh.db, run, QUARANTINE_LINES, wh.table(QUARANTINE_LINES), done.get(QUARANTINE_LINES)):
        journaled_append(wh.spark, wh.db, run, QUARANTINE_LINES, wh.table(QUARANTINE_LINES), bad_lines(classified))
    if not settle(wh.spark, wh.db, run, ORIGINS, wh.table(ORIGINS), done.get(ORIGINS)):
        journaled_append(wh.spark, wh.db, run, ORIGINS, wh.table(ORIGINS), row_origins(classified))
    return n


def load_staging_songs(wh: Warehouse, files: DataFrame, run_id: str | None = None, keys: list[str] | None = None) -> int:
    """Append the good rows of raw song files to staging_songs and quarantine the bad files."""
    create_staging(wh.spark, wh.db)
    run = run_id or wh.new_run_id()
    done = steps(wh.spark, wh.db, run)
    classified = materialize(classify_song_files(files, keys=keys), wh.pending(run, "song_files"))
    if not settle(wh.spark, wh.db, run, "staging_songs", wh.table("staging_songs"), done.get("staging_songs")):
        n = journaled_append(wh.spark, wh.db, run, "staging_songs", wh.table("staging_songs"),
                             good_rows(classified, schemas.STAGING_SONGS))
    else:
        n = done["staging_songs"]["rows"]
    if not settle(wh.spark, wh.db, run, QUARANTINE_FILES, wh.table(QUARANTINE_FILES), done.get(QUARANTINE_FILES)):
        journaled_append(wh.spark, wh.db, run, QUARANTINE_FILES, wh.table(QUARANTINE_FILES), bad_files(classified))
    return n


def load_staging(wh: Warehouse, lines: DataFrame, files: DataFrame, run_id: str | None = None) -> DataFrame:
    """Load logs, then songs, into staging; one row per staging table with the rows appended."""
    run = run_id or wh.new_run_id()
    n_events = load_staging_events(wh, lines, run)
    n_songs = load_staging_songs(wh, files, run)
    return _counts(wh, {"staging_events": n_events, "staging_songs": n_songs})


def load_staging_trees(wh: Warehouse, log_root: str, song_root: str, log_mapping: str, song_mapping: str,
                       run_id: str | None = None) -> DataFrame:
    """Load all log files below one folder, then all song files below another, into staging.

    The mapping files list, column by column, the JSON keys that feed the
    staging tables; one with too few or too many keys fails before anything is
    appended. Returns one row per staging table: table_name, files (empty ones
    included), row_count (rows appended) and quarantined (bad lines or files).
    """
    spark, run = wh.spark, run_id or wh.new_run_id()
    mappings = {log_mapping: schemas.STAGING_EVENTS, song_mapping: schemas.STAGING_SONGS}
    keys = {path: mapped_keys(spark, path) for path in mappings}
    for path, layout in mappings.items():
        if len(keys[path]) != len(layout):
            raise ValueError(f"{path} lists {len(keys[path])} keys for {len(layout)} columns")
    n_events = load_staging_events(wh, log_lines_under(spark, log_root, numbered=False), run, keys=keys[log_mapping])
    n_songs = load_staging_songs(wh, below(read_text_files(spark, song_root), "song_data"), run, keys=keys[song_mapping])
    done = steps(spark, wh.db, run)
    return spark.createDataFrame([
        ("staging_events", count_files(spark, log_root), n_events, done[QUARANTINE_LINES]["rows"]),
        ("staging_songs", count_files(spark, song_root), n_songs, done[QUARANTINE_FILES]["rows"]),
    ], "table_name string, files bigint, row_count bigint, quarantined bigint")


def repair_quarantined_lines(wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Load the whole JSON objects among quarantined log lines into staging_events.

    A line is repaired if it consists of nothing but complete objects, each of
    which gives a row; a value that does not fit its column becomes NULL.
    Repaired lines leave the quarantine, all others stay, so a second run
    recovers nothing. A run that stopped can be repeated with its ``run_id``.

    Returns one row per object: file_path, line_no, object_no and the staging columns.
    """
    spark, run = wh.spark, run_id or wh.new_run_id()
    recovered = wh.pending(run, "recovered")
    done = steps(spark, wh.db, run)
    if "repair:ready" not in done:
        quarantined = wh.read(QUARANTINE_LINES)
        objects = split_objects(quarantined)
        place = F.struct("line_no", "object_no").alias("line_no")  # carried through the conversion
        converted = materialize(classify_log_lines(objects.select("file_path", place, "line")), wh.pending(run, "objects"))
        rows = converted.select("file_path", "line_no.*", "outcome", *schemas.STAGING_EVENTS.names)
        unreadable = rows.where(~F.col("outcome").isin(GOOD, TYPE)).select("file_path", "line_no")
        materialize(rows.drop("outcome").join(unreadable, ["file_path", "line_no"], "left_anti"), recovered)
        record(spark, wh.db, run, "repair:ready", "done", 0, 0)
    rows = spark.read.parquet(recovered)
    if not settle(spark, wh.db, run, "repair:append", wh.table("staging_events"), done.get("repair:append")):
        journaled_append(spark, wh.db, run, "repair:append", wh.table("staging_events"), rows.select(*schemas.STAGING_EVENTS.names))
    if not settle(spark, wh.db, run, "repair:origins", wh.table(ORIGINS), done.get("repair:origins")):
        origins = rows.select("file_path", row_digest().alias("row_digest"))
        journaled_append(spark, wh.db, run, "repair:origins", wh.table(ORIGINS), origins)
    repaired = rows.select(F.col("file_path").alias("_file"), F.col("line_no").alias("_no")).distinct()
    same = F.col("file_path").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_no"))
    left = {QUARANTINE_LINES: lambda: wh.read(QUARANTINE_LINES).join(repaired, same, "left_anti")}
    replace_tables(spark, run, wh.db, lambda name: wh.pending(run, f"left_{name}"), left)
    return rows


def next_songplay_id(wh: Warehouse) -> int:
    top = wh.read("songplays").agg(F.max("songplay_id")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def star_tables(events: DataFrame, songs: DataFrame, start: int = 0,
                missing_year: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the five star tables, conformed to their declared layouts."""
    return {
        "songplays": lambda: conform(build_songplays(events, songs, start=start), schemas.SONGPLAYS),
        "users": lambda: conform(build_users(events), schemas.USERS),
        "songs": lambda: conform(build_songs(songs, missing_year=missing_year), schemas.SONGS),
        "artists": lambda: conform(build_artists(songs), schemas.ARTISTS),
        "time": lambda: conform(build_time(events), schemas.TIME),
    }


#: Tasks that share the song plays of one bucket, so that a listener with many plays is not one task's work.
TASKS_PER_BUCKET = 4


def pending_plays(events: DataFrame, songs: DataFrame, buckets: int) -> DataFrame:
    """The distinct song plays, without ids, as they are stored before the fact takes them.

    One shuffle brings equal plays together and deals them by the buckets of the
    fact, which can then be filled without moving them again. The plays of a
    listener lie side by side, as they have much in common and take less room so.
    """
    layout = StructType(schemas.SONGPLAYS.fields[1:])
    bucket = F.pmod(F.hash(schemas.DISTRIBUTION_KEYS["songplays"]), F.lit(buckets))
    part = F.pmod(F.hash("start_time"), F.lit(TASKS_PER_BUCKET))
    plays = conform(checked_candidates(events, songs), layout).select("*", bucket.alias("_bucket"), part.alias("_part"))
    distinct = plays.repartition("_bucket", "_part").distinct()
    return distinct.sortWithinPartitions("_bucket", "user_id", "start_time").select(*layout.names)


def star_rows(name: str, rows: DataFrame, buckets: int, start: int = 0) -> DataFrame:
    """Pending rows as their star table takes them: song plays numbered from ``start``, others dealt by bucket."""
    return stored_ids(rows, "songplay_id", start) if name == "songplays" else arranged(name, rows, buckets)


def load_star(
    wh: Warehouse,
    events: DataFrame | None = None,
    songs: DataFrame | None = None,
    run_id: str | None = None,
    stop_after: int | None = None,
    missing_year: str | None = None,
) -> DataFrame:
    """Append songplays, users, songs, artists and time, in that order.

    Each table is materialized (running its NOT NULL guards) before it is
    appended; songplay ids continue after the stored maximum.  Called again
    with the same ``run_id`` after a stop, committed tables are skipped.
    ``stop_after`` ends the run after that many tables, as an operator's
    planned pause; ``missing_year`` is the year of songs whose source has none.
    Returns one row per table with the rows appended in this run.
    """
    spark = wh.spark
    ensure_journal(spark, wh.db)
    run = run_id or wh.new_run_id()
    ev = events if events is not None else wh.read("staging_events")
    sg = songs if songs is not None else wh.read("staging_songs")
    done = steps(spark, wh.db, run)
    buckets = bucket_count(spark, wh.db)
    builders = star_tables(ev, sg, missing_year=missing_year)
    appended: dict[str, int] = {}
    for i, name in enumerate(STAR_ORDER):
        if stop_after is not None and i >= stop_after:
            break
        target = wh.table(name)
        if settle(spark, wh.db, run, name, target, done.get(name)):
            appended[name] = 0
            continue
        start = next_songplay_id(wh) if name == "songplays" else 0
        built = pending_plays(ev, sg, buckets) if name == "songplays" else builders[name]()
        rows = materialize(built, wh.pending(run, name))
        appended[name] = journaled_append(spark, wh.db, run, name, target, star_rows(name, rows, buckets, start))
    return _counts(wh, appended)


def load_star_idempotent(wh: Warehouse, events: DataFrame | None = None, songs: DataFrame | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Replace every star table by its build over the current staging.

    All five are materialized, and so validated, before any table is
    replaced; a failed check leaves every table as it was.  A run that stopped
    later goes on when it is repeated with the same ``run_id``.
    """
    run = run_id or wh.new_run_id()
    ev = events if events is not None else wh.read("staging_events")
    sg = songs if songs is not None else wh.read("staging_songs")
    buckets = bucket_count(wh.spark, wh.db)
    builders = star_tables(ev, sg) | {"songplays": lambda: pending_plays(ev, sg, buckets)}
    replace_tables(wh.spark, run, wh.db, lambda name: wh.pending(run, name), builders,
                   lambda name, rows: star_rows(name, rows, buckets))
    return table_counts(wh.spark, wh.db, STAR_ORDER)
