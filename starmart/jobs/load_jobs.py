"""Jobs that store tables: staging loads, star loads, layouts and merges.

Each job works in a fresh warehouse database below the shared checkpoint
folder and returns a DataFrame read back from what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.time import format_millis
from starmart.jobs.star_jobs import staged
from starmart.operators import dimensions, star
from starmart.operators.constraints import union_all
from starmart.operators.staging import stage_songs
from starmart.plans import ask, catalog, incremental, layout, loads, mart, refresh, upsert
from starmart.plans.journal import materialize
from starmart.plans.warehouse import Warehouse
from starmart.sources import drift, tables
from starmart.sources.json_tree import below, scan_letter_partitions, song_files_under
from starmart.sources.raw_json import classify_song_files, bad_files, good_rows

#: The catalog's year for songs of unknown release; song files may leave the year out instead.
UNKNOWN_YEAR = "0"


def staged_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    """A fresh warehouse whose staging tables hold the staged source tables."""
    wh = Warehouse.create(spark, label)
    catalog.reset_schema(spark, wh.db, staging=True)
    ev, sg = staged(spark, source_dir)
    ev.write.insertInto(wh.table("staging_events"))
    sg.write.insertInto(wh.table("staging_songs"))
    return wh


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log lines bulk-loaded into staging_events; returns the stored staging rows."""
    wh = Warehouse.create(spark, "load_staging_events")
    loads.load_staging_events(wh, tables.log_lines(spark, source_dir))
    return wh.read("staging_events")


def quarantine_bad_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw log lines the staging load quarantines, with the reason."""
    wh = Warehouse.create(spark, "quarantine_log_lines")
    loads.load_staging_events(wh, tables.log_lines(spark, source_dir))
    return wh.read(catalog.QUARANTINE_LINES)


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw song files bulk-loaded into staging_songs; returns the stored staging rows."""
    wh = Warehouse.create(spark, "load_staging_songs")
    loads.load_staging_songs(wh, tables.song_files(spark, source_dir))
    return wh.read("staging_songs")


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logs then songs into staging; rows appended per staging table."""
    wh = Warehouse.create(spark, "load_staging")
    return loads.load_staging(wh, tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five star tables appended from staging; rows appended per table."""
    wh = staged_warehouse(spark, source_dir, "load_star")
    return loads.load_star(wh)


def load_star_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five star tables replaced by their builds over staging; rows per table afterwards."""
    wh = staged_warehouse(spark, source_dir, "load_star_idempotent")
    return loads.load_star_idempotent(wh)


def etl_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset with staging, load staging from the raw files, append the star; rows per star table."""
    wh = Warehouse.create(spark, "etl_full_run")
    return run_etl(wh, tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def run_etl(wh: Warehouse, lines: DataFrame, files: DataFrame) -> DataFrame:
    """The whole batch job on one warehouse."""
    catalog.reset_schema(wh.spark, wh.db, staging=True)
    loads.load_staging(wh, lines, files)
    loads.load_star(wh, missing_year=UNKNOWN_YEAR)
    return catalog.table_counts(wh.spark, wh.db, loads.STAR_ORDER)


def load_song_tree(spark: SparkSession, root: str) -> DataFrame:
    """All song files of the letter directories below ``root``/song_data, loaded into staging_songs."""
    wh = Warehouse.create(spark, "load_song_tree")
    loads.load_staging_songs(wh, below(song_files_under(spark, f"{root}/song_data"), "song_data"))
    return wh.read("staging_songs")


def refresh_stored_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored star schema brought up to date with newly arrived raw files; rows before, added and after."""
    stored = staged_warehouse(spark, source_dir, "refresh_star")
    loads.load_star(stored)
    opened = Warehouse.open(spark.newSession(), stored.root)
    return refresh.refresh_star(opened, tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def ask_stored_star(spark: SparkSession, source_dir: str, question: str = ask.RELEASE_YEARS_PLAYED) -> DataFrame:
    """A question in SQL, by default which release years listeners play, answered from a stored star schema."""
    stored = staged_warehouse(spark, source_dir, "ask_star")
    loads.load_star(stored)
    return ask.ask(Warehouse.open(spark.newSession(), stored.root), question)


def erase_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners who cancelled, erased from a stored warehouse; rows removed and left."""
    wh = staged_warehouse(spark, source_dir, "erase_listeners")
    loads.load_star(wh)
    return refresh.erase_listeners(wh)


def repair_quarantined_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records recovered from the log lines that a staging load quarantined."""
    wh = Warehouse.create(spark, "repair_lines")
    loads.load_staging_events(wh, tables.log_lines(spark, source_dir))
    return loads.repair_quarantined_lines(wh)


def source_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of the raw log and song files against the staging columns."""
    return drift.source_field_drift(tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def listening_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every song play in one wide table, stored by month."""
    wh = staged_warehouse(spark, source_dir, "listening_mart")
    return mart.store_listening_mart(wh, wh.read("staging_events"), wh.read("staging_songs"))


def incremental_log_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental run over all raw log files of a fresh warehouse: rows per file loaded."""
    wh = Warehouse.create(spark, "incremental_log_load")
    return incremental.incremental_log_load(wh, tables.log_lines(spark, source_dir))


def bucketed_star_layout(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """songplays and users stored bucketed by user_id; their join counted per users.level."""
    wh = Warehouse.create(spark, "bucketed_star")
    events, songs = staged(spark, source_dir)
    sp = materialize(star.build_songplays(events, songs), wh.pending("build", "songplays"))
    us = star.build_users(events)
    t_sp = layout.write_bucketed(sp, wh.db, "songplays", "user_id", buckets, "songplay_id")
    t_us = layout.write_bucketed(us, wh.db, "users", "user_id", buckets, "user_id")
    return layout.bucketed_join(spark, t_sp, t_us)


def sorted_star_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each star table stored in key order; row count and key range per table."""
    wh = Warehouse.create(spark, "sorted_star")
    events, songs = staged(spark, source_dir)
    built = star.build_star(events, songs)
    frames = []
    for name, df in built.items():
        key = schemas.SORT_KEYS[name]
        t = layout.write_sorted(df, wh.db, name, key)
        stored = spark.table(t)
        text = format_millis if name == "time" else (lambda c: c.cast("string"))
        frames.append(stored.agg(
            F.count(F.lit(1)).alias("row_count"), F.min(key).alias("_lo"), F.max(key).alias("_hi")
        ).select(F.lit(name).alias("table_name"), "row_count",
                 text(F.col("_lo")).alias("min_key"), text(F.col("_hi")).alias("max_key")))
    return union_all(frames)


def upsert_users(spark: SparkSession, source_dir: str, cutoff: str = "2018-12-01 00:00:00") -> DataFrame:
    """users_latest of the rows before ``cutoff`` merged with the batch of rows from it on."""
    wh = Warehouse.create(spark, "upsert_users")
    events, _ = staged(spark, source_dir)
    edge = F.lit(cutoff).cast("timestamp_ntz")
    stored = dimensions.users_latest(events.where(F.col("ts") < edge))
    batch = dimensions.users_latest(events.where(F.col("ts") >= edge))
    return upsert.upsert(spark, stored, batch, "user_id", wh.state("users"))


def upsert_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """songs_one_per_key of the catalog merged with the songs of newly arrived song files."""
    wh = Warehouse.create(spark, "upsert_songs")
    stored = dimensions.songs_one_per_key(star.build_songs(stage_songs(tables.song_catalog(spark, source_dir))))
    classified = materialize(classify_song_files(tables.song_files(spark, source_dir)), wh.pending("batch", "songs"))
    catalog.create_staging(spark, wh.db)
    bad_files(classified).write.insertInto(wh.table(catalog.QUARANTINE_FILES))
    batch_songs = good_rows(classified, schemas.STAGING_SONGS)
    batch = dimensions.songs_one_per_key(star.build_songs(batch_songs, missing_year=UNKNOWN_YEAR))
    return upsert.upsert(spark, stored, batch, "song_id", wh.state("songs"))


def scan_letter_partitions_job(spark: SparkSession, source_dir: str, max_prefixes: int = 100) -> DataFrame:
    """Catalog song files of the first ``max_prefixes`` letter directories, with their prefix."""
    return scan_letter_partitions(tables.song_catalog(spark, source_dir), max_prefixes)


