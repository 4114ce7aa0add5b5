"""Jobs over the activity log and song catalog: staging, the star schema and its questions.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame; nothing runs until the caller acts on it, except in jobs
that store tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.time import format_millis
from starmart.operators import analytics, capacity, components, dimensions, quality, recovery, star
from starmart.operators.constraints import duplicated_keys, null_counts, union_all
from starmart.operators.staging import map_json_fields, stage_events, stage_songs
from starmart.sources import tables


def staged(spark: SparkSession, source_dir: str, narrowing: str = "half_up", precise: bool = False):
    """The two staging tables derived from the source tables."""
    events = stage_events(tables.log_events(spark, source_dir), narrowing=narrowing)
    songs = stage_songs(tables.song_catalog(spark, source_dir), precise=precise)
    return events, songs


def star_schema(spark: SparkSession, source_dir: str, check: bool = True) -> dict[str, DataFrame]:
    events, songs = staged(spark, source_dir)
    return star.build_star(events, songs, check=check)


def plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows without ids, which no question reads."""
    return star.distinct_songplays(*staged(spark, source_dir))


def star_without_ids(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star schema with the fact rows not numbered."""
    events, songs = staged(spark, source_dir)
    return star.build_star(events, songs) | {"songplays": star.distinct_songplays(events, songs)}


# -- staging ---------------------------------------------------------------

def stage_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_events(tables.log_events(spark, source_dir))


def stage_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_songs(tables.song_catalog(spark, source_dir))


# -- star tables -----------------------------------------------------------

def songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged(spark, source_dir)
    return star.build_songplays(events, songs)


def songplays_next_song(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged(spark, source_dir)
    return star.build_songplays(events, songs, next_song_only=True)


def songplays_event_location(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged(spark, source_dir)
    return star.build_songplays(events, songs, location="event")


def songplays_truncate_narrowing(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged(spark, source_dir, narrowing="truncate")
    return star.build_songplays(events, songs)


def users(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged(spark, source_dir)
    return star.build_users(events)


def songs(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir)
    return star.build_songs(s)


def artists(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir)
    return star.build_artists(s)


def artists_precise(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir, precise=True)
    return star.build_artists(s, precise=True)


def time(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged(spark, source_dir)
    return star.build_time(events)


def time_true_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged(spark, source_dir)
    return star.build_time(events, true_weekday=True)


def users_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged(spark, source_dir)
    return dimensions.users_latest(events)


def users_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged(spark, source_dir)
    return dimensions.users_history(events)


def artists_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir)
    return dimensions.artists_one_per_key(star.build_artists(s))


def songs_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir)
    return dimensions.songs_one_per_key(star.build_songs(s))


# -- constraints -----------------------------------------------------------

REQUIRED = {
    "songplays": ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}


def not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per required star column, over the star rows built without guards."""
    built = star_schema(spark, source_dir, check=False)
    return union_all([null_counts(built[t], cols, t) for t, cols in REQUIRED.items()])


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared-key values held by two or more rows of users, songs, artists and time."""
    built = star_schema(spark, source_dir)
    return union_all([
        duplicated_keys(built["users"], "user_id", "users"),
        duplicated_keys(built["songs"], "song_id", "songs"),
        duplicated_keys(built["artists"], "artist_id", "artists"),
        duplicated_keys(built["time"], "start_time", "time", render=format_millis),
    ])


# -- questions over the star ------------------------------------------------

def user_share_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.user_share_by_level(users(spark, source_dir))


def user_share_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.user_share_by_gender(users(spark, source_dir))


def plays_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    built = star_without_ids(spark, source_dir)
    return analytics.plays_by_month(built["songplays"], built["time"])


def artist_plays_by_level(spark: SparkSession, source_dir: str, name: str = analytics.DEFAULT_ARTIST) -> DataFrame:
    built = star_without_ids(spark, source_dir)
    return analytics.artist_plays_by_level(built["songplays"], built["users"], built["artists"], name)


def artist_listeners_by_level(spark: SparkSession, source_dir: str,
                              name: str = analytics.DEFAULT_ARTIST) -> DataFrame:
    events, s = staged(spark, source_dir)
    return analytics.artist_listeners_by_level(
        star.distinct_songplays(events, s), star.build_artists(s), dimensions.users_latest(events), name
    )


def artist_distinct_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.artist_distinct_listeners(plays(spark, source_dir))


def top_songs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_songs(plays(spark, source_dir), k)


def plays_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    built = star_without_ids(spark, source_dir)
    return analytics.plays_rollup_calendar(built["songplays"], built["time"])


def plays_cube_level_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    events, s = staged(spark, source_dir)
    return analytics.plays_cube_level_gender(star.distinct_songplays(events, s), dimensions.users_latest(events))


def star_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.star_orphan_keys(star_without_ids(spark, source_dir))


def star_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct and duplicated keys, required NULLs and orphan fact rows per star table,
    over the star rows built without guards, so the report shows what a load would reject."""
    built = star_schema(spark, source_dir, check=False)
    required = {t: [c for c in cols if not (t == "songplays" and c == "songplay_id")] for t, cols in REQUIRED.items()}
    return analytics.star_integrity_report(built, required, schemas.PRIMARY_KEYS)


# -- matching and catalog quality --------------------------------------------

def unmatched_song_events(spark: SparkSession, source_dir: str) -> DataFrame:
    events, s = staged(spark, source_dir)
    return quality.unmatched_song_events(events, s)


def match_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    events, s = staged(spark, source_dir)
    return quality.match_rate_by_day(events, s)


def catalog_match_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = staged(spark, source_dir)
    return quality.catalog_match_collisions(s)


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = tables.log_events(spark, source_dir)
    return quality.staging_quality_report(raw.drop("file_path"), stage_events(raw))


def truncate_text_bytes(spark: SparkSession, source_dir: str, max_bytes: int = schemas.MAX_TEXT_BYTES) -> DataFrame:
    """Distinct texts of the log (user agent, song, artist) and catalog (title, artist name), cut."""
    ev = tables.log_events(spark, source_dir)
    cat = tables.song_catalog(spark, source_dir)
    texts = union_all([ev.select(F.col(c).alias("original")) for c in ("userAgent", "song", "artist")]
                      + [cat.select(F.col(c).alias("original")) for c in ("title", "artist_name")])
    return quality.truncate_text_bytes(texts, max_bytes)


def songs_by_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.songs_by_release_year(tables.song_catalog(spark, source_dir))


def artist_catalog_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.artist_catalog_stats(tables.song_catalog(spark, source_dir))


DEFAULT_KEYS = ["userId", "sessionId", "page", "ts"]
DEFAULT_COLUMNS = ["user_id", "session_id", "page", "ts_text"]


def map_json_fields_job(spark: SparkSession, source_dir: str, keys: list[str] | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """Top-level values of the listed keys of each one-object raw log line, as text."""
    from starmart.functions.json import parse_single_object, value_as_text

    keys = keys or DEFAULT_KEYS
    columns = columns or DEFAULT_COLUMNS
    if len(keys) != len(columns):
        raise ValueError(f"{len(keys)} keys cannot map onto {len(columns)} columns")
    lines = tables.log_lines(spark, source_dir)
    parsed = lines.select("file_path", "line_no", "line", parse_single_object(F.col("line")).alias("_obj"))
    parsed = parsed.where(F.col("_obj").isNotNull())
    fields = parsed.select(
        "file_path", "line_no",
        *[value_as_text(F.col("_obj"), F.col("line"), k).alias(f"_k{i}") for i, k in enumerate(keys)],
    )
    return map_json_fields(fields, ["file_path", "line_no"] + [f"_k{i}" for i in range(len(keys))],
                           ["file_path", "line_no"] + columns)


# -- matching, capacity and payouts ------------------------------------------

def canonical_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return components.canonical_songs(stage_songs(tables.song_catalog(spark, source_dir)))


def recover_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return recovery.recover_song_matches(*staged(spark, source_dir))


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.peak_concurrent_plays(tables.log_events(spark, source_dir))


def artist_payout_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.artist_payout_shares(tables.log_events(spark, source_dir))
