"""Jobs that report listening activity and log quality straight from the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import activity, approx, autoplay, quality, subscriptions
from starmart.sources import tables


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.log_events(spark, source_dir)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_active_users(_log(spark, source_dir))


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_by_hour(_log(spark, source_dir))


def plays_by_weekday_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_by_weekday_level(_log(spark, source_dir))


def top_artists_by_month(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return activity.top_artists_by_month(_log(spark, source_dir), k)


def artist_audience_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.artist_audience_by_gender(_log(spark, source_dir))


def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_listening_summary(_log(spark, source_dir))


def user_song_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_song_play_counts(_log(spark, source_dir))


def plays_by_listener_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_by_listener_region(_log(spark, source_dir))


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.cancellation_rate(_log(spark, source_dir))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.upgrade_funnel(_log(spark, source_dir))


def subscriber_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscriptions.subscriber_movement(_log(spark, source_dir))


def songs_played_next(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return autoplay.songs_played_next(_log(spark, source_dir), k)


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(_log(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.session_summary(_log(spark, source_dir))


def sessions_by_gap(spark: SparkSession, source_dir: str, gap_minutes: float = 30) -> DataFrame:
    return activity.sessions_by_gap(_log(spark, source_dir), gap_minutes)


def time_between_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.time_between_plays(_log(spark, source_dir))


def level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.level_changes(_log(spark, source_dir))


def duplicate_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_log_rows(_log(spark, source_dir))


def late_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_log_rows(_log(spark, source_dir))


def approx_distinct_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_listeners(_log(spark, source_dir))


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(_log(spark, source_dir))


def approx_top_songs(spark: SparkSession, source_dir: str, share: float = 0.001) -> DataFrame:
    return approx.heavy_hitter_songs(_log(spark, source_dir), share)
