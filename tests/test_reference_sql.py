"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from starmart.jobs import activity_jobs as aj
from starmart.jobs import star_jobs as sj
from starmart.jobs.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_rows
from tests.conftest import sf_dir

JOBS = {
    "stage_events": sj.stage_events_job,
    "stage_songs": sj.stage_songs_job,
    "build_users": sj.users,
    "build_songs": sj.songs,
    "build_artists": sj.artists,
    "build_time": sj.time,
    "time_true_weekday": sj.time_true_weekday,
    "users_latest": sj.users_latest,
    "users_history_scd2": sj.users_history_scd2,
    "artists_one_per_key": sj.artists_one_per_key,
    "songs_one_per_key": sj.songs_one_per_key,
    "artists_precise": sj.artists_precise,
    "user_share_by_level": sj.user_share_by_level,
    "user_share_by_gender": sj.user_share_by_gender,
    "plays_by_month": sj.plays_by_month,
    "artist_plays_by_level": sj.artist_plays_by_level,
    "artist_listeners_by_level": sj.artist_listeners_by_level,
    "artist_distinct_listeners": sj.artist_distinct_listeners,
    "top_songs": sj.top_songs,
    "plays_rollup_calendar": sj.plays_rollup_calendar,
    "plays_cube_level_gender": sj.plays_cube_level_gender,
    "star_orphan_keys": sj.star_orphan_keys,
    "not_null_report": sj.not_null_report,
    "star_integrity_report": sj.star_integrity_report,
    "primary_key_audit": sj.primary_key_audit,
    "staging_quality_report": sj.staging_quality_report,
    "unmatched_song_events": sj.unmatched_song_events,
    "match_rate_by_day": sj.match_rate_by_day,
    "catalog_match_collisions": sj.catalog_match_collisions,
    "songs_by_release_year": sj.songs_by_release_year,
    "artist_catalog_stats": sj.artist_catalog_stats,
    "truncate_text_bytes": sj.truncate_text_bytes,
    "daily_active_users": aj.daily_active_users,
    "plays_by_hour": aj.plays_by_hour,
    "plays_by_weekday_level": aj.plays_by_weekday_level,
    "top_artists_by_month": aj.top_artists_by_month,
    "artist_audience_by_gender": aj.artist_audience_by_gender,
    "user_listening_summary": aj.user_listening_summary,
    "user_song_play_counts": aj.user_song_play_counts,
    "plays_by_listener_region": aj.plays_by_listener_region,
    "cancellation_rate": aj.cancellation_rate,
    "upgrade_funnel": aj.upgrade_funnel,
    "weekly_retention_cohorts": aj.weekly_retention_cohorts,
    "session_summary": aj.session_summary,
    "sessions_by_gap": aj.sessions_by_gap,
    "time_between_plays": aj.time_between_plays,
    "level_changes": aj.level_changes,
    "duplicate_log_rows": aj.duplicate_log_rows,
    "late_log_rows": aj.late_log_rows,
    "peak_concurrent_plays": sj.peak_concurrent_plays,
    "artist_payout_shares": sj.artist_payout_shares,
    "subscriber_movement": aj.subscriber_movement,
    "songs_played_next": aj.songs_played_next,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, name):
    source = sf_dir("sf0.01")
    df = JOBS[name](spark, source)
    cols, ref = duckdb_rows(source, REFERENCE_SQL[name])
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    problems = diff(df.collect(), ref)
    assert not problems, "\n".join(problems)


# On the odd-rows copy some song plays of listeners have no gender, so every job
# built on the users dimension must fail its NOT NULL check there.
FAIL_ON_ODD = {"build_users", "user_share_by_level", "user_share_by_gender", "artist_plays_by_level",
               "star_orphan_keys", "primary_key_audit"}


def _odd_dir():
    path = sf_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale factors")
    return path


@pytest.mark.parametrize("name", sorted(set(JOBS) - FAIL_ON_ODD))
def test_matches_reference_on_odd_rows(spark, name):
    source = _odd_dir()
    df = JOBS[name](spark, source)
    cols, ref = duckdb_rows(source, REFERENCE_SQL[name])
    problems = diff(df.collect(), ref)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(FAIL_ON_ODD))
def test_users_guard_fails_on_odd_rows(spark, name):
    with pytest.raises(Exception, match="NULL in required column users"):
        JOBS[name](spark, _odd_dir()).collect()
