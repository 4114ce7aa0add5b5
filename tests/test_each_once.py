"""Equal log records count once, while only the columns in question are grouped and sent between tasks."""

from __future__ import annotations

import pytest

from starmart.operators import activity, approx, autoplay, capacity
from starmart.operators.keys import each_once
from tests.builders import TS, event, events_df

NARROW = [
    approx.approx_length_quantiles,
    activity.plays_by_weekday_level,
    autoplay.songs_played_next,
    activity.sessions_by_gap,
    activity.artist_audience_by_gender,
    activity.plays_by_listener_region,
    activity.top_artists_by_month,
    approx.heavy_hitter_songs,
    activity.plays_by_hour,
    approx.approx_distinct_listeners,
    activity.session_summary,
    activity.user_song_play_counts,
    capacity.peak_concurrent_plays,
]


def test_rows_that_differ_in_another_column_only_stay_apart(spark):
    rows = [event(), event(), event(userAgent="agent/2"), event(song=None), event(song=None), event(artist=None), event(artist=None, song="Test Artist")]
    log = events_df(spark, rows)
    assert each_once(log, "ts").collect() == log.distinct().select("ts").collect() == [(TS,)] * 5


@pytest.mark.parametrize("report", NARROW, ids=lambda f: f.__name__)
def test_no_group_holds_whole_records(spark, report):
    plan = report(events_df(spark, [event()]))._jdf.queryExecution().sparkPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert groups and not any("userAgent" in line.split("functions=")[0] for line in groups)
