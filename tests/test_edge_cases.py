"""Hand-written edge cases of cleaning, typing, matching and the star builders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import clean_text, truncate_utf8
from starmart.operators import star
from starmart.operators.staging import map_json_fields, stage_events, stage_songs
from tests.builders import TS, event, events_df, song, songs_df


def test_blank_text_becomes_null_and_other_text_is_kept(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), (" a ",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == [None, None, None, " a ", None]


def test_truncation_never_splits_a_character(spark):
    texts = ["a" * 255 + "é", "a" * 253 + "\U0001F600", "short", "b" * 256]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(truncate_utf8(F.col("t"))).collect()]
    assert got[0] == "a" * 255
    assert got[1] == "a" * 253
    assert got[2] == "short"
    assert got[3] == "b" * 256
    for original, cut in zip(texts, got):
        assert original.startswith(cut) and len(cut.encode("utf-8")) <= 256


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_epoch_millis_are_utc_wall_clock_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        staged = stage_events(events_df(spark, [event()]))
        row = staged.select("ts", F.hour("ts").alias("h")).collect()[0]
        assert row["ts"] == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
        assert row["h"] == 20
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _ms(y, m, d):
    return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_iso_week_beside_calendar_year_and_weekday_variants(spark):
    rows = [event(ts=_ms(2018, 12, 31)), event(ts=_ms(2021, 1, 3)), event(ts=_ms(2018, 11, 12))]
    staged = stage_events(events_df(spark, rows))
    plain = {r["day"]: r for r in star.build_time(staged).collect()}
    assert (plain[31]["week"], plain[31]["year"]) == (1, 2018)
    assert (plain[3]["week"], plain[3]["year"]) == (53, 2021)
    assert plain[12]["weekday"] == 46
    true_wd = {r["day"]: r["weekday"] for r in star.build_time(staged, true_weekday=True).collect()}
    assert true_wd[12] == 1


def _plays(spark, events, songs, **kw):
    ev = stage_events(events_df(spark, events), narrowing=kw.pop("narrowing", "half_up"))
    sg = stage_songs(songs_df(spark, songs))
    return star.build_songplays(ev, sg, **kw)


def test_equal_lengths_match_when_rounded_but_not_when_truncated(spark):
    assert _plays(spark, [event()], [song()]).count() == 1
    assert _plays(spark, [event()], [song()], narrowing="truncate").count() == 0


def test_close_lengths_on_either_side_of_a_half_do_not_match(spark):
    assert _plays(spark, [event(length=152.49)], [song(duration=152.51)]).count() == 0


def test_text_must_match_exactly_and_null_never_matches(spark):
    assert _plays(spark, [event(song="test song")], [song()]).count() == 0
    assert _plays(spark, [event(song=None)], [song(title=None)]).count() == 0


def test_a_repeated_event_is_one_play_with_dense_ids(spark):
    rows = [event(), event(), event(ts=TS + 1000), event(ts=TS + 2000, userId="11")]
    plays = _plays(spark, rows, [song()]).collect()
    assert len(plays) == 3
    assert sorted(r["songplay_id"] for r in plays) == [0, 1, 2]


def test_every_catalog_hit_gives_a_play(spark):
    songs = [song(), song(song_id="SO0000000000000002")]
    assert _plays(spark, [event()], songs).count() == 2


def test_matched_anonymous_event_fails_the_job(spark):
    with pytest.raises(Exception, match="NULL in required column songplays.user_id"):
        _plays(spark, [event(userId="")], [song()]).collect()


def test_coordinates_and_year_become_whole_degrees_and_text(spark):
    sg = stage_songs(songs_df(spark, [song()]))
    a = star.build_artists(sg).collect()[0]
    assert (a["latitude"], a["longitude"]) == ("35", -85.0)
    assert star.build_songs(sg).collect()[0]["year"] == "0"
    precise = star.build_artists(stage_songs(songs_df(spark, [song()]), precise=True), precise=True).collect()[0]
    assert (precise["latitude"], precise["longitude"]) == (35.14968, -84.5)


def test_year_out_of_smallint_range_fails(spark):
    with pytest.raises(Exception):
        stage_songs(songs_df(spark, [song(year=40000)])).collect()


def test_mapping_lists_of_different_length_raise_before_reading(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        map_json_fields(df, ["a", "b"], ["x"])
    assert map_json_fields(df, ["b", "a"], ["x", "y"]).collect()[0].asDict() == {"x": 2, "y": 1}
