"""The wide table of plays, the drift of source fields and the bucketed layout."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from starmart import schemas
from starmart.jobs import load_jobs as lj
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import mart
from starmart.plans.warehouse import Warehouse
from starmart.sources import drift, tables
from tests.builders import event, events_df, song, songs_df
from tests.conftest import sf_dir


def test_every_play_has_one_row_with_the_song_behind_it(spark):
    """Made-up plays: known exactly (twice in the catalog), known by another spelling, and unknown."""
    catalog = songs_df(spark, [
        song(song_id="SO2", title="Café", year=1999), song(song_id="SO1", title="Café", year=2001), song(song_id="SO3", title="Other", artist_id="AR9"),
        song(song_id=None, title="No id"),
    ])
    plays = events_df(spark, [
        event(artist="Test Artist", song=title, length=length, itemInSession=i)
        for i, (title, length) in enumerate([("Café", 152.92), ("Café", 152.92), ("CAFÉ", 152.92), ("Other", None), ("No id", 152.92), (None, 1.0), ("New", 5.0)])
    ] + [event(artist="Test Artist", song="Café", length=152.92, itemInSession=0), event(page="Home")])
    wh = Warehouse.create(spark, "mart_test")
    stored = mart.store_listening_mart(wh, stage_events(plays), stage_songs(catalog))
    got = sorted((r.song or "", r.found, r.song_id, r.artist_id, r.song_year) for r in stored.collect())
    artist = "AR0000000000000001"
    assert got == sorted([
        ("Café", "exact", "SO1", artist, "2001"), ("Café", "exact", "SO1", artist, "2001"), ("CAFÉ", "alike", "SO1", artist, "2001"),
        ("Other", "alike", "SO3", "AR9", "0"), ("No id", "none", None, None, None), ("", "none", None, None, None), ("New", "none", None, None, None),
    ])
    folders = {os.path.dirname(f).split("listening_mart/")[1] for f in stored.inputFiles()}
    assert len(folders) == 1 and all(f.startswith("year=") and "/month=" in f for f in folders)


def test_stored_plays_equal_the_distinct_plays_in_number(spark):
    source = sf_dir("sf0.01")
    stored = lj.listening_mart(spark, source)
    plays = stage_events(tables.log_events(spark, source)).where("page = 'NextSong'").distinct().count()
    assert stored.count() == plays
    assert {r[0] for r in stored.select("found").distinct().collect()} == {"exact", "alike", "none"}


def test_field_types_of_odd_records():
    odd = '﻿ {"a": 1, "a": "x", "b": {"c": 1}, "d": [1], "e": null, "f": true, "g": 1e999, "\\u0068": 2} \n'
    assert drift.record_fields(odd) == {"a": "string", "b": "object", "d": "array", "e": "null", "f": "boolean", "g": "number", "h": "number"}
    assert drift.record_fields('{"\\ud800": ' + "1" * 5000 + "}") == {"?": "number"}
    for text in ["", "[]", "1", '{"a": 1} {"a": 2}', '{"a": ', '{"a": NaN}', "[" * 100_000]:
        assert drift.record_fields(text) is None


def test_drift_counts_new_changed_and_missing_fields(spark):
    """Made-up log lines: one lacks a field, one has a new field, one changes a type."""
    whole = dict.fromkeys(schemas.STAGING_EVENTS.fieldNames(), "x")
    lines = [whole, {k: v for k, v in whole.items() if k != "ts"}, whole | {"ts": 5, "Page": 1}]
    rows = [(f"log/{i}", i, json.dumps(line)) for i, line in enumerate(lines)] + [("log/0", 9, "<html>"), ("log/0", 10, None)]
    found = drift.source_field_drift(spark.createDataFrame(rows, "file_path string, line_no long, line string"), spark.createDataFrame([], "file_path string, body string"))
    of_field = {(r.field, r.value_type): (r.source, r.expected, r.records, r.first_file) for r in found.collect()}
    assert len(of_field) == 18 + 3
    assert of_field["ts", "string"] == ("log", True, 1, "log/0")
    assert of_field["ts", "missing"] == ("log", True, 1, "log/1")
    assert of_field["ts", "number"] == ("log", True, 1, "log/2")
    assert of_field["Page", "number"] == ("log", False, 1, "log/2")
    assert of_field["song", "string"] == ("log", True, 3, "log/0")


def test_expected_fields_add_up_to_all_records(spark):
    found = lj.source_field_drift(spark, sf_dir("sf0.001"))
    totals = found.where("expected").groupBy("source", "field").agg(F.sum("records").alias("n")).groupBy("source").agg(F.countDistinct("n"), F.count("*")).collect()
    assert sorted(map(tuple, totals)) == [("log", 1, 18), ("song", 1, 10)]


def test_bucketed_tables_are_joined_where_they_lie(spark):
    joined = lj.bucketed_star_layout(spark, sf_dir("sf0.001"), buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    before_count = plan.split("SortMergeJoin")[1]
    assert "Exchange" not in before_count and "BroadcastHashJoin" not in plan
    files = [f for f in spark.read.parquet(os.path.dirname(next(f for f in joined.inputFiles() if "songplays" in f))).inputFiles()]
    assert len(files) <= 4
    for file in files:
        ids = [r[0] for r in spark.read.parquet(file).select("songplay_id").collect()]
        assert ids == sorted(ids)


def test_finding_equal_plays_moves_only_the_columns_that_the_mart_keeps(spark):
    events, catalog = stage_events(events_df(spark, [event()])), stage_songs(songs_df(spark, [song()]))
    plan = mart.listening_plays(events, catalog)._jdf.queryExecution().executedPlan().toString()
    assert not any("userAgent" in line for line in plan.splitlines() if "HashAggregate" in line or "Exchange hashpartitioning" in line)
