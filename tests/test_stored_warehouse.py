"""Stored warehouses: opened by another session, refreshed, questioned, and rewritten without some listeners.

Listeners, songs and raw records below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import star
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import catalog, journal, loads, refresh
from starmart.plans.ask import RELEASE_YEARS_PLAYED, ask
from starmart.plans.warehouse import Warehouse
from tests.builders import TS, event, events_df, song, songs_df

EVENTS = [
    event(), event(), event(userId="11", level="paid", ts=TS + 1000), event(userId="12", ts=TS + 2000, song="Later Song"),
    event(userId="11", level="paid", ts=TS), event(userId="", firstName=None, lastName=None, gender=None, page="Home", artist=None, song=None, length=None),
    event(userId="12", page="Cancellation Confirmation", ts=TS + 9000, artist=None, song=None, length=None),
]
SONGS = [song(), song(song_id="SO0000000000000002", title="Other Song", year=1999)]


def raw_event(**changes) -> str:
    fields = dict(zip(["file_path", *schemas.LOG_FIELDS], event(**changes)))
    return json.dumps({k: v for k, v in fields.items() if k != "file_path"})


def raw_song(**changes) -> str:
    fields = dict(zip(["file_path", *schemas.SONG_FIELDS], song(**changes)))
    return json.dumps({k: v for k, v in fields.items() if k != "file_path" and v != "left out"})


LINES = [raw_event(song="Other Song", ts=TS + 5000), raw_event(), raw_event(userId="13", ts=TS + 6000), "{cut"]
FILES = [raw_song(title="Later Song", song_id="SO0000000000000003", year="left out"), raw_song(), "<html>"]


@pytest.fixture
def stored(spark):
    wh = Warehouse.create(spark, "stored")
    catalog.reset_schema(spark, wh.db, staging=True, buckets=4)
    stage_events(events_df(spark, EVENTS)).write.insertInto(wh.table("staging_events"))
    stage_songs(songs_df(spark, SONGS)).write.insertInto(wh.table("staging_songs"))
    loads.load_star(wh)
    return wh


def arrived(spark, lines=LINES, files=FILES):
    return (
        spark.createDataFrame([("new.json", i, x) for i, x in enumerate(lines, 1)], "file_path string, line_no bigint, line string"),
        spark.createDataFrame([(f"song_data/A/B/C/{i}.json", x) for i, x in enumerate(files)], "file_path string, body string"),
    )


def rows(df, without=()):
    return sorted(map(repr, df.drop(*without).collect()))


def expected_star(wh):
    events, songs = wh.read("staging_events"), wh.read("staging_songs")
    return {
        "songplays": star.build_songplays(events, songs), "users": star.build_users(events), "time": star.build_time(events),
        "songs": star.build_songs(songs, missing_year="0"), "artists": star.build_artists(songs),
    }


def test_refresh_in_a_later_session_equals_a_rebuild_and_keeps_ids(spark, stored):
    ids = {r.songplay_id: r for r in stored.read("songplays").collect()}
    opened = Warehouse.open(spark.newSession(), stored.root)
    report = {r.table_name: r for r in refresh.refresh_star(opened, *arrived(spark)).collect()}
    for name, built in expected_star(opened).items():
        assert rows(opened.read(name), ["songplay_id"]) == rows(catalog.conform(built, schemas.STAR_TABLES[name]), ["songplay_id"]), name
        assert report[name].rows_after == report[name].rows_before + report[name].rows_added == opened.read(name).count()
    after = {r.songplay_id: r for r in opened.read("songplays").collect()}
    assert sorted(after) == list(range(len(after))) and ids.items() <= after.items()
    assert {r.song_id for i, r in after.items() if i not in ids} == {"SO0000000000000001", "SO0000000000000002", "SO0000000000000003"}
    again = refresh.refresh_star(opened, *arrived(spark, [], [])).collect()
    assert all(r.rows_added == 0 and r.rows_after == report[r.table_name].rows_after for r in again)


def test_a_refresh_that_fails_its_check_changes_no_star_table(spark, stored):
    before = {name: rows(stored.read(name)) for name in schemas.STAR_TABLES}
    with pytest.raises(Exception, match="songs.title"):
        refresh.refresh_star(stored, *arrived(spark, LINES, [raw_song(title=None, song_id="SO9")]))
    assert before == {name: rows(stored.read(name)) for name in schemas.STAR_TABLES}


def test_a_stopped_refresh_goes_on_with_its_run_id(spark, stored, monkeypatch):
    append = refresh.journaled_append
    monkeypatch.setattr(refresh, "journaled_append", lambda s, db, run, step, *rest: 1 / 0 if step == "songs" else append(s, db, run, step, *rest))
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_star(stored, *arrived(spark), run_id="r1")
    monkeypatch.undo()
    refresh.refresh_star(stored, *arrived(spark), run_id="r1")
    for name, built in expected_star(stored).items():
        assert stored.read(name).count() == built.count(), name


def test_questions_in_sql_are_answered_from_the_place_alone(spark, stored):
    opened = Warehouse.open(spark.newSession(), stored.root)
    assert sorted(map(tuple, ask(opened, RELEASE_YEARS_PLAYED).collect())) == [("0", "free", 1, 1), ("0", "paid", 2, 1)]
    assert ask(opened, "WITH u AS (SELECT * FROM users) SELECT max(user_id) AS top FROM u; ").first().top == "12"
    assert ask(opened, "SELECT name, hour FROM artists, time ORDER BY start_time -- the first").first()[0] == "Test Artist"
    for change in ("DROP TABLE users", "INSERT INTO time SELECT * FROM time", f"DELETE FROM {opened.table('users')}"):
        with pytest.raises((ParseException, AnalysisException)):
            ask(opened, change)
    assert stored.read("users").count() == 3


def everything_stored(spark, wh, name):
    """All that the table's files hold, whether the table still lists them or not."""
    return rows(spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/db/{name}"))


def test_erased_listeners_leave_no_row_in_any_file(spark, stored):
    plays = {r.songplay_id: r for r in stored.read("songplays").collect() if r.user_id != "11"}
    gone = spark.createDataFrame([("11",), (None,), ("unknown",)], "user_id string")
    report = {r.table_name: (r.rows_removed, r.rows_left) for r in refresh.erase_listeners(stored, gone).collect()}
    assert report == {"staging_events": (2, 5), "songplays": (2, 1), "users": (1, 2), "time": (1, 2)}
    for name in report:
        assert not [r for r in everything_stored(spark, stored, name) if "'11'" in r]
    assert {r.songplay_id: r for r in stored.read("songplays").collect()} == plays
    events = stored.read("staging_events")
    assert rows(stored.read("users")) == rows(star.build_users(events)) and rows(stored.read("time")) == rows(star.build_time(events))
    assert events.where("userId is null").count() == 1
    assert all(r.rows_removed == 0 for r in refresh.erase_listeners(stored, gone).collect())


def test_listeners_who_cancelled_are_erased_even_if_the_run_stops_between_two_tables(spark, stored, monkeypatch):
    record = journal.record
    monkeypatch.setattr(journal, "record", lambda s, db, run, step, *rest: 1 / 0 if step == "replace:songplays" else record(s, db, run, step, *rest))
    with pytest.raises(ZeroDivisionError):
        refresh.erase_listeners(stored, run_id="e1")
    monkeypatch.undo()
    report = {r.table_name: r.rows_removed for r in refresh.erase_listeners(stored, run_id="e1").collect()}
    assert report == {"staging_events": 2, "songplays": 0, "users": 1, "time": 1}
    assert stored.read("users").where(F.col("user_id") == "12").count() == 0


def tree(tmp_path):
    """A log root with an empty file, a song root with an empty file, and two mapping files."""
    logs, songs = tmp_path / "logs" / "2018" / "11", tmp_path / "songs" / "song_data" / "A" / "B" / "C"
    logs.mkdir(parents=True), songs.mkdir(parents=True)
    (logs / "a.json").write_text("\n".join([*LINES, "", " "]) + "\n")
    (logs.parent / "b.json").write_text(raw_event(userId="20"))
    (logs / "none.json").write_text("")
    for i, body in enumerate([*FILES, "", json.dumps(json.loads(raw_song(title="Spread")), indent=1)]):
        (songs / f"{i}.json").write_text(body)
    paths = {}
    for name, fields in (("log", schemas.LOG_FIELDS), ("song", schemas.SONG_FIELDS)):
        paths[name] = tmp_path / f"{name}_paths.json"
        paths[name].write_text(json.dumps({"jsonpaths": [f"$['{f}']" for f in fields]}, indent=2))
    return str(tmp_path / "logs"), str(tmp_path / "songs"), str(paths["log"]), str(paths["song"])


def test_file_trees_load_as_their_lines_and_bodies_do(spark, tmp_path):
    wh, same = Warehouse.create(spark, "trees"), Warehouse.create(spark, "tables")
    report = loads.load_staging_trees(wh, *tree(tmp_path))
    assert list(map(tuple, report.collect())) == [("staging_events", 3, 4, 1), ("staging_songs", 5, 3, 2)]
    loads.load_staging(same, *arrived(spark, [*LINES, raw_event(userId="20")], [*FILES, "", raw_song(title="Spread")]))
    for name in schemas.STAGING_TABLES:
        assert rows(wh.read(name)) == rows(same.read(name))
    bad = {(r.file_path, r.body) for r in wh.read(catalog.QUARANTINE_FILES).collect()}
    assert bad == {("song_data/A/B/C/2.json", "<html>"), ("song_data/A/B/C/3.json", "")}


def test_a_mapping_of_wrong_length_fails_before_anything_is_loaded(spark, tmp_path):
    wh, (logs, songs, log_paths, song_paths) = Warehouse.create(spark, "trees"), tree(tmp_path)
    with open(song_paths, "w") as f:
        json.dump({"jsonpaths": ["$['title']", "$.year"]}, f)
    with pytest.raises(ValueError, match="2 keys for 10 columns"):
        loads.load_staging_trees(wh, logs, songs, log_paths, song_paths)
    assert not spark.catalog.tableExists(wh.table("staging_events"))


def shuffles(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_song_plays_are_dealt_once_and_numbered_without_gaps(spark, stored):
    events, songs = stored.read("staging_events"), stored.read("staging_songs")
    assert len(shuffles(loads.pending_plays(events, F.broadcast(songs), 4))) == 1
    many = events_df(spark, [event(userId=str(i % 7), ts=TS + i // 2) for i in range(200)])
    more = loads.load_star(stored, stage_events(many), songs).collect()[0].row_count
    plays = stored.read("songplays")
    assert more == star.distinct_songplays(stage_events(many), songs).count() == 200
    assert sorted(r.songplay_id for r in plays.collect()) == list(range(plays.count()))


def test_stored_plays_travel_as_hashes_when_new_ones_are_sought(stored):
    plays = stored.read("songplays").drop("songplay_id")
    known = [line for line in shuffles(refresh._missing(plays, stored.read("songplays"))) if "_hash64" in line]
    assert known and not any("user_agent" in line for line in known)
    assert refresh._missing(plays, stored.read("songplays")).count() == 0
    assert refresh._missing(plays, stored.read("songplays").where("user_id = '10'")).count() == plays.where("user_id != '10'").count() > 0


def test_rewritten_tables_are_stored_compactly(stored):
    refresh.erase_listeners(stored)
    for name in ("staging_events", "songplays"):
        files = stored.read(name).inputFiles()
        assert files and all(".zstd." in f for f in files)
