"""Raw JSON loads, quarantine, and the journaled star loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.jobs.load_jobs import run_etl, staged_warehouse
from starmart.plans import catalog, incremental, loads
from starmart.plans.journal import record, materialize, row_count
from starmart.plans.warehouse import Warehouse
from starmart.sources import tables
from tests.compare import normalized
from tests.conftest import sf_dir

# A made-up log record for the tests.
GOOD = {
    "artist": "Zoë", "auth": "Logged In", "firstName": "Ada", "gender": "F", "itemInSession": 3,
    "lastName": "Byron", "length": 152.5, "level": "paid", "location": "A-B, XX-YY", "method": "PUT",
    "page": "NextSong", "registration": 1540919166796.0, "sessionId": 500000051, "song": "Tune",
    "status": 200, "ts": 1541105830796, "userAgent": "agent/1", "userId": "10",
}


def _line(obj, **changes):
    d = dict(obj)
    d.update(changes)
    return json.dumps({k: v for k, v in d.items() if v is not _MISSING}, ensure_ascii=False, separators=(",", ":"))


_MISSING = object()


def test_load_star_twice_doubles_tables_with_unique_ids(spark):
    wh = staged_warehouse(spark, sf_dir("sf0.001"), "twice")
    first = {r[0]: r[1] for r in loads.load_star(wh).collect()}
    second = {r[0]: r[1] for r in loads.load_star(wh).collect()}
    assert first == second
    stored = {r[0]: r[1] for r in catalog.table_counts(spark, wh.db, loads.STAR_ORDER).collect()}
    assert stored == {k: 2 * v for k, v in first.items()}
    ids = wh.read("songplays").select("songplay_id")
    assert ids.distinct().count() == stored["songplays"]
    assert ids.agg(F.min("songplay_id"), F.max("songplay_id")).collect()[0][:] == (0, stored["songplays"] - 1)


def test_idempotent_load_gives_the_same_tables_twice(spark):
    wh = staged_warehouse(spark, sf_dir("sf0.001"), "idem")
    loads.load_star(wh)
    a = {r[0]: r[1] for r in loads.load_star_idempotent(wh).collect()}
    snap = normalized(wh.read("songplays").collect())
    b = {r[0]: r[1] for r in loads.load_star_idempotent(wh).collect()}
    assert a == b
    assert normalized(wh.read("songplays").collect()) == snap


def test_idempotent_load_keeps_old_tables_when_a_check_fails(spark):
    wh = staged_warehouse(spark, sf_dir("sf0.001"), "idem_fail")
    loads.load_star(wh)
    before = {r[0]: r[1] for r in catalog.table_counts(spark, wh.db, loads.STAR_ORDER).collect()}
    bad = wh.read("staging_songs").withColumn("artist_name", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        loads.load_star_idempotent(wh, songs=bad)
    after = {r[0]: r[1] for r in catalog.table_counts(spark, wh.db, loads.STAR_ORDER).collect()}
    assert before == after


@pytest.mark.parametrize("committed", [0, 1, 3])
def test_restart_finishes_an_interrupted_load_without_double_appends(spark, committed):
    ref = staged_warehouse(spark, sf_dir("sf0.001"), "ref")
    loads.load_star(ref)
    expected = {r[0]: r[1] for r in catalog.table_counts(spark, ref.db, loads.STAR_ORDER).collect()}

    wh = staged_warehouse(spark, sf_dir("sf0.001"), "restart")
    run = wh.new_run_id()
    loads.load_star(wh, run_id=run, stop_after=committed)
    name = loads.STAR_ORDER[committed]
    start = loads.next_songplay_id(wh) if name == "songplays" else 0
    rows = materialize(loads.star_tables(wh.read("staging_events"), wh.read("staging_songs"), start)[name](),
                       wh.pending(run, name))
    record(spark, wh.db, run, name, "started", row_count(spark, wh.table(name)), rows.count())
    loads.load_star(wh, run_id=run)
    got = {r[0]: r[1] for r in catalog.table_counts(spark, wh.db, loads.STAR_ORDER).collect()}
    assert got == expected
    assert wh.read("songplays").select("songplay_id").distinct().count() == expected["songplays"]


def test_incremental_runs_in_parts_equal_one_load(spark):
    lines = tables.log_lines(spark, sf_dir("sf0.001"))
    one = Warehouse.create(spark, "inc_one")
    loads.load_staging_events(one, lines)
    expected = normalized(one.read("staging_events").collect())

    wh = Warehouse.create(spark, "inc_parts")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    first = incremental.incremental_log_load(wh, lines.where(F.col("file_path").isin(files[: len(files) // 2])))
    assert first.count() == len(files) // 2
    second = incremental.incremental_log_load(wh, lines)
    assert second.count() == len(files) - len(files) // 2
    third = incremental.incremental_log_load(wh, lines)
    assert third.count() == 0
    assert normalized(wh.read("staging_events").collect()) == expected


def test_reset_drops_old_rows_and_keeps_staging_unless_asked(spark):
    wh = staged_warehouse(spark, sf_dir("sf0.001"), "reset")
    loads.load_star(wh)
    staged_rows = wh.read("staging_events").count()
    made = catalog.reset_schema(spark, wh.db)
    assert all(r[1] == 0 for r in catalog.table_counts(spark, wh.db, made).collect())
    assert wh.read("staging_events").count() == staged_rows
    catalog.reset_schema(spark, wh.db, staging=True)
    assert wh.read("staging_events").count() == 0


def test_full_run_on_clean_raw_files(spark):
    # Made-up raw inputs for the test: two plays of one song by one listener.
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "Here", "artist_name": "Zoë", "song_id": "SO1", "title": "Tune",
            "duration": 152.5, "year": 0}
    lines = spark.createDataFrame(
        [("log_inbox/2018/11/2018-11-01-events-00.json", 1, json.dumps(GOOD)),
         ("log_inbox/2018/11/2018-11-01-events-00.json", 2, json.dumps({**GOOD, "ts": GOOD["ts"] + 1000})),
         ("log_inbox/2018/11/2018-11-01-events-00.json", 3, "{broken")],
        "file_path string, line_no bigint, line string")
    files = spark.createDataFrame([("song_data/A/A/A/TRAAA1.json", json.dumps(song))], "file_path string, body string")
    wh = Warehouse.create(spark, "etl")
    got = {r[0]: r[1] for r in run_etl(wh, lines, files).collect()}
    assert got == {"songplays": 2, "users": 1, "songs": 1, "artists": 1, "time": 2}
    assert wh.read(catalog.QUARANTINE_LINES).count() == 1
    again = {r[0]: r[1] for r in run_etl(wh, lines, files).collect()}
    assert again == got
