"""Log files delivered again with corrected content. Listeners, songs and log lines are made up for the tests."""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.plans import catalog, loads, redelivery
from starmart.plans.warehouse import Warehouse
from tests.builders import TS
from tests.test_stored_warehouse import raw_event, raw_song, rows

FIRST = {
    "a.json": [raw_event(), raw_event(), raw_event(userId="11", ts=TS + 1000), "{cut", raw_event(userId="12", page="Home", ts=TS + 2000)],
    "b.json": [raw_event(), raw_event(userId="13", ts=TS + 3000), "<html>"],
    "c.json": [raw_event(userId="14", ts=TS + 4000)],
}
# a loses one of its equal rows and listener 11, b stays, c is empty now, d is new
SECOND = {
    "a.json": [raw_event(), raw_event(userId="15", level="paid", ts=TS + 1000), raw_event(userId="12", page="Home", ts=TS + 2000), "{other"],
    "c.json": [],
    "d.json": [raw_event(userId="13", ts=TS + 3000), raw_event(userId="13", level="paid", ts=TS + 5000)],
}


def delivery(spark, files):
    lines = [(path, i, line) for path, found in files.items() for i, line in enumerate(found, 1)]
    return (
        spark.createDataFrame(lines, "file_path string, line_no bigint, line string"),
        spark.createDataFrame([(path,) for path in files], "file_path string"),
    )


def loaded(spark, files):
    wh = Warehouse.create(spark, "delivered")
    catalog.reset_schema(spark, wh.db, staging=True, buckets=4)
    loads.load_staging(wh, delivery(spark, files)[0], spark.createDataFrame([("song.json", raw_song())], "file_path string, body string"))
    loads.load_star(wh)
    return wh


def stored_rows(wh):
    names = [*schemas.STAGING_TABLES, *schemas.STAR_TABLES, catalog.QUARANTINE_LINES, catalog.ORIGINS]
    return {name: rows(wh.read(name), ["songplay_id"]) for name in names}


def test_a_redelivery_leaves_only_the_latest_content(spark):
    wh, latest = loaded(spark, FIRST), loaded(spark, FIRST | SECOND)
    before, staged = {r.songplay_id: r for r in wh.read("songplays").collect()}, rows(wh.read("staging_events"))
    opened = Warehouse.open(spark.newSession(), wh.root)
    report = {r.table_name: tuple(r)[1:] for r in redelivery.reload_log_files(opened, *delivery(spark, SECOND)).collect()}
    assert stored_rows(opened) == stored_rows(latest)
    assert report["staging_events"] == (3, 3, len(staged))
    assert report["users"] == (2, 2, 4) and report["time"] == (1, 1, 4) and report["songplays"] == (2, 2, 5)

    after = {r.songplay_id: r for r in opened.read("songplays").collect()}
    assert len(after) == 5 and all(before[i] == after[i] for i in before.keys() & after.keys())
    assert len(before.keys() & after.keys()) == 3 and min(after.keys() - before.keys()) > max(before)

    again = redelivery.reload_log_files(opened, *delivery(spark, SECOND)).collect()
    assert {r.table_name: tuple(r)[1:] for r in again} == {name: (0, 0, n) for name, (_, _, n) in report.items()}
    assert {r.songplay_id: r for r in opened.read("songplays").collect()} == after


def test_a_stopped_reload_goes_on_with_its_run_id(spark, monkeypatch):
    wh, latest = loaded(spark, FIRST), loaded(spark, FIRST | SECOND)
    arrange = redelivery.arranged
    monkeypatch.setattr(redelivery, "arranged", lambda name, *rest: 1 / 0 if name == "users" else arrange(name, *rest))
    with pytest.raises(ZeroDivisionError):
        redelivery.reload_log_files(wh, *delivery(spark, SECOND), run_id="r1")
    monkeypatch.undo()
    report = {r.table_name: tuple(r)[1:] for r in redelivery.reload_log_files(wh, *delivery(spark, SECOND), run_id="r1").collect()}
    assert report["staging_events"][:2] == (3, 3) and report["users"] == (2, 2, 4)
    assert stored_rows(wh) == stored_rows(latest)


def test_rows_are_written_as_often_as_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(redelivery, "COPIES", 3)
    counted = spark.createDataFrame([("a", 7), ("b", 0), ("c", 3), ("d", 1)], "x string, copies bigint")
    assert sorted(r.x for r in redelivery._repeated(counted).collect()) == list("aaaaaaacccd")
