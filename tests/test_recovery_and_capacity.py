"""Song groups, recovered matches and lines, and concurrent plays against brute force.

Songs, plays and raw lines below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from starmart import schemas
from starmart.operators import components
from starmart.operators.capacity import peak_concurrent_plays
from starmart.operators.components import canonical_songs, connected_components
from starmart.operators.recovery import caseless_form, recover_song_matches, whole_objects
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import catalog, loads
from starmart.plans.warehouse import Warehouse
from tests.builders import event, events_df, song, songs_df
from tests.test_stored_warehouse import arrived, raw_event


def smallest_reachable(edges: list) -> dict:
    least = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force_with_a_chain_and_a_hub(spark, monkeypatch, seed):
    monkeypatch.setattr(components, "HOT_SHARE", 10)
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 2000 + i) for i in range(400)] + [(7, 7), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert len(found) == len({r.node for r in found}) and {r.node: r.component for r in found} == smallest_reachable(edges)


def test_a_dense_group_never_gives_more_edges_than_it_came_with(spark, monkeypatch):
    """Made-up nodes that are each tied to several others, as near copies are."""
    edges, moved = {(20 + i, i * k % 20) for i in range(300) for k in range(1, 8)}, []
    monkeypatch.setattr(components, "tell_rows", lambda *args, real=components.tell_rows: moved.append(real(*args)) or moved[-1])
    found = connected_components(spark.createDataFrame(sorted(edges), "a int, b int")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(sorted(edges))
    assert max(rows.count() for rows in moved) <= len(edges)


def test_songs_share_an_id_when_plays_cannot_tell_them_apart(spark):
    rows = [
        song(song_id="C"), song(song_id="B", duration=153.4), song(song_id="B", title="Other"), song(song_id="A", title="Other"), song(song_id="A"),
        song(song_id="D", duration=200.0), song(song_id="E", title=None), song(song_id="F", title=None), song(song_id=None),
        *(song(song_id=f"Z{i:04}", title="Hit") for i in range(1500)),
    ]
    found = {r.song_id: (r.canonical_id, r.song_ids) for r in canonical_songs(stage_songs(songs_df(spark, rows))).collect()}
    assert found == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1), "F": ("F", 1)} | {f"Z{i:04}": ("Z0000", 1500) for i in range(1500)}


def test_plays_overlap_as_brute_force_counts_them(spark):
    rng, start = random.Random(3), 1541116800000 - 40_000  # shortly before a midnight
    rows = [event(ts=start + rng.randrange(90) * 1000, length=rng.choice([1.0, 30.0, 45.5, 0.0, None, 0.0000001]), sessionId=i) for i in range(80)]
    rows += [rows[0], event(page="Home"), event(ts=start + 86_400_000 * 3, length=2 * 86_400.0)]
    spans = [(r[16] * 1000, r[16] * 1000 + round(r[7] * 1e6)) for r in set(rows) if r[11] == "NextSong" and r[7] is not None]
    day = 86_400_000_000
    moments = {s for s, e in spans} | {d * day for s, e in spans for d in range(s // day + 1, e // day + 1)}
    expected = {}
    for at in sorted(moments):
        n = sum(s <= at < e for s, e in spans)
        if n > expected.get(at // day, (0,))[0]:
            expected[at // day] = n, datetime.fromtimestamp(0, timezone.utc).replace(tzinfo=None) + timedelta(microseconds=at)
    found = peak_concurrent_plays(events_df(spark, rows), slice_seconds=20).collect()
    assert {(r.peak, r.peak_at) for r in found} == set(expected.values()) and all(r.day == r.peak_at.date() for r in found)
    assert len(expected) == 5


def test_texts_match_whatever_their_case_and_encoding():
    assert caseless_form(" Straße Été ") == caseless_form("STRASSE éTÉ")
    assert caseless_form("İ") == caseless_form("i̇") and caseless_form("Ete") != caseless_form("Éte")
    assert caseless_form("a  b") != caseless_form("a b")


def test_missed_plays_find_the_nearest_song_spelled_alike(spark):
    plays = [
        event(song="CAFÉ ", length=100.0), event(song="CAFÉ ", length=100.0), event(song="cafe", length=100.0), event(song="Café", length=100.0),
        event(song="Café", length=None), event(song="Café", length=250.0), event(song=None), event(song="Café", artist="TEST artist", length=151.0),
    ]
    songs = [song(song_id=i, title="Café", duration=d) for i, d in [("S3", 99.0), ("S2", 101.0), ("S1", 180.0), ("S1", 170.0), (None, 100.0)]]
    songs += [song(song_id="S0", title="Café", duration=100.0, artist_name="Someone")]
    found = recover_song_matches(stage_events(events_df(spark, plays)), stage_songs(songs_df(spark, songs))).collect()
    assert {(r.song, r.artist, r.seconds and int(r.seconds), r.events, r.song_id, r.duration) for r in found} == {
        ("CAFÉ ", "Test Artist", 100, 2, "S2", 101.0), ("Café", "Test Artist", 100, 1, "S2", 101.0),
        ("Café", "Test Artist", None, 1, "S1", 170.0), ("Café", "Test Artist", 250, 1, "S1", 180.0), ("Café", "TEST artist", 151, 1, "S1", 170.0),
    }


def test_lines_of_whole_objects_are_told_from_others():
    assert whole_objects(' {"a": "}{"} {}\t{"b": {"c": []}} ') == ['{"a": "}{"}', "{}", '{"b": {"c": []}}']
    for line in ("", "[]", '{"a": 1} x', '{"a": 1}{"b"', "<html>", '{"a": 1},{"b": 2}', '{"a": NaN}', '{"a":' * 100_000):
        assert whole_objects(line) == []


def test_repaired_lines_move_once_from_quarantine_to_staging(spark):
    two = raw_event(userId="1") + " " + raw_event(userId="1")
    lines = [raw_event(), two, raw_event(itemInSession="n/a"), two + "{cut", "<html>", '{"userId": "2", "userId": "3"}' + raw_event()]
    wh = Warehouse.create(spark, "repair")
    loads.load_staging_events(wh, arrived(spark, lines)[0])
    found = loads.repair_quarantined_lines(wh)
    assert found.columns == ["file_path", "line_no", "object_no", *schemas.STAGING_EVENTS.names]
    assert sorted((r.line_no, r.object_no, r.userId, r.itemInSession) for r in found.collect()) == [(2, 1, "1", 0), (2, 2, "1", 0), (3, 1, "10", None)]
    assert sorted(r.line_no for r in wh.read(catalog.QUARANTINE_LINES).collect()) == [4, 5, 6]
    assert wh.read("staging_events").count() == 4
    assert loads.repair_quarantined_lines(wh).count() == 0 and wh.read("staging_events").count() == 4
