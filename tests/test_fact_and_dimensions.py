"""The song-play fact and its variants, the listener history, merges and the letter-prefix scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.jobs import load_jobs, star_jobs
from starmart.jobs import reference_sql as ref
from tests.compare import diff, duckdb_rows
from tests.conftest import sf_dir

FACTS = {
    "plain": (star_jobs.songplays, ref.SONGPLAY_ROWS_SQL),
    "next_song": (star_jobs.songplays_next_song, ref.SONGPLAY_NEXT_SONG_ROWS_SQL),
    "event_location": (star_jobs.songplays_event_location, ref.SONGPLAY_EVENT_LOCATION_ROWS_SQL),
    "truncate": (star_jobs.songplays_truncate_narrowing, ref.SONGPLAY_TRUNCATED_ROWS_SQL),
}


@pytest.mark.parametrize("variant", sorted(FACTS))
def test_fact_rows_match_reference_and_ids_are_dense(spark, variant):
    job, sql = FACTS[variant]
    source = sf_dir("sf0.01")
    df = job(spark, source).cache()
    cols, rows = duckdb_rows(source, sql)
    assert not diff(df.select(*cols).collect(), rows)
    n = df.count()
    stats = df.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).collect()[0]
    assert tuple(stats) == (0, n - 1, n)


def test_fact_ids_do_not_depend_on_partitioning(spark):
    source = sf_dir("sf0.001")
    a = star_jobs.songplays(spark, source).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = star_jobs.songplays(spark, source).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert {r["songplay_id"] for r in a} == {r["songplay_id"] for r in b}


def test_upserted_users_equal_latest_users_over_all_rows(spark):
    source = sf_dir("sf0.01")
    merged = load_jobs.upsert_users(spark, source)
    assert not diff(merged.collect(), star_jobs.users_latest(spark, source).collect())
    early = load_jobs.upsert_users(spark, source, cutoff="2018-11-05 00:00:00")
    assert not diff(early.collect(), merged.collect())
