"""Physical plans: no Python in the star jobs, pushdown into the scan, co-located bucketed joins."""

from __future__ import annotations

from starmart.jobs import star_jobs
from starmart.operators import star
from starmart.plans import layout
from starmart.plans.warehouse import Warehouse
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_jobs_stay_in_the_jvm_without_nested_loops(spark):
    source = sf_dir("sf0.001")
    for job in (star_jobs.songplays, star_jobs.users, star_jobs.plays_by_month, star_jobs.artist_plays_by_level):
        text = plan(job(spark, source))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in text, f"{job.__name__}: {bad}"


def test_the_fact_is_computed_once(spark):
    fact = star_jobs.songplays(spark, sf_dir("sf0.001"))
    fact.collect()
    final = plan(fact).split("Initial Plan")[0]
    assert final.count("log_events.parquet") == 1
    assert "ReusedExchange" in final


def test_questions_do_not_number_the_fact(spark):
    for job in (star_jobs.plays_by_month, star_jobs.top_songs, star_jobs.artist_plays_by_level):
        assert "_bucket" not in plan(job(spark, sf_dir("sf0.001"))), job.__name__


def test_bucketed_tables_join_without_an_exchange(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse.create(spark, "plan_bucketed")
        events, songs = star_jobs.staged(spark, sf_dir("sf0.001"))
        sp = layout.write_bucketed(star.build_songplays(events, songs), wh.db, "songplays", "user_id", 8, "songplay_id")
        us = layout.write_bucketed(star.build_users(events), wh.db, "users", "user_id", 8, "user_id")
        joined = spark.table(sp).join(spark.table(us), "user_id")
        text = plan(joined)
        assert "SortMergeJoin" in text
        assert "Exchange" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
