"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.operators import approx
from starmart.operators.activity import distinct_plays
from starmart.sources import tables
from tests.conftest import sf_dir


def _log(spark):
    return tables.log_events(spark, sf_dir("sf0.01"))


def test_distinct_listener_estimates_within_five_percent(spark):
    log = _log(spark)
    est = approx.approx_distinct_listeners(log)
    p = distinct_plays(log).where((F.col("userId") != "") & F.col("artist").isNotNull())
    exact = p.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month"), "artist").agg(
        F.countDistinct("userId").alias("n"), F.count(F.lit(1)).alias("plays_exact"))
    joined = est.join(exact, ["year", "month", "artist"], "full_outer").collect()
    assert all(r["n"] is not None and r["listeners_est"] is not None for r in joined)
    assert all(abs(r["listeners_est"] - r["n"]) <= 0.05 * r["n"] for r in joined)
    assert all(r["plays"] == r["plays_exact"] for r in joined)


def test_length_quantiles_within_rank_bounds(spark):
    log = _log(spark)
    got = {r["level"]: r for r in approx.approx_length_quantiles(log).collect()}
    p = distinct_plays(log).where(F.col("length").isNotNull())
    for level, row in got.items():
        cond = F.col("level").isNull() if level is None else (F.col("level") == level)
        values = sorted(r[0] for r in p.where(cond).select("length").collect())
        n = len(values)
        assert row["plays"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[name] <= values[hi - 1]


def test_heavy_hitters_meet_both_bounds(spark):
    log = _log(spark)
    share = 0.001
    got = {(r["song"], r["artist"]): r["plays_est"] for r in approx.heavy_hitter_songs(log, share).collect()}
    p = distinct_plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    exact = {(r["song"], r["artist"]): r["c"] for r in p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    for key, c in exact.items():
        if c >= 2 * share * total:
            assert key in got
        if c < share * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= share * total / 2
