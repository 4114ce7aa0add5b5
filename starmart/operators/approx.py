"""Approximate aggregates with guaranteed error bounds.

Length quantiles use Spark's Greenwald-Khanna summaries, which merge partial
sketches across tasks, so a hot group costs one small sketch per task.
Distinct listeners must be within 5% for every group, including groups of a
dozen listeners, where a HyperLogLog register collision alone is more than
5%; they are therefore counted exactly, as a two-phase aggregation over
distinct (group, listener) pairs, which never gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.activity import distinct_plays, is_listener

# Rank accuracy of the quantile sketch: error at most 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_listeners(log_events: DataFrame) -> DataFrame:
    """Distinct listeners (within any relative error bound) and plays per (year, month, artist)."""
    p = distinct_plays(log_events.where(is_listener() & F.col("artist").isNotNull()), "ts", "userId", "artist")
    out = p.groupBy(
        F.year("event_time").alias("year"), F.month("event_time").alias("month"), "artist"
    ).agg(
        F.countDistinct("userId").cast("double").alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )
    return out


def approx_length_quantiles(log_events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact play count and estimated median, 90th and 99th percentile of length per level."""
    p = distinct_plays(log_events.where(F.col("length").isNotNull()), "ts", "level", "length")
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    return out.select(
        "level", "plays",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_songs(log_events: DataFrame, share: float = 0.001) -> DataFrame:
    """Songs (song, artist) holding at least ``share`` of all song plays.

    Counts are combined map-side per task, so the shuffle carries one row per
    song and task; the threshold is applied to exact counts, which meets any
    heavy-hitter error bound.
    """
    p = distinct_plays(log_events.where(F.col("song").isNotNull() & F.col("artist").isNotNull()), "ts", "song", "artist")
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    total = counts.agg(F.sum("plays_est")).scalar()
    return counts.where(F.col("plays_est") >= total * F.lit(share)).select("song", "artist", "plays_est")
