"""Listening-activity reports computed directly from the activity log.

A *play* is a log record whose page is exactly ``NextSong``; records equal in
every column count once.  A *listener* is a ``userId`` other than ''.  Times
are the UTC wall clock of ``ts`` (epoch milliseconds).

All counts are aggregations with map-side partial results, so a hot artist
or listener adds rows to a group without ever gathering them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import ratio
from starmart.functions.time import from_epoch_millis, weekday_sunday0
from starmart.operators.keys import each_once
from starmart.operators.ranks import value_at_rank
from starmart.operators.sequences import hour_bucket, sessionize, with_previous

NEXT_SONG = "NextSong"


def is_listener(col="userId"):
    return F.col(col) != F.lit("")


def distinct_plays(log_events: DataFrame, *columns: str) -> DataFrame:
    """Song plays, each distinct record once, with ``event_time`` (UTC timestamp).

    ``columns`` (``ts`` among them) are those to keep, by default all.
    """
    plays = each_once(log_events.where(F.col("page") == NEXT_SONG), *columns)
    return plays.withColumn("event_time", from_epoch_millis(F.col("ts")))


def listener_plays(log_events: DataFrame, *columns: str) -> DataFrame:
    """Distinct song plays of listeners (logged-out visitors left out)."""
    return distinct_plays(log_events.where(is_listener()), *columns)


def daily_active_users(log_events: DataFrame) -> DataFrame:
    """Distinct active, playing and paying listeners per UTC day."""
    ev = log_events.select(
        F.to_date(from_epoch_millis(F.col("ts"))).alias("day"),
        F.when(is_listener(), F.col("userId")).alias("_u"),
        "page",
        "level",
    )
    return ev.groupBy("day").agg(
        F.countDistinct("_u").alias("active"),
        F.countDistinct(F.when(F.col("page") == NEXT_SONG, F.col("_u"))).alias("players"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("_u"))).alias("paid"),
    )


def plays_by_hour(log_events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of the day."""
    p = distinct_plays(log_events, "ts", "userId")
    return p.groupBy(F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(is_listener(), F.col("userId"))).alias("listeners"),
    )


def plays_by_weekday_level(log_events: DataFrame) -> DataFrame:
    """Plays per day of the week (Sunday 0) and level as given."""
    p = distinct_plays(log_events, "ts", "level")
    return p.groupBy(weekday_sunday0(F.col("event_time")).alias("weekday"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def top_k_per_group(counts: DataFrame, group: list[str], order: list, k: int, slices: int = 64) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with ``rank`` from 1.

    Two stages: the top k of each hash slice of a group, then the top k of
    those at most ``k * slices`` candidates, so no window partition holds a
    whole large group.
    """
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in counts.columns if c not in group]), F.lit(slices))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    short = (counts.withColumn("_slice", piece).withColumn("_r", F.row_number().over(first))
             .where(F.col("_r") <= k).drop("_slice", "_r"))
    final = Window.partitionBy(*group).orderBy(*order)
    return short.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_artists_by_month(log_events: DataFrame, k: int = 5) -> DataFrame:
    """Each month's k most played artist names, ties by name; rank from 1."""
    p = distinct_plays(log_events.where(F.col("artist").isNotNull()), "ts", "artist")
    counts = p.groupBy(
        F.year("event_time").alias("year"), F.month("event_time").alias("month"), "artist"
    ).agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["year", "month"], [F.col("plays").desc(), F.col("artist").asc()], k)
    return ranked.select("year", "month", "rank", "artist", "plays")


def artist_audience_by_gender(log_events: DataFrame) -> DataFrame:
    """Per artist name: plays by female, male and other listeners, and the female share."""
    p = distinct_plays(log_events.where(F.col("artist").isNotNull()), "ts", "artist", "gender")
    out = p.groupBy("artist").agg(
        F.count_if(F.col("gender") == "F").alias("plays_f"),
        F.count_if(F.col("gender") == "M").alias("plays_m"),
        F.count_if(F.col("gender").isNull() | ~F.col("gender").isin("F", "M")).alias("plays_other"),
        F.count(F.lit(1)).alias("_all"),
    )
    return out.select("artist", "plays_f", "plays_m", "plays_other",
                      ratio(F.col("plays_f"), F.col("_all")).alias("share_f"))


def user_listening_summary(log_events: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs, sessions, seconds listened, first and last play."""
    p = listener_plays(log_events, "ts", "userId", "song", "artist", "sessionId", "length")
    return p.groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.struct("song", "artist")).alias("songs"),
        F.countDistinct("sessionId").alias("sessions"),
        F.sum("length").alias("seconds"),
        F.min("event_time").alias("first_play"),
        F.max("event_time").alias("last_play"),
    )


def user_song_play_counts(log_events: DataFrame) -> DataFrame:
    """Listener-by-song play counts with the latest play (implicit feedback)."""
    p = listener_plays(log_events, "ts", "userId", "song", "artist")
    return p.groupBy("userId", "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.max("event_time").alias("last_play")
    )


def region_codes(location):
    """Region codes of a 'City, XX-YY' location: the text after the last ', ', split at '-'."""
    has_comma = location.isNotNull() & (F.locate(", ", location) > 0) & ~location.rlike(r"^\s*$")
    tail = F.substring_index(location, ", ", -1)
    return F.when(has_comma, F.array_distinct(F.split(tail, "-")))


def plays_by_listener_region(log_events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per region code of the listener's location."""
    p = distinct_plays(log_events, "ts", "userId", "location")
    codes = p.select(
        F.explode_outer(region_codes(F.col("location"))).alias("region"),
        F.when(is_listener(), F.col("userId")).alias("_u"),
    )
    return codes.groupBy("region").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("_u").alias("listeners")
    )


def cancellation_rate(log_events: DataFrame) -> DataFrame:
    """Per month: active listeners, those who cancelled, and the rate."""
    ev = log_events.where(is_listener()).select(
        "userId", "page", from_epoch_millis(F.col("ts")).alias("t")
    )
    out = ev.groupBy(F.year("t").alias("year"), F.month("t").alias("month")).agg(
        F.countDistinct("userId").alias("active"),
        F.countDistinct(F.when(F.col("page") == "Cancellation Confirmation", F.col("userId"))).alias("cancelled"),
    )
    return out.select("year", "month", "active", "cancelled",
                      ratio(F.col("cancelled"), F.col("active")).alias("rate"))


def upgrade_funnel(log_events: DataFrame) -> DataFrame:
    """Per month: listeners who opened the upgrade page, and those who then upgraded.

    A visitor converts with a 'Submit Upgrade' row at or after their first
    'Upgrade' row of the month, at any later time.
    """
    ev = log_events.where(is_listener()).select("userId", "page", "ts")
    firsts = ev.where(F.col("page") == "Upgrade").select(
        "userId", "ts", from_epoch_millis(F.col("ts")).alias("t")
    ).groupBy("userId", F.year("t").alias("year"), F.month("t").alias("month")).agg(
        F.min("ts").alias("_first")
    )
    last_submit = ev.where(F.col("page") == "Submit Upgrade").groupBy("userId").agg(
        F.max("ts").alias("_last_submit")
    )
    joined = firsts.join(last_submit, "userId", "left")
    out = joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("_last_submit") >= F.col("_first")).alias("converted"),
    )
    return out.select("year", "month", "visitors", "converted",
                      ratio(F.col("converted"), F.col("visitors")).alias("rate"))


def weekly_retention_cohorts(log_events: DataFrame) -> DataFrame:
    """Listeners of each first-play week still playing k weeks later (weeks from Monday)."""
    p = listener_plays(log_events, "ts", "userId")
    weeks = p.select("userId", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "userId").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "userId",
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("listeners"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "listeners", "cohort_size")


def session_summary(log_events: DataFrame) -> DataFrame:
    """Per (sessionId, userId): events, plays, first and last time, span and last item."""
    ev = each_once(log_events, "sessionId", "userId", "page", "ts", "itemInSession")
    out = ev.groupBy("sessionId", "userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == NEXT_SONG).alias("plays"),
        F.min("ts").alias("_min"),
        F.max("ts").alias("_max"),
        F.max("itemInSession").alias("max_item"),
    )
    return out.select(
        "sessionId", "userId", "events", "plays",
        from_epoch_millis(F.col("_min")).alias("started"),
        from_epoch_millis(F.col("_max")).alias("ended"),
        ((F.col("_max") - F.col("_min")) / F.lit(1000.0)).alias("seconds"),
        "max_item",
    )


def sessions_by_gap(log_events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Split each listener's activity into sessions at gaps longer than ``gap_minutes``."""
    ev = each_once(log_events.where(is_listener()), "userId", "ts", "page")
    gap_ms = int(round(gap_minutes * 60_000))
    s = sessionize(ev, "userId", "ts", gap_ms)
    out = s.groupBy("userId", "session_start_ms").agg(
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == NEXT_SONG).alias("plays"),
    )
    return out.select(
        "userId",
        from_epoch_millis(F.col("session_start_ms")).alias("started"),
        from_epoch_millis(F.col("_end")).alias("ended"),
        "events", "plays",
    )


def time_between_plays(log_events: DataFrame) -> DataFrame:
    """Per listener with two or more plays: number, mean, median and longest gap in seconds.

    Gaps are whole milliseconds; the exact median is found by radix selection
    (``starmart.operators.ranks``), so no listener's gaps are ever sorted in
    one task.
    """
    p = listener_plays(log_events, "userId", "ts")
    prev = with_previous(p, "userId", ["ts"], ["ts"], hour_bucket(F.col("ts")))
    gaps = prev.where(F.col("prev_ts").isNotNull()).select(
        "userId", (F.col("ts") - F.col("prev_ts")).alias("gap_ms")
    ).checkpoint()
    stats = gaps.groupBy("userId").agg(
        F.count(F.lit(1)).alias("gaps"),
        (F.avg("gap_ms") / F.lit(1000.0)).alias("mean_gap"),
        (F.max("gap_ms") / F.lit(1000.0)).alias("max_gap"),
    )
    n = F.col("gaps")
    requests = stats.select("userId", F.lit("lo").alias("which"), F.floor((n + 1) / 2).alias("rank")).unionByName(
        stats.select("userId", F.lit("hi").alias("which"), (F.floor(n / 2) + 1).alias("rank")))
    middle = value_at_rank(gaps, "userId", "gap_ms", requests)
    median = middle.groupBy("userId").agg((F.sum("gap_ms") / F.lit(2000.0)).alias("median_gap"))
    return stats.join(median, "userId").select("userId", "gaps", "mean_gap", "median_gap", "max_gap")


def level_changes(log_events: DataFrame) -> DataFrame:
    """Every switch of a listener between levels, with its time.

    Rows are ordered by time, equal times by level; only (time, level) pairs
    matter for the order, so those are made distinct first.
    """
    ev = log_events.where(is_listener() & F.col("level").isNotNull()).select("userId", "ts", "level").distinct()
    prev = with_previous(ev, "userId", ["ts", "level"], ["level"], hour_bucket(F.col("ts")))
    changes = prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changes.select(
        "userId",
        from_epoch_millis(F.col("ts")).alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )
