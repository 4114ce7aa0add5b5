"""How many songs play at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import each_once
from starmart.operators.star import NEXT_SONG

SECOND = 1_000_000
DAY = 86_400 * SECOND


def peak_concurrent_plays(log_events: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Per UTC day the most plays running at one moment: day, peak, peak_at.

    A play runs from its start for its length; its end does not belong to it.
    Repeated log rows count once. ``peak_at`` is the first such moment of the
    day, midnight if the peak is carried over.

    Starts count +1 and ends -1, summed per moment first. Sums then run within
    short slices of time, and each slice is given the number of plays that the
    slices before it left running, so no task holds a whole day.
    """
    plays = each_once(log_events.where((F.col("page") == NEXT_SONG) & F.col("length").isNotNull() & F.col("ts").isNotNull()), "ts", "length")
    start = F.col("ts") * 1000
    spans = plays.select(start.alias("start"), (start + F.round(F.col("length") * SECOND).cast("bigint")).alias("end")).where("start < end")
    spans = spans.groupBy("start", "end").agg(F.count("*").alias("n"))
    # every midnight that a play runs across is a moment of its day too
    midnights = F.expr(f"transform(sequence(floor(start / {DAY}), floor((end - 1) / {DAY})), d -> struct(greatest(start, d * {DAY}) as at, 0L as change))")
    ends = F.array(F.struct(F.col("start").alias("at"), F.col("n").alias("change")), F.struct(F.col("end").alias("at"), (-F.col("n")).alias("change")))
    moments = spans.select(F.inline(F.concat(midnights, ends))).groupBy("at").agg(F.sum("change").alias("change"))

    sliced = moments.withColumn("slice", F.floor(F.col("at") / (slice_seconds * SECOND)))
    within = Window.partitionBy("slice").orderBy("at")
    running = sliced.withColumn("running", F.sum("change").over(within))
    carried = sliced.groupBy("slice").agg(F.sum("change").alias("total")).select(
        "slice", F.coalesce(F.sum("total").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried")
    )
    counted = running.join(carried, "slice").select("at", (F.col("running") + F.col("carried")).alias("running"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    best = F.max(F.struct("running", (-F.col("at")).alias("earliest"))).alias("best")
    return counted.groupBy(F.floor(F.col("at") / DAY).alias("d")).agg(best).where("best.running > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("d").cast("int")).alias("day"), F.col("best.running").alias("peak"),
        F.timestamp_add("MICROSECOND", -F.col("best.earliest"), epoch).alias("peak_at"),
    )


def artist_payout_shares(log_events: DataFrame) -> DataFrame:
    """Each artist's share of a month's paid plays, over all plays and listener by listener.

    ``pool_share`` is the artist's part of all plays; ``listener_share`` is the
    mean, over the month's listeners, of the artist's part of their plays. Both
    add up to 1 within a month. Plays without an artist form a group of their own.
    """
    paid = each_once(log_events.where((F.col("page") == NEXT_SONG) & (F.col("level") == "paid") & (F.col("userId") != "")), "ts", "userId", "artist")
    at = F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    month = [F.year(at).alias("year"), F.month(at).alias("month")]
    counts = paid.groupBy(*month, "userId", "artist").agg(F.count("*").alias("n"))
    listeners = counts.groupBy("year", "month", "userId").agg(F.sum("n").alias("of_listener"))
    months = listeners.groupBy("year", "month").agg(F.count("*").alias("listeners"), F.sum("of_listener").alias("of_month"))
    shares = counts.join(listeners, ["year", "month", "userId"]).groupBy("year", "month", "artist").agg(
        F.sum("n").alias("plays"), F.sum(F.col("n") / F.col("of_listener")).alias("weight")
    )
    return shares.join(months, ["year", "month"]).select(
        "year", "month", "artist", "plays", (F.col("plays") / F.col("of_month")).alias("pool_share"), (F.col("weight") / F.col("listeners")).alias("listener_share")
    )
