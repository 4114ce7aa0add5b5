"""Subscribers over time, from the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.operators.activity import is_listener
from starmart.operators.models import CANCEL_PAGE


def subscriber_movement(log_events: DataFrame) -> DataFrame:
    """Per calendar month (UTC): subscribers at its start and end, and who came and went in between.

    A listener subscribes while their latest record is a paid one and not a
    cancellation. Gains are listeners seen for the first time or upgraded from
    free; losses cancelled or went back to free. A listener who changes back
    within a month did not move. Months without records keep their subscribers.

    Listeners are reduced to one row per month they were active in, so a
    busy listener is no more work than a quiet one.
    """
    month = F.trunc(utc_date(F.col("ts")), "month")
    seen = log_events.where(is_listener()).groupBy("userId", month.alias("start")).agg(
        F.max(F.struct("ts", "itemInSession", "level", "page")).alias("last")
    )
    cancelled = F.col("last.page") == CANCEL_PAGE
    states = seen.select("userId", "start", cancelled.alias("cancelled"), ((F.col("last.level") == "paid") & ~cancelled).alias("now"))
    earlier = F.lag("now").over(Window.partitionBy("userId").orderBy("start"))
    moved = states.withColumn("before", earlier)
    gained, lost = F.col("now") & ~F.coalesce("before", F.lit(False)), F.col("before") & ~F.col("now")
    changes = moved.groupBy("start").agg(
        F.count_if(gained & F.col("before").isNull()).alias("first_seen"),
        F.count_if(gained & F.col("before").isNotNull()).alias("upgraded"),
        F.count_if(lost & F.col("cancelled")).alias("cancelled"),
        F.count_if(lost & ~F.col("cancelled")).alias("downgraded"),
    )
    months = seen.agg(F.min("start").alias("a"), F.max("start").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("start")
    )
    every = months.join(changes, "start", "left").na.fill(0)
    net = F.expr("first_seen + upgraded - cancelled - downgraded")
    # one row per month is left, so a running sum over all of them is small
    closing = F.sum(net).over(Window.orderBy("start"))
    return every.withColumn("closing", closing).select(
        F.year("start").alias("year"), F.month("start").alias("month"), (F.col("closing") - net).alias("opening"),
        "first_seen", "upgraded", "cancelled", "downgraded", "closing",
    )
