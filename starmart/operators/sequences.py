"""Ordered scans per key that stay balanced when one key is hot.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
one task; a listener holding a third of the log would then be one task.
Here the rows of a key are cut into time buckets (an hour by default): the
window runs per (key, bucket), and what a bucket needs from the buckets
before it comes from a per-(key, bucket) summary, which has one row per
bucket and is joined back on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def day_bucket(ts_ms: Column) -> Column:
    """Day number of epoch milliseconds."""
    return F.floor(ts_ms / F.lit(DAY_MS)).cast("bigint")


def hour_bucket(ts_ms: Column) -> Column:
    """Hour number of epoch milliseconds, the default bucket."""
    return F.floor(ts_ms / F.lit(HOUR_MS)).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row
    of the same key in ``order`` (NULL on a key's first row).

    ``bucket`` must not decrease along ``order``.
    """
    data = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(key, "_bkt").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    within = data.select("*", *[F.lag(c).over(w).alias(f"_lag_{i}") for i, c in enumerate(carry)],
                         F.row_number().over(w).alias("_pos"), F.lead(F.lit(1)).over(w).isNull().alias("_ends"))
    # the last row of each (key, bucket), found where the window already has the rows together
    last_row = F.struct(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    last = within.where("_ends").select(key, "_bkt", last_row.alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bkt")
    carried = last.select(key, "_bkt", F.lag("_last").over(wb).alias("_before"))
    joined = within.join(carried, [key, "_bkt"], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_pos") == 1, F.col(f"_before._c{i}")).otherwise(F.col(f"_lag_{i}")).alias(f"prev_{c}")
          for i, c in enumerate(carry)],
    )
    return out


def with_running_max(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value`` on this row and all earlier rows of the key.

    Rows tied in ``order`` see each other, so the result never depends on how
    ties happen to be ordered.
    """
    data = df.withColumn("_bkt", bucket)
    w = (Window.partitionBy(key, "_bkt").orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = data.withColumn("_run", F.max(value).over(w))
    per_bucket = data.groupBy(key, "_bkt").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bkt", F.max("_bmax").over(wb).alias("_carry"))
    joined = within.join(carried, [key, "_bkt"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_run"), F.col("_carry")).alias(name),
    )


def sessionize(
    df: DataFrame,
    key: str,
    ts_ms: str,
    gap_ms: int,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``session_start_ms``: the start of the row's inactivity-gap session.

    A session starts at a key's first row and at every row more than
    ``gap_ms`` after the previous row; a gap of exactly ``gap_ms`` continues it.
    """
    b = bucket if bucket is not None else hour_bucket(F.col(ts_ms))
    prev = with_previous(df, key, [ts_ms], [ts_ms], b)
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col(f"prev_{ts_ms}").isNull() | ((F.col(ts_ms) - F.col(f"prev_{ts_ms}")) > F.lit(gap_ms)),
            F.col(ts_ms),
        ),
    ).drop(f"prev_{ts_ms}")
    b2 = bucket if bucket is not None else hour_bucket(F.col(ts_ms))
    return with_running_max(starts, key, [ts_ms], "_start", b2, "session_start_ms").drop("_start")
