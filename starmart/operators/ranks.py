"""Exact order statistics per key without gathering a key in one task.

``value_at_rank`` finds, for each requested (key, rank), the rank-th smallest
non-negative integer value of that key by radix selection: each round counts
the values of the still-open range per (key, next 12-bit digit) with a
partial aggregation, runs a window over at most 4,096 digit counts per
request, and narrows the range to the digit holding the rank.  Five rounds
cover 60 bits.  A key holding a third of all rows only adds rows to
aggregations and to a join that adaptive execution splits, never to one
task's sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 12
VALUE_BITS = 60


def value_at_rank(values: DataFrame, key: str, value: str, requests: DataFrame) -> DataFrame:
    """For each row (key, which, rank) of ``requests``: the rank-th smallest ``value`` of the key.

    ``values`` holds (key, value) rows, value a bigint in [0, 2**60); ranks run
    from 1.  Returns (key, which, value).
    """
    targets = requests.select(key, "which", F.col("rank").cast("bigint").alias("_r"),
                              F.lit(0).cast("bigint").alias("_low"))
    data = values.select(key, F.col(value).cast("bigint").alias("_v"))
    bits = VALUE_BITS
    while bits > 0:
        shift = max(bits - DIGIT_BITS, 0)
        span = F.shiftleft(F.lit(1).cast("bigint"), bits)
        inside = data.join(targets, key).where(
            (F.col("_v") >= F.col("_low")) & (F.col("_v") < F.col("_low") + span))
        digit = F.shiftright(F.col("_v") - F.col("_low"), shift).alias("_d")
        digits = inside.groupBy(key, "which", "_r", "_low", digit).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(key, "which").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = digits.withColumn("_upto", F.sum("_c").over(w))
        picked = cum.where(F.col("_upto") >= F.col("_r")).groupBy(key, "which", "_r", "_low").agg(
            F.min(F.struct("_d", "_upto", "_c")).alias("_p"))
        targets = picked.select(
            key, "which",
            (F.col("_r") - (F.col("_p._upto") - F.col("_p._c"))).alias("_r"),
            (F.col("_low") + F.shiftleft(F.col("_p._d"), shift)).alias("_low"),
        ).checkpoint()
        bits = shift
    return targets.select(key, "which", F.col("_low").alias(value))
