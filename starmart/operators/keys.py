"""Dense, repeatable surrogate keys.

``dense_ids`` removes duplicate rows and numbers the rest ``start`` to
``start + n - 1``.  Duplicates are removed first, with map-side partial
aggregation, so even a record repeated in a third of all rows collapses
before any shuffle.  The distinct rows are then spread over hash buckets of
their own content, so every bucket holds about n / buckets rows whatever the
skew of any single column.  Inside a bucket the rows are numbered in the order of all
their columns; a bucket's offset is the number of rows in lower buckets, taken
from a table with one row per bucket (its size is the bucket count, not the
data).  The numbering is a pure function of the row contents, so a task that
is re-run after a lost executor gives every row the same id again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions


def dense_ids(
    df: DataFrame,
    id_col: str,
    start: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Distinct rows of ``df`` with ``id_col`` numbering them from ``start``.

    Two shuffles: the duplicate removal, then the bucket repartition, whose
    exchange feeds both the numbering window and the bucket counts.
    """
    cols = df.columns
    n_buckets = buckets or shuffle_partitions(df.sparkSession)
    # never null: a null check on one side of the join below would keep it from sharing the exchange
    bucket = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_buckets)).cast("int"), F.lit(0))
    distinct = df.distinct().withColumn("_bucket", bucket).repartition(n_buckets, "_bucket")
    order = [F.col(c).asc_nulls_first() for c in cols]
    numbered = distinct.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (F.col("_offset") + F.col("_rn") - 1 + F.lit(start)).cast("bigint").alias(id_col),
        *cols,
    )


def stored_ids(stored: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Rows just read from parquet files with ``id_col`` numbering them from ``start``.

    A row's number is its place in its file plus the rows of the files before,
    so nothing but one row per file travels between tasks, and a task that is
    re-run gives the same ids. The rows must be distinct already.
    """
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + F.col("_place") + F.lit(start)).cast("bigint")
    return placed.join(F.broadcast(offsets), "_file").select(number.alias(id_col), *stored.columns)


#: Names of the columns that ``row_hashes`` gives.
ROW_HASHES = ["_hash64", "_hash32"]


def row_hashes(columns: list[str]) -> list[Column]:
    """96 bits of two unrelated hashes that tell rows apart by ``columns``, NULLs and their places included.

    Among a billion different rows the chance that any two share them is about 1 in 100 billion.
    """
    # hashes pass over NULLs, so their places are hashed too
    content = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*content).alias(ROW_HASHES[0]), F.hash(*content).alias(ROW_HASHES[1])]


def each_once(df: DataFrame, *columns: str, near: list[str] | None = None) -> DataFrame:
    """``columns`` of the distinct rows of ``df``: rows equal in all columns, NULLs equal, count once.

    Only the columns asked for travel between tasks, with hashes that stand for
    the others, so a wide table takes little memory and shuffle. Without
    ``columns`` all are kept. ``near`` names those of them by which the rows are
    dealt to tasks, so that a later step by the same columns need not move them again.
    """
    if not columns:
        return df.distinct()
    rows = df.select(*columns, *row_hashes(df.columns))
    return (rows.repartition(*near) if near else rows).distinct().select(*columns)
