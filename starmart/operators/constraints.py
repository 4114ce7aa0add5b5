"""Key and NOT NULL constraints of the star tables.

Parquet tables do not enforce NOT NULL or primary keys, so the declarations
become DataFrame operators: a guard that fails the job on the first NULL in a
required column, a NULL-count report, and a duplicated-key audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the job when a row holds NULL in one of ``columns``.

    The guard is a filter, so column pruning cannot drop it even when a later
    step reads only some of the columns.
    """
    if not columns:
        return df
    guard = None
    for c in columns:
        msg = f"NULL in required column {table}.{c}"
        guard = (F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))) if guard is None
                 else guard.when(F.col(c).isNull(), F.raise_error(F.lit(msg))))
    return df.where(guard.otherwise(F.lit(True)))


def null_counts(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count (0 included).

    One pass over the table with a count_if per column, then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack}) AS (column_name, null_count)",
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"))


def duplicated_keys(df: DataFrame, key: str, table: str, render=None) -> DataFrame:
    """Key values held by two or more rows: table_name, key_value, occurrences.

    ``render`` turns the key column into its text form (default: a cast).
    The count is a partial aggregation, so a hot key never gathers its rows.
    """
    as_text = render if render is not None else (lambda c: c.cast("string"))
    return (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), as_text(F.col("_k")).alias("key_value"), "occurrences")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
