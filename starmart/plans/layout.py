"""Physical layouts of the star tables.

* Bucketed: ``songplays`` and ``users`` hashed by ``user_id`` into the same
  number of buckets, each sorted, so their join reads matching buckets side
  by side with no exchange.
* Sorted: each table range-partitioned and sorted by its key, so files hold
  disjoint key ranges and parquet min/max statistics let range reads skip
  whole files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.catalog import qualified
from starmart.session import shuffle_partitions


def write_bucketed(df: DataFrame, db: str, name: str, key: str, buckets: int, sort_key: str) -> str:
    """Store ``df`` as a managed table bucketed by ``key``, each bucket one file sorted by ``sort_key``.

    Rows are dealt to tasks as they are to buckets, so a task writes whole buckets.
    """
    table = qualified(db, name)
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(sort_key).format("parquet").saveAsTable(table)
    return table


def write_sorted(df: DataFrame, db: str, name: str, key: str, partitions: int | None = None) -> str:
    """Store ``df`` as a managed table in ``key`` order with disjoint key ranges per file."""
    n = partitions or shuffle_partitions(df.sparkSession)
    table = qualified(db, name)
    (df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
       .write.mode("overwrite").format("parquet").saveAsTable(table))
    return table


def bucketed_join(spark: SparkSession, songplays_table: str, users_table: str) -> DataFrame:
    """Fact rows joined to users on user_id, counted per users.level.

    Matching buckets are merged where they lie; without the hint users would be copied to all tasks.
    """
    sp = spark.table(songplays_table).select("user_id")
    us = spark.table(users_table).select("user_id", "level")
    return sp.join(us.hint("merge"), "user_id").groupBy("level").agg(F.count(F.lit(1)).alias("plays"))
