"""Merges of newer batches into stored one-row-per-key tables.

Parquet tables have no MERGE, so a merge writes a new version of the table:
stored rows whose key the batch lacks, plus the batch rows.  Each version is
a folder of its own; the newest one is the table.  Merging the same batch
again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.journal import materialize


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows without a batch row of the same key, plus all batch rows."""
    kept = stored.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def write_version(df: DataFrame, folder: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of the table kept in ``folder``; return it read back."""
    return materialize(df, f"{folder}/v{version:06d}")


def upsert(spark: SparkSession, stored: DataFrame, batch: DataFrame, key: str, folder: str) -> DataFrame:
    """Store ``stored`` as version 0, merge ``batch`` into it as version 1, return the merge."""
    v0 = write_version(stored, folder, 0)
    return write_version(merge_by_key(v0, batch, key), folder, 1)
