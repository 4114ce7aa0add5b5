"""Session-level helpers: where jobs keep their tables and state.

Jobs that store tables, checkpoints or streaming state put them below the
shared folder named by ``spark.checkpoint.dir``, so that every executor sees
them and a lost executor never loses committed work.  Each run takes a fresh
sub-folder of its own.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{shared_dir(spark)}/starmart/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str, location: str | None = None) -> str:
    """Create a fresh database with its own location and return its name."""
    name = re.sub(r"[^a-z0-9_]", "_", f"{label}_{uuid.uuid4().hex[:10]}".lower())
    where = location or run_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, the default fan-out of keyed work."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
