"""Readers of the source tables.

The activity log and the song catalog arrive as parquet tables with the
types a JSON reader gives; raw log lines and raw song files arrive as text
tables.  Each lives at ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

LOG_EVENTS = T.StructType([
    T.StructField("file_path", S),
    T.StructField("artist", S),
    T.StructField("auth", S),
    T.StructField("firstName", S),
    T.StructField("gender", S),
    T.StructField("itemInSession", L),
    T.StructField("lastName", S),
    T.StructField("length", D),
    T.StructField("level", S),
    T.StructField("location", S),
    T.StructField("method", S),
    T.StructField("page", S),
    T.StructField("registration", D),
    T.StructField("sessionId", L),
    T.StructField("song", S),
    T.StructField("status", L),
    T.StructField("ts", L),
    T.StructField("userAgent", S),
    T.StructField("userId", S),
])

SONG_CATALOG = T.StructType([
    T.StructField("file_path", S),
    T.StructField("num_songs", L),
    T.StructField("artist_id", S),
    T.StructField("artist_latitude", D),
    T.StructField("artist_longitude", D),
    T.StructField("artist_location", S),
    T.StructField("artist_name", S),
    T.StructField("song_id", S),
    T.StructField("title", S),
    T.StructField("duration", D),
    T.StructField("year", L),
])

LOG_LINES = T.StructType([
    T.StructField("file_path", S),
    T.StructField("line_no", L),
    T.StructField("line", S),
])

SONG_FILES = T.StructType([
    T.StructField("file_path", S),
    T.StructField("body", S),
])

SOURCES = {
    "log_events": LOG_EVENTS,
    "song_catalog": SONG_CATALOG,
    "log_lines": LOG_LINES,
    "song_files": SONG_FILES,
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give an input with fewer partitions than cores one partition per core.

    Large tables arrive in many files and row groups and are left as they
    are; a raw table stored in one row group would otherwise keep its heavy
    per-record parsing on one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with its declared schema (no inference)."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(source_dir, name))


def log_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "log_events")


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "song_catalog")


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "log_lines")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "song_files")
