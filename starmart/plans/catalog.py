"""Table lifecycle in a Spark catalog database.

Star tables are managed parquet tables, so dropping one removes its files and
old rows never come back.  ``songplays`` and ``users`` are bucketed by
``user_id`` with the same bucket count, which lets the join between them run
without an exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas

DEFAULT_BUCKETS = 64
STORED_AS = "USING parquet OPTIONS (compression 'zstd')"
LAYOUT = "table_layout"
QUARANTINE_LINES = "quarantine_log_lines"
QUARANTINE_FILES = "quarantine_song_files"
ORIGINS = "staged_log_rows"
JOURNAL = "load_journal"

# What a warehouse stores besides the staging and star tables.
OTHER_TABLES = {
    QUARANTINE_LINES: "file_path string, line_no bigint, line string, reason string",
    QUARANTINE_FILES: "file_path string, body string, reason string",
    ORIGINS: "file_path string, row_digest binary",
    JOURNAL: "run_id string, step string, state string, rows_before bigint, rows bigint, at timestamp_ntz",
    LAYOUT: "buckets int, at timestamp_ntz",
}


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def _layout_clause(name: str, buckets: int) -> str:
    if name in schemas.DISTRIBUTION_KEYS:
        key = schemas.DISTRIBUTION_KEYS[name]
        sort = schemas.SORT_KEYS[name]
        return f" CLUSTERED BY (`{key}`) SORTED BY (`{sort}`) INTO {buckets} BUCKETS"
    return ""


def create_tables(
    spark: SparkSession, db: str, staging: bool = False, buckets: int = DEFAULT_BUCKETS
) -> list[str]:
    """Create the five star tables, and the staging tables with ``staging``, if missing."""
    made = []
    tables = dict(schemas.STAR_TABLES)
    if staging:
        tables = {**schemas.STAGING_TABLES, **tables}
    for name, schema in tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} ({schemas.ddl(schema)}) {STORED_AS}"
            + _layout_clause(name, buckets)
        )
        made.append(name)
    # kept with the tables, so that a session without this catalog can open them
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, LAYOUT)} ({OTHER_TABLES[LAYOUT]}) USING parquet")
    spark.sql(f"INSERT INTO {qualified(db, LAYOUT)} VALUES ({int(buckets)}, localtimestamp())")
    return made


def arranged(name: str, rows: DataFrame, buckets: int) -> DataFrame:
    """Rows about to be stored in a star table, dealt by its buckets so that each task writes few files.

    A bucket too large for one task is split among several.
    """
    if name not in schemas.DISTRIBUTION_KEYS:
        return rows
    return rows.hint("rebalance", buckets, F.col(schemas.DISTRIBUTION_KEYS[name]))


def create_staging(spark: SparkSession, db: str) -> None:
    """Create the staging tables, the origins of their rows and the quarantines if missing (a first run needs them)."""
    for name, schema in schemas.STAGING_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} ({schemas.ddl(schema)}) {STORED_AS}")
    for name in (QUARANTINE_LINES, QUARANTINE_FILES, ORIGINS):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} ({OTHER_TABLES[name]}) {STORED_AS}")


def register_tables(spark: SparkSession, db: str, folder: str) -> None:
    """Make the tables stored in ``folder`` by another session readable and writable in database ``db``."""
    layouts = spark.read.schema(OTHER_TABLES[LAYOUT]).parquet(f"{folder}/{LAYOUT}")
    buckets = layouts.agg(F.max_by("buckets", "at")).first()[0]
    tables = {n: (schemas.ddl(s), _layout_clause(n, buckets)) for n, s in (schemas.STAGING_TABLES | schemas.STAR_TABLES).items()}
    for name, columns in OTHER_TABLES.items():
        tables[name] = columns, ""
    for name, (columns, layout) in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} ({columns}) {STORED_AS}{layout} LOCATION '{folder}/{name}'")


def bucket_count(spark: SparkSession, db: str) -> int:
    """The number of buckets of the distributed star tables."""
    return spark.table(qualified(db, LAYOUT)).agg(F.max_by("buckets", "at")).first()[0]


def drop_tables(spark: SparkSession, db: str, staging: bool = False) -> list[str]:
    """Drop the star tables, and the staging tables with ``staging``, if present."""
    names = list(schemas.STAR_TABLES)
    if staging:
        names = list(schemas.STAGING_TABLES) + names
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, name)}")
    if staging:  # they tell of staging rows that are gone
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, ORIGINS)}")
    return names


def reset_schema(
    spark: SparkSession, db: str, staging: bool = False, buckets: int = DEFAULT_BUCKETS
) -> list[str]:
    """Drop and re-create the star tables empty; the staging tables too with ``staging``."""
    drop_tables(spark, db, staging)
    made = create_tables(spark, db, staging, buckets)
    if staging:
        create_staging(spark, db)
    return made


def table_counts(spark: SparkSession, db: str, names: list[str]) -> DataFrame:
    """One row per table: table_name, row_count, read from the stored tables."""
    frames = [
        spark.table(qualified(db, n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast each column to the target field, position by position (assignment casts)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns cannot fill {len(schema.fields)} fields")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
