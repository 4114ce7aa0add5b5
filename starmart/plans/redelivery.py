"""Log files that were delivered again with corrected content.

Staging rows do not tell which file they came from, so the loads also store a
digest of every row with its file (``staged_log_rows``). A redelivered file is
compared with what it gave before, and only the difference is applied: rows it
no longer holds leave staging, new ones enter it, and of the star schema only
plays, listeners and times that these rows touch are built again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.keys import dense_ids
from starmart.operators.star import build_time, build_users, distinct_songplays
from starmart.plans.catalog import ORIGINS, QUARANTINE_LINES, arranged, bucket_count, conform, create_staging
from starmart.plans.journal import materialize, record, replace_tables, steps
from starmart.plans.loads import next_songplay_id, row_digest, row_origins
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw_json import bad_lines, classify_log_lines, good_rows

#: Copies of one row that are written from one array.
COPIES = 10_000
#: Each star table that log rows feed: its key, and the staging column the key comes from.
TOUCHED = {"songplays": ("start_time", "ts"), "users": ("user_id", "userId"), "time": ("start_time", "ts")}


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _repeated(rows: DataFrame) -> DataFrame:
    """Every row as often as its column ``copies`` says."""
    runs = rows.where("copies > 0").withColumn("_run", F.explode(F.sequence(F.lit(0), F.expr(f"(copies - 1) div {COPIES}"))))
    return runs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(COPIES), F.col("copies") - F.col("_run") * COPIES)))).drop(
        "copies", "_run", "_copy"
    )


def _changed_rows(wh: Warehouse, run: str, classified: DataFrame, files: DataFrame) -> DataFrame:
    """The different staging rows that become more or fewer: their columns, ``row_digest``, ``gained`` and ``copies``.

    ``copies`` counts the rows to add of a gained one, and those that stay of any other.
    """
    columns = schemas.STAGING_EVENTS.names
    before = wh.read(ORIGINS).join(files, "file_path", "left_semi").groupBy("row_digest").agg(F.count("*").alias("old"))
    fresh = good_rows(classified, schemas.STAGING_EVENTS).groupBy(*columns).agg(F.count("*").alias("new")).withColumn("row_digest", row_digest())
    change = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    compared = materialize(fresh.join(before, "row_digest", "full").withColumn("change", change).where("change != 0"), wh.pending(run, "compared"))
    fewer = compared.where("change < 0").select("row_digest", "change")
    stored = wh.read("staging_events").withColumn("row_digest", row_digest()).join(fewer.select("row_digest"), "row_digest", "left_semi")
    left = stored.groupBy("row_digest", *columns).agg(F.count("*").alias("n")).join(fewer, "row_digest")
    return left.select(*columns, "row_digest", F.lit(False).alias("gained"), F.greatest(F.col("n") + F.col("change"), F.lit(0)).alias("copies")).unionByName(
        compared.where("change > 0").select(*columns, "row_digest", F.lit(True).alias("gained"), F.col("change").alias("copies"))
    )


def _mended(wh: Warehouse, run: str, name: str, changed: DataFrame) -> DataFrame:
    """A star table after its log rows changed; rows that are still supported stay as they are."""
    spark, (key, source) = wh.spark, TOUCHED[name]
    keys = changed.select(F.col(source).alias("_key")).distinct()
    events = spark.read.parquet(wh.pending(run, "staging_events"))
    events = events.join(keys, events[source].eqNullSafe(keys["_key"]), "left_semi")
    layout = schemas.STAR_TABLES[name]
    if name == "songplays":
        layout = type(layout)(layout.fields[1:])
        built = distinct_songplays(events, wh.read("staging_songs"))
    else:
        built = {"users": build_users, "time": build_time}[name](events)
    built = materialize(conform(built, layout), wh.pending(run, f"built_{name}"))
    stored = wh.read(name)
    added = materialize(built.subtract(stored.select(*layout.names)), wh.pending(run, f"added_{name}"))
    gone = stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_semi").select(*layout.names).subtract(built)
    if name == "songplays":
        added = conform(dense_ids(added, "songplay_id", start=next_songplay_id(wh)), schemas.SONGPLAYS)
    return stored.join(gone, _same(stored, gone, layout.names), "left_anti").unionByName(added)


def reload_log_files(wh: Warehouse, lines: DataFrame, files: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Replace what earlier versions of log files gave by what their new ``lines`` give.

    ``files`` (file_path) names the redelivered files, which matters for files
    that are empty now; files of ``lines`` count in any case, and one that was
    never loaded is simply added. Staging and the quarantine end as if only the
    latest versions had been loaded; songplays, users and time follow, as their
    builders would give them. Remaining plays keep their ids and new ones get
    ids after the largest stored one. Delivering the same content again changes
    nothing. All new rows are stored, and so checked, before the first table
    changes; a run that stopped can be repeated with its ``run_id``.

    Rows that were put into staging without a file, from records already in
    columns, belong to no file and stay.

    Returns one row per table: table_name, rows_removed, rows_added, rows_after.
    """
    spark, run = wh.spark, run_id or wh.new_run_id()
    create_staging(spark, wh.db)
    tables = ["staging_events", *TOUCHED]
    if "replace:ready" not in steps(spark, wh.db, run):
        classified = materialize(classify_log_lines(lines), wh.pending(run, "log_lines"))
        paths = classified.select("file_path")
        paths = materialize((paths if files is None else paths.unionByName(files.select("file_path"))).distinct(), wh.pending(run, "files"))
        materialize(_changed_rows(wh, run, classified, paths), wh.pending(run, "changed"))
        for name in tables:
            record(spark, wh.db, run, f"reload:{name}", "started", wh.read(name).count(), 0)

    def pending(name: str) -> DataFrame:
        return spark.read.parquet(wh.pending(run, name))

    def staging() -> DataFrame:
        changed, stored = pending("changed"), wh.read("staging_events")
        fewer = changed.where("not gained").select("row_digest")
        same = stored.withColumn("row_digest", row_digest()).join(fewer, "row_digest", "left_anti")
        return same.select(*stored.columns).unionByName(_repeated(changed.select(*stored.columns, "copies")))

    def other_files(name: str) -> DataFrame:
        return wh.read(name).join(pending("files"), "file_path", "left_anti")

    builders = {
        "staging_events": staging,
        QUARANTINE_LINES: lambda: other_files(QUARANTINE_LINES).unionByName(bad_lines(pending("log_lines"))),
        ORIGINS: lambda: other_files(ORIGINS).unionByName(row_origins(pending("log_lines"))),
        **{name: lambda name=name: _mended(wh, run, name, pending("changed")) for name in TOUCHED},
    }
    buckets = bucket_count(spark, wh.db)
    after = replace_tables(spark, run, wh.db, lambda name: wh.pending(run, name), builders, lambda name, rows: arranged(name, rows, buckets))
    done = steps(spark, wh.db, run)
    added = {name: pending(f"added_{name}").count() for name in TOUCHED}
    added["staging_events"] = pending("changed").where("gained").agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    report = [(n, done[f"reload:{n}"]["rows_before"] + added[n] - after[n], added[n], after[n]) for n in tables]
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_added bigint, rows_after bigint")
