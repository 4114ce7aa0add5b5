"""Incremental log loads: each log file is loaded into staging exactly once.

A registry table records every loaded file with its good rows and bad lines.
A run selects the files not in the registry, classifies their lines into a
pending folder, and then appends staging rows, quarantined lines and registry
entries through the journal.  A run that stopped after planning is finished
by the next run before it plans its own files, so however runs are split or
restarted, staging ends equal to one load over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.catalog import ORIGINS, QUARANTINE_LINES, create_staging
from starmart.plans.journal import JOURNAL, record, ensure_journal, journaled_append, materialize, settle, steps
from starmart.plans.loads import row_origins
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw_json import GOOD, PARSE, TYPE, bad_lines, classify_log_lines, good_rows

REGISTRY = "loaded_log_files"
_PLAN = "inc:plan"
_STEPS = [("inc:staging_events", "staging_events"), ("inc:quarantine", QUARANTINE_LINES),
          ("inc:origins", ORIGINS), ("inc:registry", REGISTRY)]


def _ensure(wh: Warehouse) -> None:
    create_staging(wh.spark, wh.db)
    ensure_journal(wh.spark, wh.db)
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table(REGISTRY)} "
        "(file_path string, good_rows bigint, bad_lines bigint, run_id string) USING parquet"
    )


def _finish(wh: Warehouse, run: str) -> None:
    spark = wh.spark
    classified = spark.read.parquet(wh.pending(run, "classified"))
    per_file = classified.groupBy("file_path").agg(
        F.count_if(F.col("outcome") == GOOD).alias("good_rows"),
        F.count_if(F.col("outcome").isin(PARSE, TYPE)).alias("bad_lines"),
    ).select("file_path", "good_rows", "bad_lines", F.lit(run).alias("run_id"))
    parts = {
        "inc:staging_events": good_rows(classified, schemas.STAGING_EVENTS),
        "inc:quarantine": bad_lines(classified),
        "inc:origins": row_origins(classified),
        "inc:registry": per_file,
    }
    done = steps(spark, wh.db, run)
    for step, table in _STEPS:
        if not settle(spark, wh.db, run, step, wh.table(table), done.get(step)):
            journaled_append(spark, wh.db, run, step, wh.table(table), parts[step])


def _unfinished_runs(wh: Warehouse) -> list[str]:
    j = wh.read(JOURNAL)
    planned = j.where((F.col("step") == _PLAN) & (F.col("state") == "done")).select("run_id").distinct()
    finished = j.where((F.col("step") == "inc:registry") & (F.col("state") == "done")).select("run_id").distinct()
    return sorted(r[0] for r in planned.join(finished, "run_id", "left_anti").collect())


def incremental_log_load(wh: Warehouse, lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Load the log files not loaded before; one row per file loaded in this run."""
    spark = wh.spark
    _ensure(wh)
    for earlier in _unfinished_runs(wh):
        _finish(wh, earlier)
    run = run_id or wh.new_run_id()
    seen = wh.read(REGISTRY).select("file_path")
    fresh = lines.join(seen, "file_path", "left_anti")
    materialize(classify_log_lines(fresh), wh.pending(run, "classified"))
    record(spark, wh.db, run, _PLAN, "done", 0, 0)
    _finish(wh, run)
    return wh.read(REGISTRY).where(F.col("run_id") == run).select("file_path", "good_rows", "bad_lines")
