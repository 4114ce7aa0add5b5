"""Journaled appends: each table append happens once, even across restarts.

An append first materializes its rows in a pending folder (which also runs
every NOT NULL guard), records ``started`` with the table's row count before
and the rows to add, appends from the pending folder, then records ``done``.
A restarted run settles a ``started`` step by the stored row count: equal to
before plus the rows means the append committed, equal to before means it did
not, anything else is an error.  So no table is appended twice and none is
left half appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.catalog import JOURNAL, OTHER_TABLES, qualified


def ensure_journal(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, JOURNAL)} ({OTHER_TABLES[JOURNAL]}) USING parquet")


def _text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def record(spark: SparkSession, db: str, run_id: str, step: str, state: str, before: int, rows: int) -> None:
    spark.sql(
        f"INSERT INTO {qualified(db, JOURNAL)} VALUES "
        f"({_text(run_id)}, {_text(step)}, {_text(state)}, {int(before)}, {int(rows)}, localtimestamp())"
    )


def steps(spark: SparkSession, db: str, run_id: str) -> dict[str, dict]:
    """Latest journal entry per step of a run."""
    ensure_journal(spark, db)
    spark.catalog.refreshTable(qualified(db, JOURNAL))
    rows = (
        spark.table(qualified(db, JOURNAL)).where(F.col("run_id") == run_id)
        .groupBy("step").agg(F.max(F.struct(F.col("state") == "done", "rows_before", "rows")).alias("s"))
        .collect()
    )
    return {
        r["step"]: {"done": r["s"][0], "rows_before": r["s"][1], "rows": r["s"][2]} for r in rows
    }


def row_count(spark: SparkSession, table: str) -> int:
    spark.catalog.refreshTable(table)
    return spark.table(table).count()


def settle(spark: SparkSession, db: str, run_id: str, step: str, table: str, entry: dict | None) -> bool:
    """True when ``step`` of ``run_id`` is committed, settling an interrupted one."""
    if entry is None:
        return False
    if entry["done"]:
        return True
    now = row_count(spark, table)
    if now == entry["rows_before"] + entry["rows"]:
        record(spark, db, run_id, step, "done", entry["rows_before"], entry["rows"])
        return True
    if now == entry["rows_before"]:
        return False
    raise RuntimeError(
        f"{table} holds {now} rows; expected {entry['rows_before']} or "
        f"{entry['rows_before'] + entry['rows']} after step {step} of run {run_id}"
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the rows are fixed and lineage is cut."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def replace_tables(
    spark: SparkSession,
    run_id: str,
    db: str,
    pending: Callable[[str], str],
    builders: dict[str, Callable[[], DataFrame]],
    arrange: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
) -> dict[str, int]:
    """Replace the rows of several tables, all or none of them being ready; return the new row counts.

    All new rows are materialized, and so checked, before the first table
    changes. From then on a run that stopped can be repeated with its run id:
    it goes on from the materialized rows, whatever state a table was left in.
    """
    done = steps(spark, db, run_id)
    if "replace:ready" not in done:
        for name, build in builders.items():
            materialize(build(), pending(name))
        record(spark, db, run_id, "replace:ready", "done", 0, 0)
    counts = {}
    for name in builders:
        rows = spark.read.parquet(pending(name))
        counts[name] = rows.count()
        if f"replace:{name}" not in done:
            arrange(name, rows).write.insertInto(qualified(db, name), overwrite=True)
            record(spark, db, run_id, f"replace:{name}", "done", 0, counts[name])
    return counts


def journaled_append(
    spark: SparkSession,
    db: str,
    run_id: str,
    step: str,
    table: str,
    rows: DataFrame,
    overwrite: bool = False,
) -> int:
    """Append (or overwrite with) materialized ``rows`` into ``table`` once; return the row count."""
    ensure_journal(spark, db)
    n = rows.count()
    before = 0 if overwrite else row_count(spark, table)
    record(spark, db, run_id, step, "started", before, n)
    rows.write.insertInto(table, overwrite=overwrite)
    record(spark, db, run_id, step, "done", before, n)
    return n
