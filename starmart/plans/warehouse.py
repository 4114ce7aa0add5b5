"""A warehouse: one catalog database and the shared folder holding its files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmart.plans.catalog import qualified, register_tables
from starmart.session import new_database, run_dir


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    db: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty database in a fresh folder below the shared checkpoint folder."""
        root = run_dir(spark, label)
        db = new_database(spark, label, location=f"{root}/db")
        return cls(spark, db, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse that an earlier session stored in ``root``, under a database name of its own.

        Its files stay where they are when the new names are dropped.
        """
        db = new_database(spark, "opened", location=run_dir(spark, "opened"))
        register_tables(spark, db, f"{root}/db")
        return cls(spark, db, root)

    def table(self, name: str) -> str:
        return qualified(self.db, name)

    def read(self, name: str):
        """The stored table, re-listed so that appends from other sessions are seen."""
        self.spark.catalog.refreshTable(self.table(name))
        return self.spark.table(self.table(name))

    def pending(self, run_id: str, step: str) -> str:
        return f"{self.root}/pending/{run_id}/{step}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex[:16]
