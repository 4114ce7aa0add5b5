"""Exact duplicates, found through a persistent index of text digests.

The index is a table with one row for each different text seen so far,
bucketed and sorted by the text's digest. A new batch is joined to it bucket by
bucket, so only the batch's digests move, never the index or the texts; digests
that the index lacks are appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_database, run_dir, shuffle_partitions

#: A text in more than one of this many rows is handled apart, so there are never more such texts than this.
HOT_SHARE = 1000


def one_spaced(text: Column) -> Column:
    """A text with every run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    """The 32 bytes of the text's SHA-256 digest."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """The stored table ``name`` of (digest, keep_id), in ``buckets`` buckets."""

    spark: SparkSession
    name: str
    buckets: int

    @classmethod
    def create(cls, spark: SparkSession, buckets: int | None = None) -> DigestIndex:
        """An empty index in a database of its own, below the folder that all executors share."""
        index = cls(spark, f"{new_database(spark, 'digests')}.seen", buckets or shuffle_partitions(spark))
        spark.sql(
            f"CREATE TABLE {index.name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {index.buckets} BUCKETS"
        )
        return index

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, texts: DataFrame) -> None:
        """Add those of ``texts`` (digest, keep_id; one row a digest) that the index lacks."""
        in_buckets = texts.select("digest", "keep_id").repartition(self.buckets, "digest")
        in_buckets.join(self.read().hint("merge"), "digest", "left_anti").write.insertInto(self.name)


def match_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Match a batch of documents (doc_id, text) with the index and each other, and add its new texts.

    Texts are equal if only the white space between their words differs. A
    text new to the index stays with the batch's smallest doc_id; one that it
    holds stays with the row that brought it in.

    Returns one row per document: ``doc_id``, ``digest``, ``keep_id`` (the
    doc_id of the row that stays), ``group_size`` (equal texts in the batch)
    and ``kept``. Null and empty texts equal each other. Of rows that share
    doc_id and text one is kept. A null doc_id comes after all others.
    Matching a batch again gives the same rows and adds nothing.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "digests")
    digests = docs.select("doc_id", sha256(one_spaced(F.col("text"))).alias("digest"), F.monotonically_increasing_id().alias("place"))
    digests.write.parquet(f"{folder}/batch")
    batch = spark.read.parquet(f"{folder}/batch")

    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place")
    batch.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("group_size")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts").select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.place").alias("first"))
    index.append(texts)

    known = texts.withColumnRenamed("keep_id", "own_id").repartition(index.buckets, "digest").join(index.read().hint("merge"), "digest")
    known.where("group_size > 1 or not own_id <=> keep_id").drop("own_id").write.parquet(f"{folder}/known")
    return _tell_rows(batch, spark.read.parquet(f"{folder}/known")).select(
        "doc_id", "digest",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.expr("group_size is null or first = place and keep_id <=> doc_id").alias("kept"),
    )


def _tell_rows(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Join each row of the batch to what is known of its text, if anything is.

    The rows of very frequent texts stay where they are; those few texts go to them.
    """
    least = batch.count() // HOT_SHARE
    hot = F.broadcast(known.where(F.col("group_size") > least))
    others = batch.join(hot.select("digest"), "digest", "left_anti")
    return batch.join(hot, "digest").unionByName(others.join(known.where(F.col("group_size") <= least), "digest", "left"))


def new_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents, with all their columns, whose text neither the index nor an earlier row holds."""
    kept = match_duplicates(docs, index).where("kept").select("doc_id", "digest")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), sha256(one_spaced(F.col("text"))).alias("key"))
    of_kept = keyed.join(kept, F.expr("id <=> doc_id and key = digest"), "left_semi")
    return of_kept.dropDuplicates(["id", "key"]).select("row.*")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Which row stays for each document's text, matched through a new index."""
    matched = match_duplicates(docs, DigestIndex.create(docs.sparkSession))
    return matched.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
