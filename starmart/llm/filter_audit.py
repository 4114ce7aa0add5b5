"""What each quality filter removes from a corpus, in every order of the filters.

A document fails filter

* ``A`` with fewer than 200 words,
* ``B`` if fewer than half of its words differ,
* ``C`` if more than 3% of its characters are capitals from A to Z,
* ``D`` if it holds one of the signs #$%&*|,
* ``E`` if a document with a smaller id has the same text.

The sum and the number of cells of a document's row in the document-term matrix
decide A and B. Documents are counted by the filters they fail; all orders are
worked out from these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (doc_id, text, lang) counted by what they fail: part, fails, good, toxic, documents.

    ``part`` is the language, empty if null; ``fails`` the letters of the
    failed filters; ``good`` and ``toxic`` tell what ``labels`` (doc_id,
    quality, toxic) says of them. Null texts count as empty. Of rows that share
    an id and a text, and of rows without an id, one may count as the first.
    """
    text = F.coalesce("text", F.lit(""))
    flagged = docs.select(
        "doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).alias("c"), text.rlike("[#$%&*|]").alias("d"),
    )
    fails = F.concat(*[F.when(condition, F.lit(letter)).otherwise("") for letter, condition in {
        "A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"), "C": F.col("c"), "D": F.col("d"),
    }.items()])
    kinds = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    told = row_totals(term_matrix(flagged)).withColumn("fails", fails).join(kinds, "doc_id", "left").na.fill(False, ["good", "toxic"])

    # rows with one text differ in few ways, so no text is too frequent for the window
    alike = told.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    in_order = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(in_order) == 1, 1).otherwise(0)
    split = alike.withColumn("first", first).select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("first").cast("long").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("first")).alias("n")),
    )).alias("of"))
    return split.groupBy("part", "of.fails", "good", "toxic").agg(F.sum("of.n").alias("documents"))


def audit_filters(failed: DataFrame) -> DataFrame:
    """Removals by part, filter order and step, from documents counted by the filters they fail.

    ``kept`` remain after the step and ``removed`` go in it; ``redundant`` fail
    its filter but are gone already, ``unique_fails`` fail no other; ``good_lost``
    and ``toxic_lost`` are the removed ones labelled so. ``shapley`` sums what
    the filter removes over all orders: of a document that fails k filters,
    each is the first in one k-th of the orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = failed.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    facts = steps.selectExpr(
        "*", "contains(fails, substring(filter_order, step, 1)) as failing",
        "translate(fails, left(filter_order, step - 1), '') = fails as still_there",
    )

    def total(condition: str, of: str = "documents"):
        return F.coalesce(F.sum(F.expr(f"case when {condition} then {of} end")), F.lit(0)).cast("long")

    return facts.groupBy("part", "filter_order", "step").agg(
        total("still_there and not failing").alias("kept"),
        total("still_there and failing").alias("removed"),
        total("failing and not still_there").alias("redundant"),
        total("failing and length(fails) = 1").alias("unique_fails"),
        total("still_there and failing and good").alias("good_lost"),
        total("still_there and failing and toxic").alias("toxic_lost"),
        total("failing", f"documents * {len(orders)} div length(fails)").alias("shapley"),
    )


def filter_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit_filters(failed_filters(docs, labels))
