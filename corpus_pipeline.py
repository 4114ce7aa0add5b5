"""From raw documents to token ids: a corpus pipeline of five stages.

Each stage is a function of (spark, docs, source_dir) and works on what the one
before it kept; results are stored in between, so a lost executor costs no more
than the stage at hand. All stages but the last return the columns of
``documents``. Null and empty texts pass all stages; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.bpe import decode_ids, encode_texts
from starmart.llm.decontamination import find_benchmark_items
from starmart.llm.jobs import table, tokenizer_file
from starmart.llm.secrets import redact_secrets
from starmart.llm.shingle_join import one_of_each_group
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.session import run_dir

#: Rows that travel to Python workers at once. The operators work on no more than that together.
BATCH = 500


def send_few_texts(spark: SparkSession) -> None:
    """Make the session send texts to Python in small batches, so that long ones do not fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    send_few_texts(spark)
    model = train_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return score_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    send_few_texts(spark)
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    send_few_texts(spark)
    found = find_benchmark_items(docs, table(spark, source_dir, "benchmark"), found="_leaks")
    return found.where("size(_leaks) = 0").drop("_leaks")


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep all documents, with their secrets replaced."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add token ids, and the text decoded from them as what a model will see.

    The ids are stored before they are decoded: done in one pass, both steps would
    hold a tokenizer in Python workers of their own at the same time.
    """
    send_few_texts(spark)
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = run_dir(spark, "encoded")
    encode_texts(docs, path).write.parquet(encoded)
    return decode_ids(spark.read.parquet(encoded), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored below the checkpoint folder that all executors share."""
    docs = table(spark, source_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
