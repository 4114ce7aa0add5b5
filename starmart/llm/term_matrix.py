"""A sparse document-term matrix in shards of compressed sparse rows.

Each task turns its documents into shards whose columns are numbered within the
shard, with a list of what each column stands for in the dictionary of all
shards. A word's number there is its 64-bit hash, so no shard has to wait for
the dictionary, and only the vocabularies of shards are shuffled to build it: the
most frequent word counts once a shard.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.hashing import utf8
from starmart.session import run_dir

#: Words after which a shard is complete; texts are never parted.
SHARD_WORDS = 500_000


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def sparse_rows(columns: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed sparse rows of texts given as column numbers, text after text: row ends, columns and counts."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    cells, counts = np.unique((row << 32) | columns, return_counts=True)
    return np.cumsum(np.bincount(cells >> 32, minlength=len(sizes))), cells & 0xFFFFFFFF, counts


class TermMatrix(NamedTuple):
    """The stored matrix.

    ``shards`` holds ``documents`` (one struct a row of the matrix), ``ends``
    (where each row's cells end), ``columns`` and ``counts`` (of each cell) and
    ``terms`` (what each column stands for); ``dictionary`` gives the ``word`` of
    every ``term``. Should two words share a hash, it has both, and they remain
    columns of their own.
    """

    shards: DataFrame
    dictionary: DataFrame


def term_matrix(docs: DataFrame, text: str = "text") -> TermMatrix:
    """The words of all documents, counted: runs without ASCII white space, upper and lower case apart.

    The other columns, whatever their names, are kept in ``documents``. A null
    or empty text is an empty row; repeated rows are rows of their own.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "term_matrix")
    document = T.StructType([f for f in docs.schema if f.name != text])
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in document.names]).alias("document"), F.col(f"`{text}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, columns, sizes, documents = Numbers(), array("q"), [], []

        def shard() -> pa.RecordBatch:
            ends, terms, counts = sparse_rows(np.frombuffer(columns, np.int64), np.array(sizes))
            whole = pa.concat_arrays(documents)
            cells = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (ends, terms, counts)]
            words = pa.array([[w.decode() for w in numbers]], pa.list_(pa.string()))
            rows = pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole)
            return pa.RecordBatch.from_arrays([rows, *cells, words], ["documents", "ends", "columns", "counts", "words"])

        for batch in batches:
            first = 0
            for i, value in enumerate(batch.column(1)):
                before = len(columns)
                columns.extend(map(numbers.__getitem__, utf8(value.as_py(), lower=False).split()))
                sizes.append(len(columns) - before)
                if len(columns) >= SHARD_WORDS:
                    documents.append(batch.column(0).slice(first, i + 1 - first))
                    yield shard()
                    numbers, columns, sizes, documents, first = Numbers(), array("q"), [], [], i + 1
            documents.append(batch.column(0).slice(first))
        if sizes:
            yield shard()

    cells = [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("ends", "columns", "counts")]
    of_shard = T.StructType([T.StructField("documents", T.ArrayType(document)), *cells, T.StructField("words", T.ArrayType(T.StringType()))])
    terms = F.transform("words", lambda word: F.xxhash64(word)).alias("terms")
    packed.mapInArrow(count, of_shard).select("*", terms).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    words = shards.select(F.explode(F.arrays_zip("terms", "words")).alias("of")).select("of.terms", "of.words").toDF("term", "word")
    words.distinct().write.parquet(f"{folder}/dictionary")
    return TermMatrix(shards.drop("words"), spark.read.parquet(f"{folder}/dictionary"))


def row_totals(matrix: TermMatrix) -> DataFrame:
    """For each row of the matrix its document's columns, ``n_words`` (the row's sum) and ``n_distinct`` (its cells)."""
    document = matrix.shards.schema["documents"].dataType.elementType

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, ends, counts in zip(*batch.columns):
                ends = np.concatenate([[0], ends.values.to_numpy()])
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([documents.values, pa.array(np.diff(sums[ends])), pa.array(np.diff(ends))], ["document", "n_words", "n_distinct"])

    found = matrix.shards.select("documents", "ends", "counts").mapInArrow(add_up, T.StructType().add("document", document).add("n_words", "long").add("n_distinct", "long"))
    return found.select("document.*", "n_words", "n_distinct")
