"""Ranked lexical search over an index that is stratified by document length.

A term's part in a document's score depends on how often it stands there (tf)
and on the document's normaliser m, which follows from its length. The index
therefore lies in order of m. A shard holds documents of one m, or of a few
neighbouring ones, and its postings are grouped by term, m and tf, so each
group's impact is computed once, whatever the number of its documents.

The index has a row for each term of a shard, so a search reads only the rows
of its queries' terms. The largest impact of each term bounds what a shard can
add to a query. Each query first visits the shard with its highest bound. The
scores found there tell which of the other shards need no visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import utf8
from starmart.llm.term_matrix import Numbers
from starmart.session import run_dir

#: For each byte of a lower-cased text the same byte, or a space if it parts terms. Terms consist of digits, letters and all signs outside ASCII.
PARTED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Terms that a task puts in order of m at a time, and that a shard of them holds.
SORTED_TERMS, SHARD_TERMS = 2_000_000, 500_000
#: Queries that are answered together.
BLOCK = 5_000

#: A row holds a term's groups: their m, tf, number of documents, and these documents' places in the shard. The row with
#: an empty term lists the shard's documents instead.
ROW = "shard long, term string, n_terms long, doc_ids array<long>, m array<long>, tf array<long>, n_documents array<long>, postings array<int>"


def terms_of(text: str | None) -> list[bytes]:
    return utf8(text).translate(PARTED).split()


def impacts(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document with normaliser m that holds it tf times."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class LexicalIndex(NamedTuple):
    """The stored rows, the number of documents with a term, and that of all their terms."""

    rows: DataFrame
    n_documents: int
    n_terms: int


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between neighbouring edges as a list each, with an empty list before them."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], edges]), pa.int32()), pa.array(values))


def _shard(number: int, doc_ids: list, m: np.ndarray, terms: list[np.ndarray], words: pa.Array) -> pa.RecordBatch:
    """The rows of one shard of documents, their terms given as places in ``words``."""
    sizes = np.array([len(t) for t in terms])
    cells, tf = np.unique((np.concatenate(terms).astype(np.int64) << 32) | np.repeat(np.arange(len(terms)), sizes), return_counts=True)
    term, doc = cells >> 32, cells & 0xFFFFFFFF
    m = m[doc]
    order = np.lexsort((tf, m, term))
    term, doc, m, tf = term[order], doc[order], m[order], tf[order]
    group = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(m) != 0) | (np.diff(tf) != 0)]))
    first = np.flatnonzero(np.concatenate([[True], np.diff(term[group]) != 0]))
    group_edges, posting_edges = np.append(first, len(group)), np.append(group[first], len(doc))
    rows = len(first)
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(np.full(rows + 1, number)), "term": pa.concat_arrays([pa.array([""]), words.take(pa.array(term[group][first]))]),
        "n_terms": pa.array([int(sizes.sum())] + [0] * rows, pa.int64()), "doc_ids": pa.array([doc_ids] + [None] * rows, pa.list_(pa.int64())),
        "m": _lists(m[group], group_edges), "tf": _lists(tf[group], group_edges), "n_documents": _lists(np.diff(np.append(group, len(doc))), group_edges),
        "postings": _lists(doc.astype(np.int32), posting_edges),
    })


def build_index(docs: DataFrame, folder: str) -> LexicalIndex:
    """Index all documents (doc_id, text) in ``folder``, which must not exist yet.

    Null and empty texts, and those without a term, are left out, as no query
    can find them. Repeated rows are indexed as often as they stand there.
    """
    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [n for text in batch.column(0) if (n := len(terms_of(text.as_py())))]
            yield pa.RecordBatch.from_pydict({"documents": pa.array([len(sizes)], pa.int64()), "terms": pa.array([sum(sizes)], pa.int64())})

    sizes = docs.select("text").mapInArrow(size, "documents long, terms long")
    n_documents, n_terms = sizes.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in sizes.columns]).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, doc_ids, terms, held = Numbers(), [], [], 0
        following = count(TaskContext.get().partitionId() << 32)

        def shards() -> Iterator[pa.RecordBatch]:
            m = np.array([50 + 50 * len(t) * n_documents // n_terms for t in terms])
            order, words = np.argsort(m, kind="stable"), pa.array([w.decode() for w in numbers])
            full = np.cumsum([len(terms[i]) for i in order]) // SHARD_TERMS
            for part in np.split(order, np.flatnonzero(np.diff(full)) + 1):
                yield _shard(next(following), [doc_ids[i] for i in part], m[part], [terms[i] for i in part], words)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                if found := terms_of(text.as_py()):
                    doc_ids.append(doc_id.as_py())
                    terms.append(np.array([*map(numbers.__getitem__, found)], np.int32))
                    held += len(found)
                if held >= SORTED_TERMS:
                    yield from shards()
                    numbers, doc_ids, terms, held = Numbers(), [], [], 0
        if terms:
            yield from shards()

    docs.select("doc_id", "text").mapInArrow(index, ROW).write.parquet(folder)
    return open_index(docs.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> LexicalIndex:
    """An index that an earlier run has built."""
    rows = spark.read.schema(ROW).parquet(folder)
    sums = rows.where("term = ''").agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0)))
    return LexicalIndex(rows, *sums.first())


class Queries:
    """Some queries and the weights of their terms, as every task needs them."""

    def __init__(self, texts: list[str | None]):
        numbers = Numbers()
        self.terms = [np.array(sorted({numbers[t] for t in terms_of(text)}), np.int64) for text in texts]
        self.words = [w.decode() for w in numbers]
        self.weights = np.zeros(len(self.words), np.int64)

    def weigh(self, n_documents: int, holding: dict[int, int]) -> None:
        """Set each term's weight from the number of documents that hold it."""
        self.weights = np.array([
            math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.words))
        ], np.int64)


class Shard:
    """What some queries need of a shard: its documents, and what each posting of their terms adds."""

    def __init__(self, rows: pa.Table, queries: Queries):
        rows = rows.sort_by("number")  # the documents come first, as number -1
        number = rows["number"].to_numpy()
        self.ids = rows["doc_ids"].combine_chunks()[0].values
        m, tf, n, postings = (rows[c].combine_chunks() for c in ("m", "tf", "n_documents", "postings"))
        of_group = np.repeat(number, np.diff(m.offsets.to_numpy()))
        each = queries.weights[of_group] * impacts(tf.values.to_numpy(), m.values.to_numpy())
        self.most = np.zeros(len(queries.words), np.int64)
        np.maximum.at(self.most, of_group, each)
        self.postings, self.added = postings.values.to_numpy(), np.repeat(each, n.values.to_numpy())
        edges = postings.offsets.to_numpy()
        self.spans = dict(zip(number.tolist(), zip(edges[:-1].tolist(), edges[1:].tolist())))

    def bounds(self, queries: Queries) -> np.ndarray:
        """The score that each query can reach at most."""
        return np.array([self.most[terms].sum() for terms in queries.terms], np.int64)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.ids), np.int64)
        for start, end in (self.spans[t] for t in terms.tolist() if t in self.spans):
            out[self.postings[start:end]] += self.added[start:end]
        return out


def _best(scores: np.ndarray, ids: pa.Array, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents that reach ``least``; of equal ones those with the smallest id."""
    found = np.flatnonzero(scores >= max(1, least))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    by_id = np.argsort(ids.take(pa.array(found)).fill_null(np.iinfo(np.int64).max).to_numpy(), kind="stable")
    found = found[by_id]
    found = found[np.argsort(-scores[found], kind="stable")][:k]
    return found, scores[found]


def _visit(rows: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """Every shard's k best documents for each query, of those that score ``least`` or more."""

    def run(rows: pa.Table) -> pa.Table:
        shard, out = Shard(rows, queries), [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for q in np.flatnonzero(shard.bounds(queries) >= np.maximum(1, least)):
            places, best = _best(shard.scores(queries.terms[q]), shard.ids, k, least[q])
            out.append((np.full(len(best), q, np.int32), places, best))
        query, places, best = map(np.concatenate, zip(*out))
        return pa.table({"query": query, "doc_id": shard.ids.take(pa.array(places)), "score": best})

    return rows.groupBy("shard").applyInArrow(run, "query int, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best documents of each query; slices are ranked first, so that no task gets all that one query found."""
    order = F.desc("score"), F.col("doc_id").asc_nulls_last()
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found


def search_index(index: LexicalIndex, items: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents for each item (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 count; equal scores go by ascending
    doc_id, null last. Items are taken to the driver in blocks of ``BLOCK``.
    Null and empty items find nothing; items that share an id are queries of
    their own.
    """
    spark = items.sparkSession
    answers, block = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            answers.append(_search_block(index, block, items, k))
            block = []
    if block or not answers:
        answers.append(_search_block(index, block, items, k))
    folder = run_dir(spark, "search")
    for i, answer in enumerate(answers):
        answer.write.parquet(f"{folder}/block={i}")
    return spark.read.parquet(folder).drop("block")


def _search_block(index: LexicalIndex, block: list, items: DataFrame, k: int) -> DataFrame:
    spark, queries = items.sparkSession, Queries([r.text for r in block])

    numbers = spark.createDataFrame([("", -1), *((w, i) for i, w in enumerate(queries.words))], "term string, number int")
    folder = run_dir(spark, "postings")
    index.rows.join(F.broadcast(numbers), "term").drop("term", "n_terms").write.parquet(folder)
    rows = spark.read.parquet(folder)
    holding = rows.where("number >= 0").groupBy("number").agg(F.sum(F.size("postings")))
    queries.weigh(index.n_documents, {t: n for t, n in holding.collect()})

    def bound(rows: pa.Table) -> pa.Table:
        bounds = Shard(rows, queries).bounds(queries)
        return pa.table({"query": np.arange(len(bounds), dtype=np.int32), "shard": np.full(len(bounds), rows["shard"][0].as_py()), "bound": bounds})

    bounds = rows.groupBy("shard").applyInArrow(bound, "query int, shard long, bound long")
    highest = bounds.groupBy("query").agg(F.max_by("shard", F.struct("bound", "shard")).alias("shard"))
    first = [r.shard for r in highest.select("shard").distinct().collect()]
    of_first = F.col("shard").isin(first)
    begun = _top(_visit(rows.where(of_first), queries, k, np.zeros(len(block), np.int64)), k).collect()
    least = np.zeros(len(block), np.int64)
    for r in begun:
        if r.rank == k:
            least[r.query] = r.score
    found = spark.createDataFrame([tuple(r)[:3] for r in begun], "query int, doc_id long, score long")
    best = _top(found.unionByName(_visit(rows.where(~of_first), queries, k, least)), k)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The 50 documents that fit each item best, found through a new index."""
    return search_index(build_index(docs, run_dir(docs.sparkSession, "lexical_index")), items)
