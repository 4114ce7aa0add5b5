"""The vectors with the highest inner products with given queries, exactly.

Vectors of bounded length can be lifted by one component onto a sphere, where a
higher inner product means a smaller distance. The distances of all vectors to
some pivots are computed once; by the triangle inequality the greatest
difference between a query's and a vector's distances to a pivot is a lower
bound of their own distance. A query looks at small groups of vectors in the
order of their bounds and stops when the next bound exceeds the distance of its
k-th best. Where vectors point in all directions alike, bounds rule out little,
and the work grows with queries times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
#: Vectors, and queries, that meet in one task at a time.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
#: Vectors near each other that share a bound and are compared at once.
GROUP = 256
NONE = np.iinfo(np.int64).min // 2


def rows_of(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)


def with_distances(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Add ``near``: the distances of every vector, lifted unless it is a query, to the lifted pivots."""
    lift = lambda x: np.sqrt(np.maximum(0, longest - (x**2).sum(1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            points = rows_of(table["vector"], float)
            lifts = np.where(table["is_query"].to_numpy(), 0.0, lift(points))
            square = (points**2).sum(1) + lifts**2
            near = np.sqrt(np.maximum(0, square[:, None] + longest - 2 * (points @ pivots.T + np.outer(lifts, lift(pivots)))))
            ends = np.arange(len(near) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, near.ravel())], [*batch.schema.names, "near"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, is_query boolean, near array<double>")


def search_block(table: pa.Table, longest: float, k: int) -> pa.Table:
    """The k best vectors of a block for each of its queries.

    Each query visits groups of vectors in the order of their bounds, until none can hold a better one.
    """
    # products of this size are exact as floats, which multiply faster
    vectors = rows_of(table["vector"], float if longest < 2**53 else np.int64)
    is_query, ids, near = table["is_query"].to_numpy(), table["vec_id"].to_numpy(), rows_of(table["near"], float)
    queries, query_ids, query_near = vectors[is_query], ids[is_query], near[is_query]
    points, ids, near = vectors[~is_query], ids[~is_query], near[~is_query]
    scores, found = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
    if len(points) and len(queries):
        in_place = np.lexsort((near.min(1), near.argmin(1)))
        groups = [g[np.argsort(ids[g])] for g in np.split(in_place, range(GROUP, len(points), GROUP))]
        bounds = np.stack([np.maximum(near[g].min(0) - query_near, query_near - near[g].max(0)).max(1) for g in groups], 1)
        visits = np.argsort(bounds, 1)
        square = (queries.astype(float) ** 2).sum(1) + longest
        slack = 1e-6 * np.sqrt(longest) + 1e-9
        for visit in visits.T:
            reach = np.where(scores[:, -1] == NONE, np.inf, np.sqrt(np.maximum(0, square - 2.0 * scores[:, -1])) + slack)
            open_ = np.flatnonzero(bounds[np.arange(len(queries)), visit] <= reach)
            if not len(open_):
                break
            for group in np.unique(visit[open_]):
                asked, members = open_[visit[open_] == group], groups[group]
                new = (queries[asked] @ points[members].T).astype(np.int64)
                new[query_ids[asked][:, None] == ids[members]] = NONE
                better = new.max(1) >= scores[asked, -1]
                asked, new = asked[better], new[better]
                # members are in order of ids, so a stable order puts ties right
                best = np.argsort(-new, 1, kind="stable")[:, :k]
                both = np.hstack([scores[asked], np.take_along_axis(new, best, 1)]), np.hstack([found[asked], ids[members][best]])
                top = np.lexsort((both[1], -both[0]), 1)[:, :k]
                scores[asked], found[asked] = (np.take_along_axis(x, top, 1) for x in both)
    real = scores != NONE
    return pa.table({"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": found[real], "score": scores[real]})


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query its k highest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array<long>); rows where either is
    null, or holds a null, take no part. Shorter vectors count as ending in
    zeros. Ties go to the smaller vec_id, and a query never finds its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Every block of queries meets every block of vectors in a task of its own,
    so no task holds more than one block of each.
    """
    known = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    known = known.select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, queries, size, longest = known.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.max(square)).first()
    even = known.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("vector"))))
    pivots = np.array([r.vector for r in even.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], float)
    if not queries:
        return known.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = with_distances(even.withColumn("is_query", F.lit(False)), pivots, longest).checkpoint()
    asked = with_distances(even.where("is_query"), pivots, longest)

    vector_blocks, query_blocks = -(-count // VECTOR_BLOCK), -(-queries // QUERY_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.select("*", block(vector_blocks).alias("of_vectors"), every(query_blocks).alias("of_queries"))
    asked = asked.select("*", every(vector_blocks).alias("of_vectors"), block(query_blocks).alias("of_queries"))
    best = points.unionByName(asked).groupBy("of_vectors", "of_queries").applyInArrow(
        lambda table: search_block(table, longest, k), "query_id long, vec_id long, score long"
    )
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Embeddings with every component scaled and rounded down; a vector with a null or non-finite one becomes null."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.select("vec_id", F.when(finite, scaled).alias("vector"))


def nearest_embeddings(embeddings: DataFrame, k: int = 20) -> DataFrame:
    """The k most similar embeddings of every twentieth one."""
    return top_products(whole_components(embeddings), F.col("vec_id") % 20 == 0, k)
