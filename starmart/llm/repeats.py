"""Passages that repeat anywhere in a corpus, taken out of its documents.

Conceptually all suffixes of all documents stand in one tree; a window of words
repeats if two suffixes share the node at the window's depth. The tree is built
in parts that fit into memory. Every window belongs to the suffix that begins
at one short word sequence inside it, the one with the smallest hash; equal
windows contain the same sequence and so meet in the same part. Parts with one
branch hold no repeat and are dropped; in the others the nodes at full depth
are told apart by a fingerprint of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.hashing import Words, span_hashes, utf8

PREFIX = 8  # words that part the tree
PRINT = 6  # bytes of a window's fingerprint within its part
RUN = 32  # windows in a row that share their prefix, at most


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def window_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Windows of ``size`` words, in runs that share a prefix.

    Returns for each run its text, first word, prefix and whether it holds equal
    windows, then where its windows begin among all, and the fingerprints of
    all windows.
    """
    words = Words(texts)
    starts, hashes = words.windows(size)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(1, np.int64), np.zeros((0, PRINT), np.uint8))
    at = np.arange(len(words.hashes) - PREFIX + 1)
    prefix = sliding_least(span_hashes(words.hashes, at, at + PREFIX), size - PREFIX + 1)[starts]
    text = words.text[starts]
    new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new)
    nth = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(nth % RUN == 0)
    run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(starts))))
    loops = np.zeros(len(first), bool)
    for apart in range(1, RUN):
        loops[run[np.flatnonzero((hashes[apart:] == hashes[:-apart]) & (run[apart:] == run[:-apart]))]] = True
    prints = hashes.view(np.uint8).reshape(-1, 8)[:, :PRINT]
    return text[first], starts[first] - words.bounds[text[first]], prefix[first], loops, np.append(first, len(starts)), prints


def remove_repeats(docs: DataFrame, size: int = 35, text: str = "text") -> DataFrame:
    """Take out every word of a window of ``size`` words that also starts elsewhere.

    Words are what stands between ASCII white space. All windows are judged on
    the texts as given, a document's own other windows included. Adds ``kept``
    (the words left, joined by one space), ``n_words`` and ``n_removed``; null
    and empty texts have no words. Columns already so named are replaced; all
    others are kept. Repeated rows repeat each other, so their windows go.
    """
    if size < PREFIX:
        raise ValueError(f"windows have {PREFIX} words or more")
    docs = docs.drop("kept", "n_words", "n_removed")
    keyed = docs.withColumn("_row", F.xxhash64(*[c for c, t in docs.dtypes if not t.startswith("map")]))
    at, columns = docs.columns.index(text), len(docs.columns)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                of_text, first, prefix, loops, ends, prints = window_runs([utf8(t, lower=False) for t in batch.column(1).to_pylist()], size)
                packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * PRINT).astype(np.int32)), pa.py_buffer(prints.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix.view(np.int64)), batch.column(0).take(pa.array(of_text)), pa.array(first.astype(np.int32)), pa.array(loops), packed],
                    ["prefix", "_row", "first", "loops", "prints"],
                )

    parts = keyed.select("_row", text).mapInArrow(runs, "prefix long, _row long, first int, loops boolean, prints binary")
    in_part = Window.partitionBy("prefix").orderBy("_row", "first")
    branching = parts.withColumn("other", F.coalesce(F.lag("first").over(in_part), F.lead("first").over(in_part))).where("loops or other is not null")
    windows = branching.withColumn("n", F.explode(F.sequence(F.lit(0), (F.octet_length("prints") / PRINT).cast("int") - 1))).select(
        "prefix", "_row", "first", "n", F.expr(f"substring(prints, n * {PRINT} + 1, {PRINT})").alias("print")
    )
    at_node = Window.partitionBy("prefix", "print").orderBy("_row", "first", "n")
    repeated = windows.withColumn("other", F.coalesce(F.lag("n").over(at_node), F.lead("n").over(at_node))).where("other is not null")
    masks = repeated.groupBy("prefix", "_row", "first").agg(F.expr("bit_or(shiftleft(1L, n))").alias("mask"))
    of_row = masks.groupBy("_row").agg(F.collect_list("first").alias("_firsts"), F.collect_list("mask").alias("_masks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for value, firsts, masks in zip(batch.column(at).to_pylist(), batch.column(columns), batch.column(columns + 1)):
                words = utf8(value, lower=False).split()
                steps = np.zeros(len(words) + 1, np.int64)
                if firsts.is_valid:
                    run, n = np.nonzero(masks.values.to_numpy()[:, None] >> np.arange(RUN) & 1)
                    starts = firsts.values.to_numpy()[run] + n
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + size, -1)
                stays = np.cumsum(steps)[:-1] == 0
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)] if firsts.is_valid else words).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
            new = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:columns], *new], [*batch.schema.names[:columns], "kept", "n_words", "n_removed"])

    out = T.StructType([*docs.schema, T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.join(of_row, "_row", "left").select(*docs.columns, "_firsts", "_masks").mapInArrow(cut, out)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many stand in repeated passages of 35 words, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
