"""Benchmark items that stand in documents.

Windows of every document and of the benchmark items get a SimHash: 64 bits of
which few differ between similar windows. The fingerprints are cut into one
block more than bits may differ, so similar ones agree in a whole block, and a
table per block finds all of them. One changed word can flip more bits than that,
so some shingles of each item are looked up as they are: one more than a similar
copy can lack. Around each candidate place the most similar window is then found
by comparing it with the whole item, by the weighted similarity of their word
shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.hashing import Words, mixed, utf8

#: Window lengths in words. An item is covered by windows of the longest that fits it.
SIZES = [5, 8, 12, 18, 27, 40, 60, 90, 135, 200]
BLOCKS, BLOCK_BITS = 4, 16  # fingerprints up to three bits apart share a block
ONES = np.uint64(0x0101010101010101)
FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("similarity", T.DoubleType())]))


class Fingerprints:
    """SimHashes of word windows, from running counts of the bits of all word pairs.

    Eight counters of eight bits share a number; a window has 200 words at most,
    so none overflows into the next.
    """

    def __init__(self, words: Words):
        pairs = mixed(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum((pairs >> np.uint64(k)) & ONES)]) for k in range(8)]

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Bit by bit, whether more than half of a window's word pairs have it set."""
        enough = ONES * np.uint64(128 - (size - 1) // 2 - 1)
        found = np.zeros(len(starts), np.uint64)
        for k, sums in enumerate(self.sums):
            counts = sums[starts + size - 1] - sums[starts]
            found |= (((counts + enough) >> np.uint64(7)) & ONES) << np.uint64(k)
        return found


def blocks_of(prints: np.ndarray) -> list[np.ndarray]:
    return [((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64) for b in range(BLOCKS)]


class PrintIndex:
    """The fingerprints of item windows of one size, by each of their blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.orders = [np.argsort(b, kind="stable") for b in blocks_of(prints)]
        self.firsts = [np.searchsorted(b[o], np.arange((1 << BLOCK_BITS) + 1)) for b, o in zip(blocks_of(prints), self.orders)]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in prints, place in the index) that differ in fewer bits than there are blocks."""
        pairs = []
        for block, order, first in zip(blocks_of(prints), self.orders, self.firsts):
            counts = first[block + 1] - first[block]
            hit = np.flatnonzero(counts)
            counts = counts[hit]
            left = np.repeat(hit, counts)
            nth = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
            right = order[np.repeat(first[block[hit]], counts) + nth]
            close = np.bitwise_count(prints[left] ^ self.prints[right]) < BLOCKS
            pairs.append(np.stack([left[close], right[close]], axis=1))
        left, right = np.unique(np.concatenate(pairs), axis=0).T
        return left, right


def shingle_counts(words: list[bytes], size: int) -> Counter:
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each counted as often as it occurs."""
    return (a & b).total() / max(1, (a | b).total())


class ItemFinder:
    """Finds benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, similarity: float):
        self.shingle, self.similarity = shingle, similarity
        self.items = [(i, w, shingle_counts(w, shingle)) for i, t in items if len(w := utf8(t).split()) >= shingle]
        places: dict[int, list[tuple[int, int]]] = {}
        words = Words([b" ".join(w) for _, w, _ in self.items])
        for k, (_, w, _) in enumerate(self.items):
            size = max(s for s in SIZES if s <= len(w))
            places.setdefault(size, []).extend((k, at) for at in {*range(0, len(w) - size, max(1, size // 2)), len(w) - size})
        prints = Fingerprints(words) if self.items else None
        self.places = {size: np.array(found) for size, found in places.items()}
        self.indexes = {size: PrintIndex(prints.of(words.bounds[p[:, 0]] + p[:, 1], size)) for size, p in self.places.items()}
        self.shingles = np.split(words.windows(shingle)[1], np.cumsum([c.total() for _, _, c in self.items])[:-1])
        self.anchors = self._anchors()

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of which every similar copy holds one: their hashes, in order, and the item and place of each.

        A copy lacks at most the share ``1 - similarity`` of an item's shingles.
        Of each item those are taken that stand in the fewest items.
        """
        if not self.items:
            return np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        known, often = np.unique(np.concatenate(self.shingles), return_counts=True)
        hashes, places = [], []
        for k, own in enumerate(self.shingles):
            lacking = len(own) - math.ceil(self.similarity * len(own) - 1e-9)
            at = np.argsort(often[np.searchsorted(known, own)], kind="stable")[: lacking + 1]
            hashes.append(own[at])
            places.append(np.column_stack([np.full(len(at), k), at]))
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        return hashes[order], places[order]

    def _best_window(self, text: list[bytes], hashes: np.ndarray, k: int, guesses: set[int]) -> tuple[int, float]:
        """First word and similarity of the window near the guessed starts that is most like item ``k``.

        Shingles of the text that occur in the item, counted by their hashes, limit
        how similar a window can be; the windows are compared from the highest limit
        down until none can be better.
        """
        _, item_words, shingles = self.items[k]
        size, n = len(item_words), len(self.shingles[k])
        starts = np.arange(max(1 - n, min(guesses) - size), min(len(hashes), max(guesses) + size + 1))
        first, end = np.maximum(starts, 0), np.clip(starts + n, 0, len(hashes))
        low = first[0]
        sums = np.concatenate([[0], np.cumsum(np.isin(hashes[low : end[-1]], self.shingles[k]))])
        shared = sums[end - low] - sums[first - low]
        limits = shared / (n + end - first - shared)
        able = np.flatnonzero(limits >= self.similarity)
        guessed = np.isin(starts[able], list(guesses))
        best = (0, 0.0)
        for i in able[np.lexsort([starts[able], ~guessed, -limits[able]])]:
            if limits[i] <= best[1]:
                break
            window = text[first[i] : max(0, starts[i] + size)]
            alike = weighted_similarity(shingles, shingle_counts(window, self.shingle))
            if alike > best[1]:
                best = (int(first[i]), alike)
        return best

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, float]]]:
        """For each text its items: id, first word, similarity; of several places of an item the best."""
        found: list[dict] = [{} for _ in texts]
        words = Words(texts)
        if len(words.hashes) < 2 or not self.items:
            return [[] for _ in texts]
        prints = Fingerprints(words)
        candidates: dict[tuple[int, int], set[int]] = {}

        def add(at: np.ndarray, places: np.ndarray) -> None:
            item, offset = places.T
            text = words.text[at]
            for t, k, start in zip(text.tolist(), item.tolist(), (at - offset - words.bounds[text]).tolist()):
                candidates.setdefault((t, k), set()).add(start)

        for size, index in self.indexes.items():
            starts = np.arange(max(0, len(words.hashes) - size + 1))
            starts = starts[words.text[starts] == words.text[starts + size - 1]]
            at, which = index.near(prints.of(starts, size))
            add(starts[at], self.places[size][which])
        starts, hashes = words.windows(self.shingle)
        known, places = self.anchors
        first = np.searchsorted(known, hashes)
        hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes)
        counts = np.searchsorted(known, hashes[hit], "right") - first[hit]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        add(np.repeat(starts[hit], counts), places[np.repeat(first[hit], counts) + nth])
        bounds = np.searchsorted(starts, words.bounds)
        split: dict[int, list[bytes]] = {}
        for (text, k), guesses in sorted(candidates.items()):
            if text not in split:
                split[text] = texts[text].split()
            start, alike = self._best_window(split[text], hashes[bounds[text] : bounds[text + 1]], k, guesses)
            item = self.items[k][0]
            if alike >= max(self.similarity, found[text].get(item, (0, 0))[1] + 1e-12):
                found[text][item] = (start, alike)
        return [[(item, *x) for item, x in sorted(f.items())] for f in found]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "leaks", shingle: int = 5, similarity: float = 0.8, items_at_once: int = 100_000) -> DataFrame:
    """Add the benchmark items that stand in every whole text.

    ``found`` is an array of (item_id, start, similarity), empty where there is
    none; start counts words from 0. Upper and lower case (A to Z) and the kind
    of white space make no difference. Null and empty texts hold no item, and
    items of fewer than ``shingle`` words, or null, are found nowhere. A column
    already named ``found`` is replaced; all others and repeated rows are kept.

    The items travel to the executors, at most ``items_at_once`` of them; a
    larger benchmark is searched in several passes.
    """
    out = docs.drop(found).withColumn(found, F.array().cast(FOUND))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // items_at_once)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        out = _search(out, [tuple(r) for r in part], text, found, shingle, similarity)
    return out


def _search(docs: DataFrame, items: list[tuple[int, str]], text: str, found: str, shingle: int, similarity: float) -> DataFrame:
    at, to = docs.columns.index(text), docs.columns.index(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, shingle, similarity)
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                batch = whole.slice(start, 100)
                new = finder.find([utf8(t) for t in batch.column(at).to_pylist()])
                before = batch.column(to).to_pylist()
                both = [b + [dict(zip(("item_id", "start", "similarity"), x)) for x in n] for b, n in zip(before, new)]
                columns = batch.columns
                columns[to] = pa.array(both, batch.schema.field(to).type)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that stands in it."""
    return find_benchmark_items(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
