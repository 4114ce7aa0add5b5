"""Documents whose sets of word shingles are nearly equal, joined exactly.

Two sets of a and b shingles with a Jaccard similarity of t or more differ in
at most H = (a + b)(1 - t) / (1 + t) shingles. Hashing the shingles into H + 1
segments therefore leaves a segment equal in both sets, so sets that agree in
no segment need no comparison. H goes by size band.

Segments with no or one shingle would match too many sets and are left out. In
a large set that loses nothing: for two similar sets to differ in all other
segments has a chance below ``MISS``. A small set with such segments is indexed
in full instead, and with any one shingle of a segment left out, which lets
segments agree that differ in one shingle.

Sets that share a passage agree in segments too, so many that agree are not
similar. A sketch holds for each of its bits whether an odd number of a set's
shingles falls there; two sketches differ in no more bits than their sets in
shingles, which rules out nearly all dissimilar pairs and no similar one.

Documents that are left as pairs form families. All pairs of a family are
compared in blocks, by counting the bits that their sets have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import unused_name
from starmart.llm.hashing import Words, mixed, span_hashes, utf8
from starmart.operators.components import connected_components

#: Sets of one family that are compared at once.
BLOCK = 512
MISS = 1e-6
SKETCH_BITS = 1024
#: Sets that agree in a segment are compared by their sketches up to this number; more of them form a family at once.
SKETCHED = 1000


class ShingleSets:
    """The distinct shingles of some texts, one text after the other."""

    def __init__(self, texts: list[bytes], size: int):
        words = Words(texts)
        starts, hashes = words.windows(size)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))  # the whole text is their one shingle
        text = np.concatenate([words.text[starts], short])
        hashes = np.concatenate([hashes, span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])])
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[: len(text)]
        self.text, self.shingles = text[new], hashes[new]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        sums = np.zeros(len(texts), np.uint64)
        np.add.at(sums, self.text, mixed(self.shingles))
        self.keys = mixed(sums + self.sizes.astype(np.uint64)).view(np.int64)

    def sketches(self) -> list[bytes]:
        """Per set the parities of how many shingles fall on each bit."""
        bit = self.text * SKETCH_BITS + (mixed(self.shingles) % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.bincount(bit, minlength=len(self.sizes) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
        return [x.tobytes() for x in np.packbits(odd.astype(bool), axis=1)]


class Segments:
    """How the sets of each size band are cut into segments."""

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.starts = [1]
        self.differences: list[int] = []

    def grow(self, size: int) -> None:
        """Plan the bands up to the one after that of ``size``; links reach no further than the next band."""
        t = self.similarity
        while len(self.starts) < 3 or self.starts[-2] <= size:
            start = self.starts[-1]
            following = max(start + 1, math.ceil(start / t))
            most = int(2 * (following - 1) * (1 - t) / (1 + t))
            self.starts.append(following)
            self.differences.append(most)

    def signatures(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """What sets are indexed by: (place of the set, signature)."""
        self.grow(int(sets.sizes.max(initial=0)))
        own = np.searchsorted(self.starts, sets.sizes, side="right") - 1
        found = [self._in_bands(sets, own + up) for up in (0, 1)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _in_bands(self, sets: ShingleSets, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = np.array(self.differences)[band]
        count = np.where(sets.sizes > 0, most + 1, 0)
        first = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(owner)) - first[owner]
        salt = mixed((band[owner] * (1 << 32) + nth).astype(np.uint64) + np.uint64(1))
        values = mixed(sets.shingles + np.uint64(1))
        segment = first[sets.text] + (values % count[sets.text].astype(np.uint64)).astype(np.int64)
        sums, held = np.zeros(len(owner), np.uint64), np.bincount(segment, minlength=len(owner))
        np.add.at(sums, segment, values)

        heavy = np.maximum(1, np.bincount(owner, held > 1, len(count)))
        full = (heavy < count) & ((1 - np.exp(-most / heavy)) ** heavy > MISS) | (count == 1)
        whole = (held > 1) | (held == 1) & full[owner]
        less = (held[segment] > 1) & (full & (count > 1))[sets.text]
        # where few segments hold nearly all shingles, even these can all differ in two
        largest, empty = np.zeros(len(count), np.int64), np.bincount(owner, held == 0, len(count))
        np.maximum.at(largest, owner, held)
        each = (full & (empty > 1) & ((empty - 1) * largest >= float(self.similarity) * sets.sizes))[sets.text]
        of_band = mixed(band[sets.text[each]].astype(np.uint64))
        return (
            np.concatenate([owner[whole], sets.text[less], sets.text[each]]),
            np.concatenate([
                mixed(sums[whole] + salt[whole]),
                mixed(sums[segment[less]] - values[less] + salt[segment[less]]),
                mixed(values[each] ^ of_band),
            ]),
        )


def compare_sketches(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Tie the sets that may be similar to others of their group.

    Rows (group, set, n_shingles, sketch) come group by group. Returns edges
    (a, b) that connect, within each group, all sets whose sketches allow it.
    """
    kept = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (kept, batch) if b is not None]).combine_chunks() if kept or batch else None
        if not rows:
            continue
        group = rows["group"].to_numpy()
        # the last group may go on in the next batch
        whole = len(group) if batch is None else int(np.flatnonzero(group != group[-1]).max(initial=-1)) + 1
        kept = next(iter(rows.slice(whole).to_batches()), None)
        if whole:
            yield _tied(rows.slice(0, whole), group[:whole], similarity)


def _tied(rows: pa.Table, group: np.ndarray, similarity: Fraction) -> pa.RecordBatch:
    sets, sizes = rows["set"].to_numpy(), rows["n_shingles"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
    near, far = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator
    low, high = [], []
    for apart in range(1, len(sets)):
        one = np.flatnonzero(group[apart:] == group[:-apart])
        if not len(one):
            break
        other = one + apart
        differing = np.bitwise_count(sketches[one] ^ sketches[other]).sum(axis=1, dtype=np.int64)
        possible = differing * far <= (sizes[one] + sizes[other]) * near
        low.append(one[possible])
        high.append(other[possible])
    low, high = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (low, high))
    least = np.arange(len(sets))
    while (least[low] != least[high]).any():
        smaller = np.minimum(least[low], least[high])
        np.minimum.at(least, low, smaller)
        np.minimum.at(least, high, smaller)
    tied = np.flatnonzero(least != np.arange(len(sets)))
    return pa.RecordBatch.from_arrays([pa.array(sets[tied]), pa.array(sets[least[tied]])], ["a", "b"])


def compare_family(table: pa.Table, similarity: Fraction) -> pa.Table:
    """The links within one block of a family, or between two.

    Returns for each set the smallest one it is tied to here and how many
    documents it is linked with.
    """
    rows = {key: (copies, block, shingles) for key, copies, block, shingles in zip(*(table[c].to_pylist() for c in ("set", "copies", "block", "shingles")))}
    sets, (copies, blocks, shingles) = np.array([*rows]), zip(*rows.values())
    shingles = [np.frombuffer(s, np.uint64) for s in shingles]
    sizes = np.array([*map(len, shingles)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    both = np.array([np.bitwise_count(row & bits).sum(axis=1, dtype=np.int64) for row in bits])
    linked = both * similarity.denominator >= (sizes[:, None] + sizes - both) * similarity.numerator
    np.fill_diagonal(linked, False)
    blocks = np.array(blocks)
    if len(set(blocks.tolist())) > 1:
        linked &= blocks[:, None] != blocks
    least = sets
    while True:
        smaller = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (smaller == least).all():
            break
        least = smaller
    return pa.table({"set": sets, "least": least, "links": linked @ np.array(copies, np.int64)})


def join_similar(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Groups of documents (doc_id, text) linked by the similarity of their shingle sets.

    Words are what stands between ASCII white space, A to Z made small. A text
    of fewer than ``size`` words has itself as its one shingle; a null or empty
    one has none and is linked with nothing.

    Returns one row per document: ``doc_id``, ``row`` (a hash of id and text),
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable by links,
    its own included) and ``n_links``. Repeated rows link with each other and
    all appear.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets_of(batches, size):
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets.sizes), pa.array(sets.keys), pa.array(sets.sketches(), pa.binary())], ["doc_id", "row", "n_shingles", "set", "sketch"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, seen = Segments(similarity), set()
        for _, sets in _sets_of(batches, size):
            place, signature = segments.signatures(sets)
            new = np.array([k not in seen and not seen.add(k) for k in sets.keys.tolist()])[place]
            seen = seen if len(seen) < 1_000_000 else set()
            yield pa.RecordBatch.from_arrays([pa.array(signature[new].view(np.int64)), pa.array(sets.keys[place[new]])], ["signature", "set"])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets_of(batches, size):
            ends = np.cumsum(sets.sizes)
            cut = [sets.shingles[e - n : e].tobytes() for e, n in zip(ends, sets.sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(cut, pa.binary())], [*batch.schema.names[3:], "shingles"])

    described = keyed.mapInArrow(describe, f"doc_id {dict(docs.dtypes)['doc_id']}, row long, n_shingles long, set long, sketch binary").checkpoint()
    sets = described.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    signatures = keyed.mapInArrow(index, "signature long, set long")
    agreeing = Window.partitionBy("signature")
    found = {"least": F.min("set"), "most": F.max("set"), "all": F.bit_xor("set"), "size": F.count("*")}
    # the same sets often agree in many segments and are then one group
    groups = signatures.select("set", *[x.over(agreeing).alias(name) for name, x in found.items()]).where("least != most").distinct().checkpoint()
    sketched = groups.where(F.col("size") <= SKETCHED).select(F.xxhash64(*found).alias("group"), "set").join(
        described.where("n_shingles > 0").groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "set"
    ).select("group", "set", "n_shingles", "sketch").repartition("group").sortWithinPartitions("group")
    candidates = sketched.mapInArrow(lambda batches: compare_sketches(batches, similarity), "a long, b long").unionAll(
        groups.where(F.col("size") > SKETCHED).select("set", "least")
    )
    families = connected_components(candidates).withColumnsRenamed({"node": "set", "component": "family"})

    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "family").join(sets, "set").select(
        "row", "set", "family", "copies", "blocks", F.pmod(F.xxhash64("set"), "blocks").cast("int").alias("block")
    )
    unfolded = keyed.join(members, "row").select("doc_id", "row", "text", "set", "family", "copies", "blocks", "block").mapInArrow(
        unfold, "set long, family long, copies long, blocks int, block int, shingles binary"
    )
    pairs = unfolded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = pairs.applyInArrow(lambda table: compare_family(table, similarity), "set long, least long, links long").checkpoint()

    tied = connected_components(links.select(F.col("set").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "set")
    in_component = sets.join(tied, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = in_component.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    n_links = links.groupBy("set").agg(F.sum("links").alias("links"))
    of_set = in_component.join(smallest, "component").join(n_links, "set", "left").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    has_set = F.when(F.col("n_shingles") > 0, F.col("set"))
    return described.withColumn("set", has_set).join(of_set, "set", "left").select(
        "doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _sets_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            batch = whole.slice(start, 200)
            yield batch, ShingleSets([utf8(t) for t in batch.column(2).to_pylist()], size)


def shingle_groups(docs: DataFrame) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more between their sets of three-word shingles."""
    return join_similar(docs, 3, Fraction(9, 10)).select("doc_id", "n_shingles", "component_id", "n_links")


def one_of_each_group(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Keep of each group of linked documents the one with the smallest id, and one of repeated rows."""
    joined = join_similar(docs, size, similarity)
    rows = joined.where("n_links > 0").groupBy("row").agg(F.first("doc_id").alias("id"), F.first("component_id").alias("component_id"), F.count("*").alias("copies"))
    gone = rows.where("not id <=> component_id or copies > 1").select("row", F.expr("id <=> component_id").alias("first")).checkpoint()
    row = unused_name(docs, "row")
    keyed, gone = docs.withColumn(row, F.xxhash64("doc_id", "text")), gone.select(F.col("row").alias(row), F.col("first").alias("is_first"))
    repeated = keyed.join(gone.where("is_first").select(row), row, "left_semi").dropDuplicates([row])
    return keyed.join(gone.select(row), row, "left_anti").unionByName(repeated).drop(row)
