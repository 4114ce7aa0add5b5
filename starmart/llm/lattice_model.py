"""The probability of a text under a subword model, over all ways to cut its words.

An existing subword vocabulary with scores says which pieces words are made of.
A word's probability is the sum over all its segmentations of the product of
their pieces' probabilities, found by one forward pass in log space. The
pieces' probabilities start from the vocabulary's scores and are fitted to the
corpus by expectation maximization over the counts of its distinct words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import LETTERS, mixed, span_hashes, utf8

LONGEST = 12  # bytes of a piece
WORD_END = b"\n"  # no word holds it
#: Words that are more than one in this many travel to every executor, so there are never more of them; all others are joined.
FREQUENT = 400_000
#: Taken off the count of every word seen, and left to the segmentations.
DISCOUNT = 0.75


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model, A to Z made small, and their log scores.

    Scores of a merge vocabulary are ranks; like word frequencies, a piece's
    probability is taken to fall with its rank. Every single byte is a piece,
    so any word has a segmentation, and a word's end is one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", "").encode().lower()
        if piece and len(piece) <= LONGEST and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            scores[piece] = max(scores.get(piece, -np.inf), -np.log(10 - model.get_score(i)))
    least = min(scores.values(), default=0.0)
    scores = {bytes([b]): least for b in range(256)} | scores | {WORD_END: max(scores.values(), default=0.0)}
    total = np.logaddexp.reduce(list(scores.values()))
    return {p: s - total for p, s in scores.items()}


class Lattice:
    """Sums over the segmentations of many words at once."""

    def __init__(self, scores: dict[bytes, float]):
        self.pieces = [*scores]
        joined = np.frombuffer(b"".join(self.pieces), np.uint8)
        ends = np.cumsum([len(p) for p in self.pieces])
        hashes = span_hashes(LETTERS[joined], ends - [len(p) for p in self.pieces], ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.scores = np.array([*scores.values()])[self.order]

    def _arcs(self, words: list[bytes]) -> tuple[np.ndarray, list]:
        """The words' letters and, for each piece length, where a piece ends and which it is."""
        letters = np.frombuffer(b"".join(w + WORD_END for w in words), np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        nth = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        arcs = []
        for size in range(1, LONGEST + 1):
            ends = np.flatnonzero(nth >= size - 1)
            hashes = span_hashes(LETTERS[letters], ends - size + 1, ends + 1)
            found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[found] == hashes
            arcs.append((ends[known], found[known]))
        return np.stack([word, nth]), arcs

    def _forward(self, places: np.ndarray, arcs: list) -> np.ndarray:
        """Log probability of each word up to and including each letter."""
        word, nth = places
        score = np.full((len(nth), LONGEST), -np.inf)
        for size, (ends, piece) in enumerate(arcs):
            score[ends, size] = self.scores[piece]
        forward = np.full(len(nth) + LONGEST, -np.inf)
        by_place = np.argsort(nth, kind="stable")
        back = np.arange(1, LONGEST + 1)
        for here in np.split(by_place, np.cumsum(np.bincount(nth))[:-1]):
            at = nth[here[0]]
            before = forward[here[:, None] - back]
            if at < LONGEST:
                before[:, at] = 0.0
                before[:, at + 1 :] = -np.inf
            forward[here] = np.logaddexp.reduce(before + score[here], axis=1)
        return forward[: len(nth)]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        places, arcs = self._arcs(words)
        forward = self._forward(places, arcs)
        return forward[np.cumsum([len(w) + 1 for w in words]) - 1]

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs over all segmentations, each weighted by its probability."""
        places, arcs = self._arcs(words)
        word, nth = places
        last = np.cumsum([len(w) + 1 for w in words]) - 1
        forward = self._forward(places, arcs)
        # what follows a letter is summed by the same pass over the words read backwards
        first = last - [len(w) for w in words]
        mirror = last[word] - nth
        backward = self._forward(places, [(mirror[ends - size], piece) for size, (ends, piece) in enumerate(arcs)])
        found = np.zeros(len(self.scores))
        for size, (ends, piece) in enumerate(arcs):
            before = np.where(nth[ends] == size, 0.0, forward[ends - size - 1])
            after = np.where(ends == last[word[ends]], 0.0, backward[first[word[ends]] + last[word[ends]] - ends - 1])
            share = np.exp(before + self.scores[piece] + after - forward[last[word[ends]]])
            found += np.bincount(piece, share * counts[word[ends]], len(found))
        return found

    def refitted(self, found: np.ndarray, kept: float = 1.0) -> Lattice:
        """The same pieces with probabilities after their counts; ``kept`` occurrences keep the old ones."""
        new = object.__new__(Lattice)
        new.hashes = self.hashes
        new.scores = np.log((found + kept * np.exp(self.scores)) / (found.sum() + kept))
        return new


def model_fold() -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """From (text, trained): every distinct word with its count in training texts and in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, trained in zip(*(c.to_pylist() for c in batch.columns)):
                counts[trained].update(utf8(text).split())
            for trained, found in counts.items():
                n = np.fromiter(found.values(), np.int64, len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(n * trained), pa.array(n)], ["word", "trained", "n"])

    return docs.mapInArrow(run, "word binary, trained long, n long").groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n"))


def fit_lattice(words: DataFrame, lattice: Lattice) -> Lattice:
    """One step of expectation maximization over (word, trained); the result has one number per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(lattice.scores))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                found += lattice.expected_counts(part.column(0).to_pylist(), part.column(1).to_numpy())
        piece = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(found[piece])], ["piece", "n"])

    counted = words.select("word", "trained").where("trained > 0").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n"))
    found = np.zeros(len(lattice.scores))
    for piece, n in counted.collect():
        found[piece] = n
    return lattice.refitted(found)


def score_texts(docs: DataFrame, held_out: Column, pieces_path: str, fits: int = 2) -> DataFrame:
    """Score whole texts (doc_id, text) by a model of those that are not ``held_out``.

    A text's tokens are its words, A to Z made small, and one end. Returns per
    document ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (by the subword lattice). Null and empty texts
    consist of their end. Repeated rows all appear.
    """
    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = count_words(marked.select("text", (~F.col("held_out")).alias("trained"))).checkpoint()
    train_words, distinct, all_words = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_texts = marked.where("not held_out").count()
    left = DISCOUNT * distinct / train_words if train_words else 1.0
    tokens, distinct = train_words + train_texts, distinct + (train_texts > 0)
    divisor = tokens + 0.5 * (distinct + 1)
    ends = (train_texts + 0.5) / (tokens + 1)

    lattice = Lattice(read_pieces(pieces_path))
    for _ in range(fits):
        lattice = fit_lattice(words, lattice)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                count = part.column(1).to_numpy()
                known = count > 0
                cut = lattice.log_probabilities(part.column(0).to_pylist()) + np.log(left)
                whole = np.log(np.maximum(count - DISCOUNT, 1e-300) / max(1, train_words))
                scores = (np.logaddexp(cut, whole) + np.log1p(-ends)) / np.log(10)
                base = np.log10((count + 0.5) / divisor)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(known.astype(np.int64)), pa.array(base), pa.array(scores)], ["word", "n", "known", "base", "score"])

    weighed = words.mapInArrow(weigh, "word binary, n long, known long, base double, score double").checkpoint()
    frequent = {bytes(w): x for w, *x in weighed.where(F.col("n") > all_words / FREQUENT).select("word", "known", "base", "score").collect()}
    of_end = [int(train_texts > 0), float(np.log10((train_texts + 0.5) / divisor)), float(np.log10(ends))]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's frequent words, and its other words with their counts."""
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sums, rare, sizes = [], [], []
                for text in batch.column(1).to_pylist():
                    found = utf8(text).split()
                    known = [frequent.get(w) for w in found]
                    others = Counter(w for w, k in zip(found, known) if k is None)
                    sums.append([len(found) + 1, *map(sum, zip(of_end, *filter(None, known)))])
                    rare.extend(others.items())
                    sizes.append(len(others))
                ends_at = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
                names, counts = zip(*rare) if rare else ((), ())
                lists = [pa.ListArray.from_arrays(ends_at, pa.array(names, pa.binary())), pa.ListArray.from_arrays(ends_at, pa.array(counts, pa.int64()))]
                n, known, base, score = zip(*sums)
                new = [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64()), *lists]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), *new], ["doc_id", "held_out", "row", "n_tokens", "known", "base", "score", "rare", "times"])

    id_type = dict(docs.dtypes)["doc_id"]
    begun = marked.select("doc_id", "text", "held_out", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        begin, f"doc_id {id_type}, held_out boolean, row long, n_tokens long, known long, base double, score double, rare array<binary>, times array<long>"
    )
    # one row for the text itself, one for each rare word
    entries = F.explode(F.concat(F.array(F.struct(F.lit(None).cast("binary").alias("rare"), F.lit(0).cast("long").alias("times"))), F.arrays_zip("rare", "times")))
    spread = begun.withColumn("entry", entries)
    own = F.col("entry.rare").isNull()
    rows = spread.select(
        "row", F.col("entry.rare").alias("word"), F.col("entry.times").alias("times"),
        *[F.when(own, F.col(c)).alias(c) for c in ("doc_id", "held_out", "n_tokens", "known", "base", "score")],
    )
    of_word = weighed.select("word", F.col("known").alias("w_known"), F.col("base").alias("w_base"), F.col("score").alias("w_score"))
    joined = rows.join(of_word, "word", "left")
    total = lambda c: F.sum(F.coalesce(c, F.col("times") * F.col(f"w_{c}")))
    summed = joined.groupBy("row").agg(
        F.count("n_tokens").alias("copies"), F.first("doc_id", True).alias("doc_id"), F.first("held_out", True).alias("held_out"),
        F.first("n_tokens", True).alias("n_tokens"), total("known").alias("known"), total("base").alias("base"), total("score").alias("score"),
    )
    return summed.select(F.explode(F.array_repeat(F.struct("*"), F.col("copies").cast("int"))).alias("r")).select(
        "r.doc_id", "r.held_out", "r.n_tokens", (F.col("r.known") / F.col("r.copies")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("r.base") / F.col("r.copies")).alias("base_score"),
        (F.col("r.score") / F.col("r.copies")).alias("score"),
    )


def likelihood_report(docs: DataFrame, pieces_path: str) -> DataFrame:
    """Log probability of every document, by a model that a fifth of them had no part in."""
    return score_texts(docs, model_fold(), pieces_path)
