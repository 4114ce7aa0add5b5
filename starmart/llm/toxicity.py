"""Toxic texts, found by a string-kernel support vector machine.

Two words are alike when they share many subsequences of three letters, also
with other letters in between, so an insult with letters put in or endings put
on stays near the insults seen in training. The machine separates the words of
toxic texts from those of clean ones in the space that this kernel spans over
some landmark words (the Nyström method). A text's score follows from how many
of its words fall on the toxic side, in all and per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.hashing import mixed, utf8

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LONGEST = 64  # bytes of a word that is looked at as a whole
PIECE = 24  # bytes of the pieces of longer words; each begins in the middle of the one before
SPREAD = 4  # letters between the first and the last of a subsequence, at most
FADE = 0.7  # weight lost for each letter skipped
BUCKETS = 1 << 20
AT_ONCE = 5_000  # words whose subsequences are held in memory together
LEAST_CLEAN_WEIGHT = 5.0  # a word is toxic if it is this many times as frequent in toxic texts


class Toxicity(NamedTuple):
    """What scoring needs: a weight per subsequence, and those of the text's features."""

    subsequences: np.ndarray
    offset: float
    text_weights: np.ndarray


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def plain(word: bytes) -> bytes:
    """A word without punctuation, which may also stand between its letters."""
    return word.translate(None, MARKS)


def words_of(text: bytes) -> list[bytes]:
    """The words of a text; long ones, such as sentences written without spaces, in overlapping pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    out = []
    for word in words:
        if len(word) > LONGEST and len(bare := plain(word)) > LONGEST:
            out += [bare[i : i + PIECE] for i in range(0, len(bare) - PIECE // 2, PIECE // 2)]
        else:
            out.append(word)
    return out


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped subsequences of all words: word, bucket and weight of each, every word's weights of length one."""
    letters = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    which, bucket, weight = [], [], []
    for last in range(2, SPREAD + 2):
        for middle in range(1, last):
            n = max(0, len(letters) - last)
            same = np.flatnonzero(word[:n] == word[last:])
            code = (letters[same] << np.uint64(16)) | (letters[same + middle] << np.uint64(8)) | letters[same + last]
            which.append(word[same])
            bucket.append((mixed(code) & np.uint64(BUCKETS - 1)).astype(np.int64))
            weight.append(np.full(len(same), FADE ** (last - 2)))
    which, bucket, weight = map(np.concatenate, (which, bucket, weight))
    norms = np.sqrt(np.bincount(which, weight**2, len(words)))
    return which, bucket, weight / norms[which]


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """How alike each word is to each landmark."""
    of_word = subsequences(words)
    out = np.empty((len(words), len(landmarks)))
    for j, landmark in enumerate(landmarks):
        table = np.zeros(BUCKETS)
        _, bucket, weight = subsequences([landmark])
        np.add.at(table, bucket, weight)
        out[:, j] = np.bincount(of_word[0], of_word[2] * table[of_word[1]], len(words))
    return out


def fit_machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float = 1e-4, steps: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps.

    Each row of ``x`` counts on both sides, with the weight it has there.
    """
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        margin = x @ w
        of_toxic, of_clean = toxic * (margin < 1), clean * (margin > -1)
        curve = x.T @ (x * (of_toxic + of_clean)[:, None])
        new = np.linalg.solve(curve + penalty * np.eye(len(w)), x.T @ (of_toxic - of_clean))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_words(counts: list[tuple[bytes, int, int]], n_landmarks: int) -> tuple[np.ndarray, float]:
    """The machine over words, from (word, toxic texts with it, clean texts with it), as a weight per subsequence."""
    words = [w for w, _, _ in counts]
    toxic, clean = np.array([(t, c) for _, t, c in counts], float).T
    toxic, clean = toxic / max(1, toxic.sum()), clean / max(1, clean.sum()) * LEAST_CLEAN_WEIGHT
    telling = np.argsort(-(toxic - clean), kind="stable")[: n_landmarks // 2]
    common = np.argsort(-clean, kind="stable")[: n_landmarks - len(telling)]
    landmarks = [words[i] for i in dict.fromkeys([*telling, *common])]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    kept = values > 1e-6
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack([kernel(words, landmarks) @ to_space, np.ones(len(words))])
    w = fit_machine(x, toxic, clean)
    of_landmark = to_space @ w[:-1]
    which, bucket, weight = subsequences(landmarks)
    table = np.zeros(BUCKETS)
    np.add.at(table, bucket, weight * of_landmark[which])
    return table.astype(np.float32), float(w[-1])


class WordScores(dict):
    """Maps a word to how far it lies on the toxic side, 0 to 1, remembering words it has met."""

    def __init__(self, table: np.ndarray, offset: float, remembered: int = 200_000):
        super().__init__()
        self.table, self.offset, self.remembered = table, offset, remembered

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.remembered:
            self.clear()
            new = list(words)
        for start in range(0, len(new), AT_ONCE):
            part = new[start : start + AT_ONCE]
            which, bucket, weight = subsequences([plain(w) for w in part])
            scores = np.bincount(which, weight * self.table[bucket], len(part)) + self.offset
            self.update(zip(part, np.clip(scores + 0.5, 0, 1).tolist()))


def text_features(texts: list[bytes], scores: WordScores) -> np.ndarray:
    """Of each text: 1, its toxic words, and their share among its words."""
    split = [words_of(t) for t in texts]
    scores.learn(set().union(*split))
    hits = np.array([sum(map(scores.__getitem__, w)) for w in split])
    sizes = np.array([len(w) for w in split])
    return np.column_stack([np.ones(len(texts)), np.log1p(hits), np.log((hits + 0.1) / (sizes + 10))])


def fit_texts(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression on the texts' features, by damped Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - penalty * w), -5, 5)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, max_words: int = 20_000, landmarks: int = 300) -> Toxicity:
    """Learn from the texts that ``labels`` (doc_id, toxic) marks 1 or 0.

    At most ``max_texts`` texts, chosen by a hash of their id, and their
    ``max_words`` most frequent words take part; both bounds keep the training
    set small enough for one machine. Rows with a null id or label teach
    nothing. Labels of one kind only, or none, give every text the same score.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "_toxic")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[bytes, list[int]] = {}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                for word in {plain(w) for w in words_of(utf8(text))} - {b""}:
                    counts.setdefault(word, [0, 0])[1 - toxic] += 1
            of_kind = np.array(list(counts.values()), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(of_kind[:, 0]), pa.array(of_kind[:, 1])], ["word", "toxic", "clean"])

    words = texts.mapInArrow(count_words, "word binary, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = [(bytes(w), t, c) for w, t, c in words.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(max_words).collect()]
    if not any(t for _, t, _ in counts) or not any(c for _, _, c in counts):
        return Toxicity(np.zeros(BUCKETS, np.float32), -1.0, np.array([5.0 if counts and counts[0][1] else -5.0, 0, 0]))
    table, offset = fit_words(counts, landmarks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(table, offset)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                x = text_features([utf8(t) for t in part.column(0).to_pylist()], scores)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), part.column(1)], ["hits", "share", "toxic"])

    seen = np.array(texts.withColumn("_toxic", F.col("_toxic").cast("int")).mapInArrow(describe, "hits double, share double, toxic int").collect(), float)
    x = np.column_stack([np.ones(len(seen)), seen[:, :2]])
    return Toxicity(table, offset, fit_texts(x, seen[:, 2]))


def score_toxicity(docs: DataFrame, model: Toxicity, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add to every whole text its probability of being toxic.

    Null and empty texts have no toxic word and score accordingly. A column
    already named ``score``'s value is replaced; all others and repeated rows
    are kept.
    """
    docs = docs.drop(score)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.subsequences, model.offset)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                x = text_features([utf8(t) for t in batch.column(at).to_pylist()], scores)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logistic((x * model.text_weights).sum(axis=1)))], [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score, T.DoubleType())]))


def held_out(fold: int) -> Column:
    """Whether a document belongs to the fifth of all documents kept out of training; those without an id do not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == fold, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, by a model that a fifth of the labelled documents had no part in."""
    model = train_toxicity(docs, labels.where(~held_out(0)))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
