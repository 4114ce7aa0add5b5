"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

BPE is defined by merging neighbouring tokens in rank order. The same tokens
come out of a single left-to-right pass: take the longest token that matches,
keep it if merging would really leave it beside the token before it, else try
the next shorter one, and step back when none fits. A tokenization whose
neighbours are all compatible is unique, so no merge is ever carried out.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits a text into the pieces that are encoded on their own.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that does not just part two words.
LOOSE_SPACE = r"^\s|\s\s|\s$"
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Bytes that print as themselves keep their letter; the others get the
    letters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Tokens, merges and special tokens of a tokenizer file in JSON form."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    return {
        "ids": stored["model"]["vocab"],
        "merges": [tuple(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]],
        "special": {t["content"]: t["id"] for t in stored["added_tokens"]},
    }


class Compatible(dict):
    """Whether merging the text of two tokens leaves exactly these two, for pairs (a, b).

    It does unless a merge across the border comes before the merges that build
    a and b. Of equal merges the leftmost goes first.
    """

    def __init__(self, rank: dict, left: dict, right: dict):
        super().__init__()
        self.rank, self.left, self.right = rank, left, right

    def __missing__(self, pair: tuple[int, int]) -> bool:
        a, b = pair
        self[pair] = found = all(
            (rank := self.rank.get((x, y), NEVER)) >= x_ends or rank > y_ends
            for x, x_ends in self.right[a]
            for y, y_ends in self.left[b]
        )
        return found


class Encoder(dict):
    """Maps a piece of text to its token ids, remembering the pieces it has met."""

    def __init__(self, vocabulary: dict, remembered: int = 250_000):
        super().__init__()
        self.remembered = remembered
        self.letters = dict(enumerate(byte_letters()))
        ids = vocabulary["ids"]
        self.size = {i: len(t) for t, i in ids.items()}
        ranks, halves = {}, {}
        for rank, (a, b) in enumerate(vocabulary["merges"]):
            pair = ids[a], ids[b]
            ranks[pair] = rank
            halves.setdefault(ids[a + b], (rank, *pair))
        left, right = ({i: self._edge(i, halves, side) for i in self.size} for side in (1, 2))
        self.compatible = Compatible(ranks, left, right)
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t, i in ids.items()}
        self.matches = ahocorasick.Automaton()
        for t, i in ids.items():
            self.matches.add_word(t, i)
        self.matches.make_automaton()

    @staticmethod
    def _edge(token: int, halves: dict, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token while it is merged, each with the rank that ends it."""
        edge, ends = [], NEVER
        while True:
            edge.append((token, ends))
            if token not in halves:
                return edge
            ends, token = halves[token][0], halves[token][side]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self.encode_piece(piece)
        if len(self) >= self.remembered:
            self.clear()
        self[piece] = found
        return found

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        return self.tokens(piece.encode().decode("latin-1").translate(self.letters))

    def tokens(self, piece: str) -> tuple[int, ...]:
        size, compatible, shorter = self.size, self.compatible, self.shorter
        longest = [0] * len(piece)
        for end, token in self.matches.iter(piece):
            longest[end + 1 - size[token]] = token
        chosen: list[int] = []
        dead_ends = set()
        at, token = 0, longest[0]
        while True:
            while token is not None and (at + size[token] in dead_ends or chosen and not compatible[chosen[-1], token]):
                token = shorter[token]
            if token is None:
                dead_ends.add(at)
                last = chosen.pop()
                at -= size[last]
                token = shorter[last]
                continue
            chosen.append(token)
            at += size[token]
            if at == len(piece):
                return tuple(chosen)
            token = longest[at]


class SpacedWords(dict):
    """Maps a word to the token ids it has after a single space."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder
        self.pieces = regex.compile(PIECES)

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = [" " + word] if word.isascii() and word.isalpha() else self.pieces.findall(" " + word)
        if len(pieces) == 1:  # remembered here, so not in the encoder as well
            found = self.encoder.encode_piece(pieces[0])
        else:
            found = tuple(chain.from_iterable(map(self.encoder.__getitem__, pieces)))
        if len(self) >= 2 * self.encoder.remembered:
            self.clear()
        self[word] = found
        return found


def text_encoder(vocabulary: dict) -> Callable[[str], array]:
    """A function that encodes whole texts; special tokens in a text become their own ids.

    No piece reaches across a single space between two words, so such words
    are looked up whole; only texts with other white space are cut by pattern.
    """
    pieces, encoder, special = regex.compile(PIECES), Encoder(vocabulary), vocabulary["special"]
    spaced, loose = SpacedWords(encoder), regex.compile(LOOSE_SPACE)
    marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(text: str) -> array:
        out = array("i")
        for part in marks.split(text) if marks else [text]:
            if part in special:
                out.append(special[part])
                continue
            first, *rest = [part] if loose.search(part) else part.split(" ")
            out.extend(chain.from_iterable(map(encoder.__getitem__, pieces.findall(first))))
            out.extend(chain.from_iterable(map(spaced.__getitem__, rest)))
        return out

    return encode


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text.

    A null text counts as empty and has no ids. A column already named ``ids``
    is replaced; all others, and repeated rows, are kept.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    docs = docs.drop(ids)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                encoded = [encode(t or "") for t in batch.column(at).to_pylist()]
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                flat = np.concatenate([np.frombuffer(e, np.int32) for e in encoded])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, flat)], [*batch.schema.names, ids])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(docs: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for.

    Every token's bytes lie in one buffer; a table of offsets says where. Null
    ids give a null text, bytes that are no valid UTF-8 the replacement
    character. A column already named ``text``'s value is replaced.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    of_letter = {c: b for b, c in enumerate(byte_letters())}
    tokens = {i: bytes(of_letter[c] for c in t) for t, i in vocabulary["ids"].items()}
    tokens |= {i: t.encode() for t, i in vocabulary["special"].items()}
    in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    buffer = np.frombuffer(b"".join(in_order), np.uint8)
    offsets = np.cumsum([0, *map(len, in_order)])
    docs = docs.drop(text)
    at = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def decoded(found: np.ndarray) -> str:
            sizes = offsets[found + 1] - offsets[found]
            ends = np.cumsum(sizes)
            places = np.repeat(offsets[found] - ends + sizes, sizes) + np.arange(sizes.sum())
            return buffer[places].tobytes().decode("utf-8", "replace")

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [decoded(x.values.to_numpy()) if x.is_valid else None for x in batch.column(at)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(text, T.StringType())]))


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: how many tokens, and digests of the ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary_path).select("doc_id", "ids")
    return decode_ids(encoded, vocabulary_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
