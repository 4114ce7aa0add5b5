"""64-bit hashes of words and word sequences, computed for many texts at once.

Words are the runs of bytes between ASCII white space. A sequence hash is a
polynomial in its elements' hashes, so the hashes of all windows of a length
come from one running sum.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each start and end."""
    n = len(values)
    powers = np.full(n + 1, BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:n])])
    back = np.full(n + 1, INVERSE)
    back[0] = 1
    return mixed((sums[ends] - sums[starts]) * np.cumprod(back)[starts])


class Words:
    """The words of some texts, in one sequence: their hashes, and the place where each text begins."""

    def __init__(self, texts: list[bytes]):
        self.letters = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = np.concatenate([[True], SPACE[self.letters]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = span_hashes(LETTERS[self.letters], self.starts, self.ends)
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words within one text."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        starts = starts[self.text[starts] == self.text[starts + size - 1]]
        return starts, span_hashes(self.hashes, starts, starts + size)


def utf8(text: str | None, lower: bool = True) -> bytes:
    """The bytes of a text, none if it is null; ``lower`` makes A to Z small."""
    found = (text or "").encode()
    return found.lower() if lower else found
