"""Word and shingle fingerprints of whole texts, computed on the UTF-8 bytes.

Words are maximal runs of characters other than ASCII white space.  A word's
fingerprint is a polynomial of its bytes modulo 2**64 with a final mix, so that
a whole text is hashed with a few array operations and no object per word.
Texts are taken in blocks cut at white space, which bounds the memory that a
very long text needs to a few times ``BLOCK`` bytes plus eight bytes a word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 1 << 18
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x632BE59BD9B4E019))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def blocks(data: bytes, size: int = BLOCK) -> list[tuple[int, int]]:
    """Cut ``data`` into ranges of about ``size`` bytes that end before white space."""
    cuts, at = [], 0
    while at < len(data):
        end = at + size
        while end < len(data) and data[end] not in WHITE_SPACE:
            end += 1
        cuts.append((at, min(end, len(data))))
        at = cuts[-1][1]
    return cuts


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def located_words(data: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint and the byte offset of every word of ``data``.

    ``lower`` folds A-Z to a-z first.
    """
    found, places = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for at, end in blocks(data):
        part = data[at:end]
        starts, ends = word_spans(part)
        size = max(BLOCK, 1 << len(part).bit_length())
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(
            _byte_values(lower)[np.frombuffer(part, dtype=np.uint8)] * powers(BASE, size)[: len(part)],
            out=sums[1:],
        )
        found.append(mix((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts]))
        places.append(starts + at)
    return np.concatenate(found), np.concatenate(places)


def word_hashes(data: bytes, lower: bool = False) -> np.ndarray:
    """The fingerprints alone of ``located_words``."""
    return located_words(data, lower)[0]


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint per ``n`` consecutive words, in text order.

    A text of fewer words has one shingle, its whole sequence; no words, none.
    """
    if len(words) == 0:
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total + words[i : len(words) - n + 1 + i])
    return total
