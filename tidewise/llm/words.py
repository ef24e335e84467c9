"""Words of a text as 64-bit hashes, and sets of word shingles.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial over its bytes; prefix sums give the hashes of all
words of a text in a few array operations.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b"\t\n\v\f\r "
PIECE_BYTES = 1 << 16

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = 1 << max(12, (n - 1).bit_length())
    if size not in _tables:
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        if size > PIECE_BYTES:  # one very long word: don't keep its table
            return np.cumprod(up), np.cumprod(down)
        _tables[size] = np.cumprod(up), np.cumprod(down)
    return _tables[size]


def _pieces(data: np.ndarray, word: np.ndarray):
    """Cut a long text at white space, so that memory stays bounded for texts of any length."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        gaps = np.flatnonzero(~word[at + PIECE_BYTES // 2 : at + PIECE_BYTES])
        if len(gaps):
            end = at + PIECE_BYTES // 2 + int(gaps[-1])
        else:  # a word longer than a piece stays whole
            later = np.flatnonzero(~word[at + PIECE_BYTES :])
            end = at + PIECE_BYTES + int(later[0]) if len(later) else len(data)
        yield data[at:end], word[at:end]
        at = end
    yield data[at:], word[at:]


def word_hashes(text: bytes, is_word: np.ndarray = _IS_WORD) -> np.ndarray:
    """One hash per word of ``text``, in order. ``is_word`` says which byte values belong to words."""
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    found = []
    for codes, word in _pieces(data, is_word[data]):
        edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        found.append(mix((sums[ends] - sums[starts]) * down[starts] + lengths))
    return found[0] if len(found) == 1 else np.concatenate(found)


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and ends, in bytes."""
    edges = np.flatnonzero(np.diff(_IS_WORD[np.frombuffer(text, dtype=np.uint8)], prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each start and end (exclusive), a hash of the words between them."""
    up, down = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each position, a hash of the words at ``offsets`` from it; positions reaching past the end are left out."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, len(offsets), dtype=np.uint64)
    factor = 1
    for o in offsets:
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += words[o : o + n] * np.uint64(factor)
    return mix(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A text with fewer words has one shingle, its whole word sequence. A text
    without words, or null, has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    found = sequence_hashes(words, tuple(range(min(width, len(words)))))
    found.sort()
    # np.unique looks integers up in a hash table first, which takes several times as long for one text.
    return found[np.append(True, found[1:] != found[:-1])]
