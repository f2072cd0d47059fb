"""Words of a text column as 64-bit hashes, computed on whole Arrow buffers with numpy.

Tasks that compare texts by runs of words (shingles, k-grams, windows) need the words only
as numbers. Hashing all words of a batch at once keeps Python out of the per-word loop, and
memory stays a small multiple of the batch's bytes, however long one text is.

A hash depends on the word's bytes alone, so every task and every run gives equal words
equal hashes. Upper-case ASCII letters count as lower-case; other letters stay as they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Bytes of words separated by ASCII white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

_SLICE = 1 << 20  # bytes hashed at a time
_rng = np.random.Generator(np.random.PCG64(20240229))
_NEAR = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR[0] = 1  # so that a short word hashes alike with and without long ones beside it


class Words(NamedTuple):
    hash: np.ndarray  # uint64, all words of all rows in order
    start: np.ndarray  # int64, rows + 1 entries: row r has words start[r]:start[r + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's first byte; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def lower(raw: np.ndarray) -> np.ndarray:
    """The bytes with ASCII letters in lower case."""
    return _LOWER[raw]


class Spans(NamedTuple):
    text: np.ndarray  # uint8, the bytes of all rows
    first: np.ndarray  # each word's first byte
    size: np.ndarray  # each word's length in bytes
    start: np.ndarray  # rows + 1 entries: row r has words start[r]:start[r + 1]


def word_spans(column: pa.Array, letters: np.ndarray = ALNUM, fold: bool = True) -> Spans:
    """Find every word of every row; ``letters`` says which bytes words are made of."""
    raw, rows = utf8(column)
    low = lower(raw) if fold else raw
    inside = letters[low]
    after = np.zeros_like(inside)  # whether the byte before, in the same row, is in a word
    after[1:] = inside[:-1]
    after[rows[:-1][rows[:-1] < len(raw)]] = False
    first = np.flatnonzero(inside & ~after)
    # A word's bytes: from it up to the next first byte, only gaps follow.
    size = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    return Spans(low, first, size, np.searchsorted(first, rows))


def hash_spans(text: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash the bytes ``text[first:first + size]`` of every span; no span may be empty."""
    out = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        upto = max(done + 1, int(np.searchsorted(first, first[done] + _SLICE)))
        begin, length = first[done:upto], size[done:upto]
        total = np.cumsum(length)
        place = np.arange(total[-1]) - np.repeat(total - length, length)
        value = text[place + np.repeat(begin, length)].astype(np.uint64) * _NEAR[place & 4095]
        if length.max() > 4096:
            value *= _FAR[(place >> 12) & 4095]
        out[done:upto] = np.add.reduceat(value, total - length) + length.astype(np.uint64)
        done = upto
    return mix(out)


def hash_words(column: pa.Array, letters: np.ndarray = ALNUM) -> Words:
    """Hash every word of every row."""
    found = word_spans(column, letters)
    return Words(hash_spans(found.text, found.first, found.size), found.start)


def grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and which of them lie within one row.

    Entry i is the run that starts at word i; runs that cross into the next row are marked
    false. There are ``len(words.hash) - k + 1`` entries (none when that is negative).
    """
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total += words.hash[j : j + n] * _NEAR[j & 4095] ^ np.uint64(j)
    ends = np.repeat(words.start[1:], np.diff(words.start))[:n]
    return mix(total), np.arange(n) + k <= ends
