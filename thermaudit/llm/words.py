"""Words of Arrow text columns as numpy arrays: positions, texts and 64-bit hashes.

The corpus operators look at every word of every text. Doing that on Python strings costs
an object per word; here a task works on the UTF-8 buffer of the Arrow column itself, a few
megabytes at a time, so memory stays bounded however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are taken together up to so many bytes; a longer text is taken alone.
SLICE_BYTES = 2 << 20
#: Bytes hashed at once, small enough for the processor's cache.
_BLOCK = 1 << 16

_U = np.uint64
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=_U) * _U(2) + _U(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each byte counts as in a hash."""

    inside: np.ndarray
    values: np.ndarray
    folds: bool


def _alphabet(inside: np.ndarray, fold: bool) -> Alphabet:
    order = np.arange(256)
    if fold:
        order[65:91] += 32
    return Alphabet(inside, _VALUES[order], fold)


_ALL = np.arange(256)
_SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
_ALNUM = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)

#: Runs without ASCII white space, letters as they are.
SPACED = _alphabet(_SPACED, False)
#: The same with A-Z read as a-z.
SPACED_FOLDED = _alphabet(_SPACED, True)
#: Runs of digits, letters and all non-ASCII characters, with A-Z read as a-z.
ALNUM_FOLDED = _alphabet(_ALNUM, True)
#: Runs without blanks, tabs, line ends and the marks `.,;:!?`, with A-Z read as a-z.
PHRASE_WORDS = _alphabet(~np.isin(_ALL, np.frombuffer(b" \t\n\x0b\x0c\r.,;:!?", np.uint8)), True)


class Words(NamedTuple):
    """Words in the order of the texts: the text each lies in, its first and last byte
    (exclusive) and its hash. first[i]:first[i + 1] are the words of text i."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; a NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text exclusive, bytes, offsets) of runs of texts up to `limit` bytes."""
    data, offsets = text_buffer(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (splitmix64's finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: Alphabet) -> np.ndarray:
    """Hashes of the byte ranges start[i]:end[i], which must be in order and not overlap."""
    out = np.empty(len(start), _U)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        high = end[j - 1]
        if high - low > _BLOCK:  # longer than a block
            word = data[low:high].tobytes()
            out[i] = xxhash.xxh3_64_intdigest(word.lower() if letters.folds else word)
        else:
            sums = np.zeros(high - low + 1, _U)
            np.cumsum(letters.values[data[low:high]] * _POWER[: high - low], out=sums[1:])
            a, b = start[i:j] - low, end[i:j] - low
            out[i:j] = (sums[b] - sums[a]) * _INVERSE[a]
        i = j
    return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet, cuts: np.ndarray | None = None) -> Words:
    """The words of every text in `data`; a word is also cut before each byte in `cuts`."""
    n = len(data)
    inside = np.zeros(n + 2, np.bool_)
    inside[1:-1] = letters.inside[data]
    flips = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = flips[0::2], flips[1::2]
    cuts = np.unique(offsets[1:-1] if cuts is None else np.concatenate([offsets[1:-1], cuts]))
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends in a word and the next begins with one
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(text, start, end, hash_spans(data, start, end, letters), first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of `size` consecutive words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    total = words.hash[:n] * _FACTORS[0]
    for k in range(1, size):
        total += words.hash[k : n + k] * _FACTORS[k % 64] ** _U(1 + k // 64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return at, mix(total[at])


def sums_by(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of values[first[i]:first[i + 1]] for each i; empty ranges give 0."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind in "uf" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
