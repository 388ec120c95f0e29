"""Near-duplicate documents by 64-bit fingerprints: SimHash, compared around the anchors of a code.

Two documents are linked when their fingerprints differ in few bits. The anchors are the code words
of a covering code: two binary Golay codes of 23 bits side by side, so that every fingerprint has one
anchor, its home, within a distance of 6 on those 46 bits. If y differs from x in d bits, y lies within
6 + d of x's home. So each fingerprint goes to its home once, and as a visitor to every anchor within
6 + d (78 on average for d = 2). Visitors are compared with those at home there, on all 64 bits, and no
link is missed.

Copies share one fingerprint and are compared once. A fingerprint has at most 2,080 others within two
bits, so links grow in proportion to the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.components import connected_components
from thermaudit.llm.tables import corpus_table, pinned
from thermaudit.llm.words import SPACED_FOLDED, find_words, text_slices

#: Words of a shingle.
SHINGLE = 3
#: Fingerprints at home at one anchor that one task compares with its visitors.
AT_HOME = 4096
#: Shingles hashed at once.
_BLOCK = 1 << 16
#: Bits of one Golay code, its generator polynomial and its covering radius.
_LENGTH, _GENERATOR, _RADIUS = 23, 0b101011100011, 3

_U = np.uint64


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SimHash of each text: a bit is 1 if it is set in over half the XXH64 hashes (seed 42) of the
    text's shingles, repeats included. A text of fewer words is one shingle, one without words gives 0."""
    words = find_words(data, offsets, SPACED_FOLDED)
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1  # where words end once they are parted by one blank each
    start = end - size
    spaced = np.full(len(data) + len(size) + 1, 0x20, np.uint8)
    letters = np.arange(size.sum()) + np.repeat(words.start - (np.cumsum(size) - size), size)
    spaced[letters + np.repeat(start - words.start, size)] = data[letters]
    raw = spaced.tobytes().lower()

    last = words.first[1:][words.text] - 1
    at = np.arange(len(size))
    at = at[(at + SHINGLE - 1 <= last) | (at == words.first[words.text])]
    text, start, end = words.text[at], start[at], end[np.minimum(at + SHINGLE - 1, last[at])]
    ones = np.zeros((len(offsets) - 1, 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(at), _BLOCK):
        spans = zip(start[i : i + _BLOCK].tolist(), end[i : i + _BLOCK].tolist())
        hashes = np.array([digest(raw[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[i : i + _BLOCK]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        ones[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    shingles = np.bincount(text, minlength=len(ones))
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").reshape(-1)


class Golay(NamedTuple):
    """Decoding tables of the binary Golay code. `remainder` of a 23-bit value tells its errors;
    near[first[r, d] : first[r, d + 1]] are the changes that lead from a value with remainder r to the
    code words at distance d."""

    remainder: np.ndarray
    errors: np.ndarray
    near: np.ndarray
    first: np.ndarray


@functools.cache
def golay(reach: int) -> Golay:
    """The tables, with the code words up to a distance of `reach`."""
    remainder = np.zeros(1 << _LENGTH, np.int16)
    rest = 1
    for bit in range(_LENGTH):
        remainder[1 << bit : 2 << bit] = remainder[: 1 << bit] ^ rest
        rest <<= 1
        if rest >> 11:
            rest ^= _GENERATOR
    values = np.arange(1 << _LENGTH, dtype=np.int32)
    weight = np.bitwise_count(values)
    close = values[weight <= _RADIUS]
    errors = np.zeros(1 << 11, np.int32)
    errors[remainder[close]] = close
    # A change leads from r to a code word when it has the remainder r itself.
    close = values[weight <= reach]
    key = remainder[close].astype(np.int64) * (reach + 2) + weight[close]
    order = np.argsort(key, kind="stable")
    first = np.searchsorted(key[order], np.arange((1 << 11) * (reach + 2)))
    return Golay(remainder, errors, close[order], first.reshape(1 << 11, reach + 2))


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = (1 << _LENGTH) - 1
    return (prints & _U(low)).astype(np.int64), (prints >> _U(_LENGTH) & _U(low)).astype(np.int64)


def home_anchor(prints: np.ndarray) -> np.ndarray:
    """The anchor that each fingerprint is at home at."""
    code = golay(2 * _RADIUS)
    a, b = (half ^ code.errors[code.remainder[half]] for half in _halves(prints))
    return a | b << _LENGTH


def visited_anchors(prints: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """(places in `prints`, anchors): every anchor within the covering radius plus `differing`."""
    reach = 2 * _RADIUS + differing
    code = golay(reach)
    a, b = _halves(prints)
    first, second = code.first[code.remainder[a]], code.first[code.remainder[b]]
    places, anchors = [], []
    for d in range(reach + 1):  # d bits differ in the first half, the rest in the second
        rows = second[:, reach - d + 1] - second[:, 0]
        total = (first[:, d + 1] - first[:, d]) * rows
        at = np.repeat(np.arange(len(prints)), total)
        i, k = np.divmod(np.arange(len(at)) - np.repeat(np.cumsum(total) - total, total), rows[at])
        places.append(at)
        anchors.append(a[at] ^ code.near[first[at, d] + i] | (b[at] ^ code.near[second[at, 0] + k]) << _LENGTH)
    return np.concatenate(places), np.concatenate(anchors)


def _print_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in text_slices(batch.column(1)):
            prints = fingerprints(data, offsets).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column(0).slice(i, j - i), "print": pa.array(prints)})


def _at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"anchor": home_anchor(batch.column(0).to_numpy().view(_U)), "print": batch.column(0)})


def _cell(anchor: np.ndarray) -> np.ndarray:
    """Number of an anchor, below 2 ** 24: the upper 12 bits of a code word tell it from all others."""
    return anchor >> 11 & 0xFFF | (anchor >> (_LENGTH + 11)) << 12


def _visits(differing: int, parts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (anchor, part, visitor) for every anchor where somebody is at home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                prints = batch.column(0).slice(i, 2000).to_numpy().view(_U)
                at, anchor = visited_anchors(prints, differing)
                times = parts[_cell(anchor)].astype(np.int64)
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at, anchor = np.repeat(at, times), np.repeat(anchor, times)
                yield pa.record_batch({"anchor": anchor, "part": part, "visitor": prints[at].view(np.int64)})

    return run


def fingerprint_links(prints: DataFrame, differing: int = 2, at_home: int = AT_HOME) -> DataFrame:
    """(print, visitor): all pairs of different fingerprints (the one bigint column of `prints`, without
    repeats) that differ in `differing` bits or fewer; some pairs come twice."""
    homes = pinned(prints.mapInArrow(_at_home, "anchor bigint, print bigint"))
    # One byte for each of the 2 ** 24 anchors: into how many parts those at home are dealt.
    filled = homes.groupBy("anchor").agg(F.least(F.ceil(F.count("*") / at_home), F.lit(255)).cast("short").alias("parts"))
    filled = filled.toArrow()
    parts = np.zeros(1 << 24, np.uint8)
    parts[_cell(filled.column(0).to_numpy())] = filled.column(1).to_numpy()
    visits = prints.mapInArrow(_visits(differing, parts), "anchor bigint, part bigint, visitor bigint")
    sizes = homes.groupBy("anchor").agg(F.least(F.ceil(F.count("*") / at_home), F.lit(255)).alias("parts"))
    dealt = homes.join(sizes, "anchor").select("anchor", F.expr("pmod(xxhash64(print), parts)").alias("part"), "print")
    return (
        visits.join(dealt, ["anchor", "part"])
        .where((F.col("print") != F.col("visitor")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("visitor"))) <= differing))
        .select("print", "visitor")
    )


def fingerprint_groups(docs: DataFrame, differing: int = 2, at_home: int = AT_HOME) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs` (reads doc_id and text).

    Words are runs without ASCII white space, A-Z read as a-z. component_id is the smallest doc_id
    reachable over links, the document's own included. Texts that are NULL, empty or blank have the
    fingerprint zero and are linked like any other. Repeated rows give repeated results; a NULL doc_id
    names no group.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    printed = pinned(docs.mapInArrow(_print_documents, "doc_id bigint, print bigint"))
    classes = pinned(printed.groupBy("print").agg(F.min("doc_id").alias("least")))
    groups = connected_components(fingerprint_links(classes.select("print"), differing, at_home))
    classes = classes.join(groups.withColumnRenamed("node", "print"), "print", "left")
    classes = classes.withColumn("component", F.coalesce("component", "print"))
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(named, "component").select("print", "component_id")
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return fingerprint_groups(corpus_table(spark, folder, "documents"))
