"""Benchmark passages in training documents, found with suffix arrays over the documents.

The corpus is cut into shards (a few megabytes of text each). A shard's suffix array sorts the
word positions at which a benchmark passage can begin; every suffix of every benchmark item is
looked up in it by binary search, and each place found is extended to the longest verbatim
match. Nothing but the benchmark travels: it is sent to all tasks in blocks of bounded size.

Positions whose first three words begin no benchmark suffix can't match and stay out of the
array. Suffixes are sorted by as many words as a match must have, which fixes the range of a
suffix in the array; longer matches come from the extension.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.tables import corpus_table
from thermaudit.llm.words import ALNUM_FOLDED, Words, find_words, mix, sums_by, text_buffer, text_slices

#: Words of a match at least; a shorter item must match as a whole.
LEAST_MATCH = 10
#: Bytes of benchmark text held and sent to the tasks at once.
BLOCK_BYTES = 8 << 20

#: Pairs of a document place and a benchmark place extended at once.
PAIRS = 1 << 18

_LEAD = 3
_FILTER_BITS = 22
_CODE_BITS = 21
_U = np.uint64


class Suffixes(NamedTuple):
    """Benchmark suffixes that need the same number of matching words."""

    least: int
    at: np.ndarray  # first word of each suffix, in the order of keys
    keys: np.ndarray
    leads: np.ndarray  # which hashes of leading words occur


class Benchmark(NamedTuple):
    """One block of benchmark items as numbered words."""

    vocabulary: np.ndarray
    codes: np.ndarray
    item: np.ndarray  # number of the item of each word
    first: np.ndarray
    ids: list
    suffixes: list[Suffixes]


def _keys(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The `length` word numbers from each position on, as byte strings that sort alike."""
    packed = np.zeros((len(at), -(-length // 3)), _U)
    for k in range(length):
        packed[:, k // 3] |= codes[at + k].astype(_U) << _U(_CODE_BITS * (2 - k % 3))
    width = packed.shape[1] * 8
    return packed.astype(">u8").view(f"S{width}").reshape(-1)


def _lead(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(at), _U)
    for k in range(min(_LEAD, length)):
        total = total * _U(0x9E3779B97F4A7C15) + codes[at + k].astype(_U)
    return mix(total) >> _U(64 - _FILTER_BITS)


def index_benchmark(ids: list, texts: list[str | None], least: int = LEAST_MATCH) -> Benchmark:
    """Numbers the words of the items and sorts their suffixes. Items without words are left out
    of every result."""
    words = find_words(*text_buffer(pa.array(texts, pa.large_string())), ALNUM_FOLDED)
    vocabulary = np.unique(words.hash)
    if len(vocabulary) >= 1 << _CODE_BITS:
        raise ValueError("a block of the benchmark has too many different words; use smaller blocks")
    codes = np.searchsorted(vocabulary, words.hash) + 1
    length = np.diff(words.first)
    needed, left = np.minimum(length, least)[words.text], words.first[words.text + 1] - np.arange(len(codes))
    suffixes = []
    for need in np.unique(needed).tolist():
        at = np.flatnonzero((needed == need) & (left >= need))
        keys = _keys(codes, at, need)
        order = np.argsort(keys, kind="stable")
        leads = np.zeros(1 << _FILTER_BITS, np.bool_)
        leads[_lead(codes, at, need)] = True
        suffixes.append(Suffixes(need, at[order], keys[order], np.packbits(leads)))
    return Benchmark(vocabulary, codes, words.text, words.first, ids, suffixes)


def _places(suffixes: Suffixes, codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document word, benchmark word) of all pairs that agree in the needed number of words, some
    suffixes at a time: a passage that many items share may stand in a document many times."""
    need = suffixes.least
    at = np.flatnonzero(left >= need)
    for k in range(min(_LEAD, need)):
        at = at[codes[at + k] > 0]
    leads = _lead(codes, at, need).astype(np.int64)
    at = at[(suffixes.leads[leads >> 3] >> (7 - (leads & 7))) & 1 > 0]
    keys = _keys(codes, at, need)
    order = np.argsort(keys, kind="stable")  # the suffix array of this shard
    array, keys = at[order], keys[order]
    low = np.searchsorted(keys, suffixes.keys, "left")
    count = np.searchsorted(keys, suffixes.keys, "right") - low
    hit = np.flatnonzero(count)
    total = np.cumsum(count[hit])
    for own in np.split(hit, np.flatnonzero(np.diff(total // PAIRS)) + 1):
        begin, size = low[own], count[own]
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        yield array[place], np.repeat(suffixes.at[own], size)


def _numbered(benchmark: Benchmark, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of each document word in the benchmark's vocabulary (0: not there), and how many
    words its text has from there on."""
    found = np.minimum(np.searchsorted(benchmark.vocabulary, words.hash), max(0, len(benchmark.vocabulary) - 1))
    known = benchmark.vocabulary[found] == words.hash if len(benchmark.vocabulary) else np.zeros(len(found), np.bool_)
    return np.where(known, found + 1, 0), words.first[words.text + 1] - np.arange(len(found))


def longest_matches(benchmark: Benchmark, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document word, benchmark word, length) of every verbatim match that can't be extended to
    either side, in portions of bounded size."""
    codes, left = _numbered(benchmark, words)
    begin, stop = words.first[words.text], words.first[words.text + 1]
    for suffixes in benchmark.suffixes:
        for x, y in _places(suffixes, codes, left):
            inner = (x > begin[x]) & (y > benchmark.first[benchmark.item[y]])
            longer = inner & (codes[x - 1] == benchmark.codes[y - 1])
            x, y = x[~longer], y[~longer]
            length = np.full(len(x), suffixes.least)
            open_ = np.arange(len(x))
            while len(open_):
                a, b = x[open_] + length[open_], y[open_] + length[open_]
                fits = (a < stop[x[open_]]) & (b < benchmark.first[benchmark.item[y[open_]] + 1])
                open_, a, b = open_[fits], a[fits], b[fits]
                open_ = open_[codes[a] == benchmark.codes[b]]
                length[open_] += 1
            yield x, y, length


def benchmark_blocks(items: DataFrame, least: int, block_bytes: int) -> list[Broadcast]:
    """Sends the items (item_id, text) to the executors, in blocks of up to `block_bytes` of text
    (or one item); an item is read and indexed once."""
    context, blocks = items.sparkSession.sparkContext, []
    ids, texts, size = [], [], 0

    def send() -> None:
        blocks.append(context.broadcast(index_benchmark(ids, texts, least)))

    for item, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if texts and size + len(text) * 2 > block_bytes:
            send()
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text) * 2
    send()
    return blocks


def _columns(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The columns read, and the type of item_id: whole numbers stay such, all else becomes text."""
    kind = "bigint" if items.schema["item_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "string"
    items = items.select(F.col("item_id").cast(kind).alias("item_id"), F.col("text").cast("string").alias("text"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), items, kind


def benchmark_matches(docs: DataFrame, items: DataFrame, least: int = LEAST_MATCH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, matches) of every row of `docs` (reads doc_id, text).

    `matches` lists the longest verbatim matches with `items` (item_id, text): the item, the first
    word in it and in the document (from 0) and the length in words. Matches have `least` words or
    are whole shorter items. Words are runs of digits, letters and non-ASCII characters, A-Z read
    as a-z. Texts that are NULL or without words match nothing. A text that repeats what many items
    share has a match for each pair of places; `benchmark_overlap` sums them up without listing them.
    """
    docs, items, kind = _columns(docs, items)
    blocks = benchmark_blocks(items, least, block_bytes)
    match = pa.struct({"item_id": pa.int64() if kind == "bigint" else pa.string(), "item_word": pa.int64(), "doc_word": pa.int64(), "length": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, ALNUM_FOLDED)
                at, found = [np.zeros(0, np.int64)], [pa.array([], match)]
                for benchmark in (block.value for block in blocks):
                    ids = pa.array(benchmark.ids, match.field("item_id").type)
                    for x, y, length in longest_matches(benchmark, words):
                        item = benchmark.item[y]
                        parts = [ids.take(pa.array(item)), pa.array(y - benchmark.first[item]), pa.array(x - words.first[words.text[x]]), pa.array(length)]
                        at.append(x)
                        found.append(pa.StructArray.from_arrays(parts, fields=list(match)))
                at = np.concatenate(at)
                order = np.argsort(at, kind="stable")
                bounds = np.searchsorted(at[order], words.first).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "n_words": pa.array(np.diff(words.first)),
                        "matches": pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(found).take(pa.array(order))),
                    }
                )

    fields = f"item_id {kind}, item_word bigint, doc_word bigint, length bigint"
    return docs.mapInArrow(run, f"doc_id bigint, n_words bigint, matches array<struct<{fields}>>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, least: int = LEAST_MATCH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every row of `docs`: the number of its words inside any
    of the matches that `benchmark_matches` lists, and the items these are with. Matches are summed
    up as they are found, so memory grows with the words and items, not with their pairs."""
    docs, items, kind = _columns(docs, items)
    blocks = benchmark_blocks(items, least, block_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, ALNUM_FOLDED)
                depth = np.zeros(len(words.hash) + 1, np.int64)  # matches that begin less those that end
                texts, names = [np.zeros(0, np.int64)], [pa.array([], pa.int64() if kind == "bigint" else pa.string())]
                for benchmark in (block.value for block in blocks):
                    size, pairs = max(1, len(benchmark.ids)), np.zeros(0, np.int64)
                    for x, y, length in longest_matches(benchmark, words):
                        depth += np.bincount(x, minlength=len(depth)) - np.bincount(x + length, minlength=len(depth))
                        pairs = np.union1d(pairs, words.text[x] * size + benchmark.item[y])
                    texts.append(pairs // size)
                    names.append(pa.array(benchmark.ids, names[0].type).take(pa.array(pairs % size)))
                texts = np.concatenate(texts)
                order = np.argsort(texts, kind="stable")
                bounds = np.searchsorted(texts[order], np.arange(j - i + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "n_words": pa.array(np.diff(words.first)),
                        "n_hit": pa.array(sums_by(words.first, np.cumsum(depth)[:-1] > 0)),
                        "item_ids": pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(names).take(pa.array(order))),
                    }
                )

    return docs.mapInArrow(run, f"doc_id bigint, n_words bigint, n_hit bigint, item_ids array<{kind}>")


def without_benchmark_text(docs: DataFrame, items: DataFrame, least: int = LEAST_MATCH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs`, all columns, without the rows whose text has a match with the benchmark."""
    blocks = benchmark_blocks(items, least, block_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, ALNUM_FOLDED)
                clean = np.ones(j - i, np.bool_)
                for block in blocks:
                    for x, _, _ in longest_matches(block.value, words):
                        clean[words.text[x]] = False
                yield batch.slice(i, j - i).filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in the benchmark, and in which items."""
    found = benchmark_overlap(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("item_ids", lambda item: item.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
