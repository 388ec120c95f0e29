"""Phrases of two to four words whose words stand together more often than alone.

1. Every task counts the words of its texts. Words rarer than a phrase has to be can't be part of
   one; a bit map of fixed size, sent to all tasks, marks the others.
2. Every place where two or more such words follow each other is a suffix: a pointer to up to four
   words. Equal suffixes of a slice of text become one row with a count.
3. The suffixes are routed by their two leading words and sorted by a multikey three-way quicksort,
   which looks at one word at a time. The part equal to the pivot holds all suffixes that begin with
   the same words, so its size is that phrase's count; parts that are too small are given up unsorted.
   Leading pairs that hold a notable share of a corpus are few. Their suffixes are dealt out by all
   four words, and the counts of the parts are added up.
4. The counts of a phrase and of the parts it can be cut into give its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermaudit.llm.near_duplicates import whole_groups
from thermaudit.llm.tables import corpus_table, pinned
from thermaudit.llm.words import PHRASE_WORDS, Words, find_words, mix, text_slices

#: Words of the longest phrases.
LONGEST = 4
#: Bits of the map of frequent words (4 MB, whatever the corpus).
SIEVE_BITS = 1 << 25
#: Leading pairs with at least 1 / HOT of all words are dealt out; there are at most 2 * HOT of them.
HOT = 4096
#: Words whose suffixes are sorted together.
BUCKET_WORDS = 500_000
#: Words with a two-byte code; the table that finds them has four times as many cells.
COMMON = (1 << 16) - 1
#: Suffixes packed into one row between tasks.
PACKED = 64
#: Bytes of text whose equal suffixes become one row.
SLICE_BYTES = 4 << 20

_U = np.uint64
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """(languages, bytes, words, ids, joined) of slices of (lang, text) rows. An id stands for a word
    of one language and is never 0; joined[i] tells whether word i + 1 follows word i in a piece."""
    for batch in batches:
        for i, j, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            words = find_words(data, offsets, PHRASE_WORDS)
            if not len(words.hash):
                continue
            langs = batch.column(0).slice(i, j - i).dictionary_encode()
            names = np.array([xxhash.xxh3_64_intdigest(x) for x in langs.dictionary.to_pylist()], _U)
            ids = np.maximum(mix(words.hash + names[langs.indices.to_numpy()][words.text]), _U(1))
            breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
            joined = (words.text[1:] == words.text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
            yield langs, data, words, ids, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each slice with their counts, and pairs that hold a notable share of the slice."""
    for langs, data, words, ids, joined in _word_slices(batches):
        at, n = _distinct(ids)
        raw = data.tobytes()
        texts = [raw[a:b].lower() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
        lang = langs.dictionary.take(langs.indices.take(pa.array(words.text[at])))
        yield pa.record_batch({"id": ids[at].view(np.int64), "lang": lang, "word": pa.array(texts, pa.binary()), "n": pa.array(n)})
        pairs = pair_keys(ids[:-1], ids[1:])[joined]
        least = -(-len(ids) // (2 * HOT))
        cell = (pairs & _U(0xFFFF)).astype(np.int64)
        pairs = pairs[np.bincount(cell, minlength=1 << 16)[cell] >= least]
        at, n = _distinct(pairs)
        found, n = pairs[at[n >= least]], n[n >= least]
        nothing = pa.nulls(len(found))
        yield pa.record_batch(
            {"id": found.view(np.int64), "lang": nothing.cast(pa.string()), "word": nothing.cast(pa.binary()), "n": pa.array(n)}
        )


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, counts): a place of each different key, in the order of the keys."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return order[first], np.diff(np.append(first, len(keys)))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each pair of words."""
    return mix(first * _U(3) + mix(second))


class Codes(NamedTuple):
    """Two-byte codes from 1 on for the most frequent words: by cell of the table, and the id of each
    code. Of words with the same cell only one has a code; the others keep their ids."""

    cells: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        cells = np.zeros(4 * (COMMON + 1), np.uint16)
        cells[(ids % _U(len(cells))).astype(np.int64)] = np.arange(1, len(ids) + 1)
        return cls(cells, np.append(_U(0), ids))

    def shorten(self, ids: np.ndarray) -> np.ndarray:
        code = self.cells[(ids % _U(len(self.cells))).astype(np.int64)]
        return np.where(self.ids[code] == ids, code, ids)

    def restore(self, ids: np.ndarray) -> np.ndarray:
        common = ids <= COMMON
        return np.where(common, self.ids[np.where(common, ids, 0).astype(np.int64) % len(self.ids)], ids)


def _runs(bucket: np.ndarray, suffixes: np.ndarray) -> pa.RecordBatch:
    """Rows (bucket, bytes per number, packed) from suffixes sorted by bucket."""
    place = np.arange(len(bucket))
    new = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
    at = np.flatnonzero(new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % PACKED == 0))
    offsets = (np.append(at, len(bucket)) * suffixes.strides[0]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(suffixes)])
    width = np.full(len(at), suffixes.itemsize, np.int32)
    return pa.record_batch({"bucket": bucket[at].astype(np.int64), "width": width, "packed": packed})


def _suffixes(sieve: np.ndarray, hot: np.ndarray, codes: Codes, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (bucket, width, packed): runs of up to PACKED suffixes of a slice, each as four words, 0
    standing for none, and a count. Suffixes of common words take two bytes a number. Those of hot pairs
    get buckets of their own, numbered from `buckets` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, ids, joined in _word_slices(batches):
            cell = (ids % _U(SIEVE_BITS)).astype(np.int64)
            known = (sieve[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(np.bool_)
            reach = np.zeros(len(ids) + LONGEST, np.int8)  # frequent words from here on, four at most
            follows = np.append(joined, False)
            for _ in range(LONGEST):
                reach[: len(ids)] = known * (1 + follows * reach[1 : len(ids) + 1])
            at = np.flatnonzero(reach[: len(ids)] > 1)
            if not len(at):
                continue
            padded = np.concatenate([ids, np.zeros(LONGEST, _U)])
            columns = [np.where(reach[at] > k, padded[at + k], _U(0)) for k in range(LONGEST)]
            pairs = pair_keys(columns[0], columns[1])
            rest = pair_keys(pairs + columns[2], columns[3])
            # Sorted by pair, so that rows alike lie together, which shrinks what is shuffled.
            first, n = _distinct(pairs & _U(0xFFFFFFFF00000000) | rest >> _U(32))
            pairs, rest = pairs[first], rest[first]
            bucket = np.where(np.isin(pairs, hot), _U(buckets) + rest % _U(buckets), pairs % _U(buckets))
            order = np.argsort(bucket, kind="stable")
            bucket, first = bucket[order], first[order]
            packed = np.stack([codes.shorten(column[first]) for column in columns] + [n[order].astype(_U)], axis=1)
            narrow = (packed <= COMMON).all(axis=1)
            yield _runs(bucket[narrow], packed[narrow].astype(np.uint16))
            yield _runs(bucket[~narrow], packed[~narrow])

    return run


def frequent_prefixes(suffixes: list[np.ndarray], weight: np.ndarray, least: int) -> list[list[tuple[int, int]]]:
    """For each length, (row, count) of the prefixes that begin suffixes with a total weight of `least`
    or more, each shown by one of its rows. suffixes[k] holds the k-th words, 0 for none.

    A multikey three-way quicksort: a part is split at the word of its middle suffix. Smaller and
    larger words are split again at the same depth, equal ones one word deeper. Parts lighter than
    `least` are dropped.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in suffixes]
    rows = np.arange(len(weight))
    parts = [(0, rows, suffixes[0], weight)] if len(rows) else []
    while parts:
        depth, rows, words, weight = parts.pop()
        pivot = words[len(words) // 2]
        equal = words == pivot
        for side in (words < pivot, words > pivot):
            own = weight[side]
            if len(own) and np.add.reduce(own) >= least:
                parts.append((depth, rows[side], words[side], own))
        own = weight[equal]
        total = int(np.add.reduce(own))
        if pivot and total >= least:
            rows = rows[equal]
            found[depth].append((rows[0], total))
            if depth + 1 < len(suffixes):
                parts.append((depth + 1, rows, suffixes[depth + 1][rows], own))
    return found


def _count_phrases(least: int, codes: Codes, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket"]):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(a, b - a)
                narrow, wide = (group.filter(pc.equal(group.column("width"), k)).column("packed").to_pylist() for k in (2, 8))
                packed = np.concatenate([np.frombuffer(b"".join(narrow), np.uint16).astype(_U), np.frombuffer(b"".join(wide), _U)])
                *own, weight = packed.reshape(-1, LONGEST + 1).T.copy()
                weight, enough = weight.astype(np.int64), 1
                if table.column("bucket")[a].as_py() < buckets:  # all suffixes of each leading pair are here: give up the rare pairs
                    cell = (pair_keys(own[0], own[1]) >> _U(44)).astype(np.int64)
                    kept = np.flatnonzero(np.bincount(cell, weight, 1 << 20)[cell] >= least)
                    own, weight, enough = [column[kept] for column in own], weight[kept], least
                found = frequent_prefixes(own, weight, enough)
                for length in range(2, LONGEST + 1):
                    if found[length - 1]:
                        rows, counts = np.array(found[length - 1], np.int64).T
                        words = np.stack([column[rows] for column in own[:length]], axis=1).reshape(-1)
                        words = codes.restore(words).view(np.int64)
                        first = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * length)
                        yield pa.record_batch({"words": pa.ListArray.from_arrays(first, pa.array(words)), "a": pa.array(counts)})

    return run


def _sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the map of frequent words that a task's ids set bits in."""
    for batch in batches:
        cell = batch.column(0).to_numpy().view(_U) % _U(SIEVE_BITS)
        yield pa.record_batch({"at": (cell >> _U(3)).astype(np.int32), "bits": (1 << (cell & _U(7)).astype(np.int32)).astype(np.int32)})


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(words, phrases) of `docs` (reads lang and text): each word of a language as (id, lang, word, n),
    and each phrase of two to four words found `least` times or more as (words, a), `words` being ids."""
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    counted = texts.mapInArrow(_count_words, "id bigint, lang string, word binary, n bigint")
    counted = pinned(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
    words = counted.where("word is not null")
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = total // BUCKET_WORDS + 1
    hot = counted.where(F.col("word").isNull() & (F.col("n") * (2 * HOT) >= total)).select("id").collect()
    marks = words.where(F.col("n") >= least).select("id").mapInArrow(_sieve, "at int, bits int")
    marks = marks.groupBy("at").agg(F.bit_or("bits").cast("short").alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    sieve[marks.column(0).to_numpy()] = marks.column(1).to_numpy()
    common = words.orderBy(F.desc("n"), "id").limit(COMMON).select("id").toArrow()
    codes = Codes.of(common.column(0).to_numpy().view(_U))
    suffixes = texts.mapInArrow(
        _suffixes(sieve, np.array([r.id for r in hot], np.int64).view(_U), codes, buckets),
        "bucket bigint, width int, packed binary",
    )
    sorted_ = suffixes.repartition("bucket").sortWithinPartitions("bucket")
    phrases = sorted_.mapInArrow(_count_phrases(least, codes, buckets), "words array<bigint>, a bigint")
    return words, pinned(phrases.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language in `docs` (reads lang
    and text; a NULL lang is `und`, a NULL text is empty).

    Texts are read with A-Z as a-z and cut into pieces at line ends and `.,;:!?`; a phrase is two to
    four consecutive words of a piece, found a times, `least` or more. Cut in two, its parts are
    found l and r times; the score is the share 2a / (l + r) in millionths, for the cut that gives the
    lowest. Phrases that lie within a longer one found at least `covered` percent as often are left
    out. Ties go to the more frequent phrase, then to the alphabet. n counts the words of the language.
    Repeated rows count again; no text, or none with a frequent phrase, gives no rows.
    """
    words, phrases = phrase_counts(docs, least)
    single = words.where(F.col("n") >= least).select(F.array("id").alias("words"), F.col("n").alias("a"))
    counts = phrases.unionByName(single)
    cuts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("head"), F.expr("slice(words, k + 1, size(words))").alias("tail"))
    cuts = cuts.join(counts.select(F.col("words").alias("head"), F.col("a").alias("l")), "head")
    cuts = cuts.join(counts.select(F.col("words").alias("tail"), F.col("a").alias("r")), "tail")
    share = F.expr("(2000000BD * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(share.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("size(words) > 2").select(
        F.col("a").alias("longer"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(words) - 1), m -> "
                "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"
            )
        ).alias("words"),
    )
    longer = inner.groupBy("words").agg(F.max("longer").alias("longer"))
    covers = F.expr("100BD * cast(longer as decimal(20))") >= F.lit(covered).cast("decimal(3)") * F.col("a").cast("decimal(20)")
    kept = scored.join(longer, "words", "left").where(~F.coalesce(covers, F.lit(False)))
    spelled = (
        kept.select("words", "a", "cut", F.posexplode("words").alias("at", "id"))
        .join(words.select("id", "lang", F.col("word").cast("string").alias("word")), "id")
        .groupBy("words", "a", "cut")
        .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, to build vocabularies and find stock phrases."""
    return collocations(corpus_table(spark, folder, "documents"))
