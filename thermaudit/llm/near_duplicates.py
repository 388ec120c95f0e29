"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification.

A document is the set of its runs of `size` consecutive words. Two documents are linked when
their sets' Jaccard similarity reaches a threshold; linked documents form groups, of which
the document with the smallest id is kept.

1. Each text gives the size and an order-free fingerprint of its set and a SuperMinHash
   signature: every element draws a random permutation of the signature's positions and
   offers position p(j) the value j + u, with u in [0, 1). Ranks of one element are spread
   over all positions, which lowers the variance against independent hashes, and an element
   stops at the first rank that can no longer lower any position.
2. Documents with equal sets become one class, whatever their number.
3. Classes sharing a band of their signatures are compared by sketches, one bit for each signature
   value. Those whose sketches agree as often as similar sets' do fall into one family (connected
   components). Texts that share only a footer meet in some bands, but not in a family.
4. Within families, full sets are compared exactly.

Both comparisons follow links outwards and compare only with members not reached yet, so a group of
copies costs one pass, not one for each member. Bands and families beyond a task's size are cut into
parts and every two parts compared in a task of their own, so no pair is missed and no candidate
list is ever written; only links that join two groups are returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.components import connected_components
from thermaudit.llm.tables import corpus_table, pinned
from thermaudit.llm.words import SPACED_FOLDED, find_words, mix, sums_by, text_slices, windows

#: Signature values in a band; a pair of dissimilar texts rarely agrees in all of them.
BAND_ROWS = 6
#: Chance that two texts exactly at the threshold share no band.
MISSED = 1e-5
#: Elements of the sets that one comparison task gets from each of its two parts.
PART_ELEMENTS = 1_000_000
#: Members of a band whose sketches one comparison task gets from each of its two parts.
PART_MEMBERS = 1 << 16

_U = np.uint64


def bands_for(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a probability of MISSED at most."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def _sequence_hash(words: np.ndarray) -> np.uint64:
    """Hash of a word sequence shorter than a shingle."""
    total = np.full(1, len(words), _U)
    for k in range(len(words)):
        total = mix(total + words[k : k + 1])
    return total[0]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): the distinct shingles of each text, sorted, text after text. A text of
    fewer than `size` words has its whole word sequence as its only shingle, one without words
    none."""
    words = find_words(data, offsets, SPACED_FOLDED)
    at, hashes = windows(words, size)
    counts = np.diff(words.first)
    text = words.text[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [_sequence_hash(words.hash[words.first[i] : words.first[i + 1]]) for i in short]
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, np.array(whole, _U)])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    first = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), np.bool_)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return np.concatenate([[0], np.cumsum(new)])[first], hashes[new]


def super_minhash(first: np.ndarray, elements: np.ndarray, positions: int, block: int = 1 << 14) -> np.ndarray:
    """SuperMinHash signatures, one row of `positions` values per set. A value holds its
    element's rank in the upper 8 bits and a random fraction below."""
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(first) - 1, positions), 0xFFFFFFFF, np.uint32)
    flat = out.reshape(-1)
    for low in range(0, len(elements), block):
        owner, element, order, last = sets[low : low + block], elements[low : low + block], None, None
        for rank in range(positions):
            if rank:
                begin = owner[0]
                worst = out[begin : owner[-1] + 1].max(axis=1)
                open_ = np.flatnonzero(worst[owner - begin] >= rank << 24)
                if not len(open_):
                    break
                if order is None:  # what the first exchange left: position 0 lies where `last` was taken
                    order = np.tile(np.arange(positions, dtype=np.int16), (len(open_), 1))
                    order[np.arange(len(open_)), last[open_]] = 0
                elif len(open_) < len(owner):
                    order = order[open_]
                owner, element = owner[open_], element[open_]
            random = mix(element + _U(rank * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            last = (rank + (random >> _U(32)) % _U(positions - rank)).astype(np.int64)
            if order is None:
                place = last
            else:
                row = np.arange(len(owner))
                place = order[row, last].astype(np.int64)
                order[row, last] = order[:, rank]
            np.minimum.at(flat, owner * positions + place, (_U(rank << 24) | (random & _U(0xFFFFFF))).astype(np.uint32))
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band and set; equal keys mean equal values in the whole band."""
    bands = signature.shape[1] // BAND_ROWS
    rows = signature.reshape(len(signature), bands, BAND_ROWS).astype(_U)
    total = np.full((len(signature), bands), 0, _U) + np.arange(1, bands + 1, dtype=_U)
    for k in range(BAND_ROWS):
        total = mix(total + rows[:, :, k])
    return total.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """The lowest bit of every signature value, in rows of whole 64-bit words. Equal values agree
    always, others half of the time."""
    bits = np.packbits((signature & 1).astype(np.uint8), axis=1)
    out = np.zeros((len(bits), -(-bits.shape[1] // 8) * 8), np.uint8)
    out[:, : bits.shape[1]] = bits
    return out.view(_U)


def most_different_bits(percent: int) -> int:
    """Sketches of two texts at the threshold differ in more bits with a probability of MISSED at most."""
    n, chance = BAND_ROWS * bands_for(percent), (100 - percent) / 200
    beyond, bits = 1.0, -1
    while beyond > MISSED:
        bits += 1
        beyond -= math.comb(n, bits) * chance**bits * (1 - chance) ** (n - bits)
    return bits


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _describe(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    positions = BAND_ROWS * bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                first, elements = shingle_sets(data, offsets, size)
                signature = super_minhash(first, elements, positions)
                keys, bits = band_keys(signature), sketches(signature)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "n_shingles": pa.array(np.diff(first)),
                        "print_a": pa.array(sums_by(first, mix(elements)).view(np.int64)),
                        "print_b": pa.array(sums_by(first, mix(elements ^ _U(0x5851F42D4C957F2D))).view(np.int64)),
                        "bands": _lists(keys.reshape(-1), np.arange(len(keys) + 1) * keys.shape[1]),
                        "sketch": _lists(bits.reshape(-1).view(np.int64), np.arange(len(bits) + 1) * bits.shape[1]),
                    }
                )

    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                first, elements = shingle_sets(data, offsets, size)
                columns = {k: batch.column(k).slice(i, j - i) for k in ("doc_id", "family", "parts")}
                yield pa.record_batch(columns | {"elements": _lists(elements.view(np.int64), first)})

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, bounds) of complete groups of a stream sorted by integer `keys`: the rows
    bounds[i]:bounds[i + 1] are one group. Holds one batch and one group at a time."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(0, len(table) - 1), np.bool_)
        for k in keys:
            values = table.column(k).to_numpy()
            change |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        if held and all(batch.column(k)[len(batch) - 1] == held[-1].column(k)[0] for k in keys):
            held.append(batch)  # still inside the group that the held rows end with
            continue
        table = pa.Table.from_batches([*held, batch])
        at = bounds(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
        held = table.slice(at[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def spanning_links(left: np.ndarray, right: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all members connected by pairs of one of `left` and one of `right` (masks)
    that are alike. `alike(i, others)` tells which of `others` are alike i."""
    rest, out = np.flatnonzero(left | right), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            met = np.flatnonzero((left[i] & right[rest]) | (right[i] & left[rest]))
            found = met[alike(i, rest[met])]
            new = rest[found].tolist()
            out += [(i, k) for k in new]
            reached += new
            rest = np.delete(rest, found)
    return out


def linked_sets(first: np.ndarray, elements: np.ndarray, percent: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the groups of sets with a Jaccard similarity of `percent` / 100 or more,
    between sets of `left` and of `right`, found on their full elements."""
    sizes = np.diff(first)
    universe, ids = np.unique(elements, return_inverse=True)
    mark = np.zeros(len(universe), np.int32)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        out = (100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])
        near = others[out]
        if len(near):
            a, b, total = near[0], near[-1] + 1, sizes[near].sum()
            if 2 * total >= first[b] - first[a]:  # most of the range: counting all of it is faster
                own_first, rows, at = first[a : b + 1] - first[a], ids[first[a] : first[b]], near - a
            else:
                own_first, at = np.concatenate([[0], np.cumsum(sizes[near])]), slice(None)
                rows = np.concatenate([ids[first[k] : first[k + 1]] for k in near.tolist()])
            own = ids[first[i] : first[i + 1]]
            mark[own] = 1
            shared = sums_by(own_first, mark[rows])[at]
            mark[own] = 0
            out[out] = 100 * shared >= percent * (sizes[i] + sizes[near] - shared)
        return out

    return spanning_links(left, right, alike)


def _pairs(ids: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([link[k] for link in links]).astype(np.int64) for k in (0, 1))
    return pa.record_batch({"a": pa.array(ids[a]), "b": pa.array(ids[b])})


def _values(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, values) of a column of lists."""
    lists = table.column(name).combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.offsets.to_numpy(), lists.values.to_numpy()


def _compare_sketches(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between members of a band whose sketches differ in `most` bits at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["band", "left", "right"]):
            ids, part, to_left, to_right = (table.column(k).to_numpy() for k in ("doc_id", "part", "left", "right"))
            first, values = _values(table, "sketch")
            bits = values[first[0] : first[-1]].view(_U).reshape(len(ids), -1)
            low, size = bounds[0], np.diff(bounds)
            head = np.repeat(bounds[:-1], size)
            rows = np.arange(low, bounds[-1])
            near = np.bitwise_count(bits[rows] ^ bits[head]).sum(axis=1) <= most
            # Usually all members are like the first one, which settles the band at once.
            settled = np.logical_and.reduceat(near, bounds[:-1] - low) & (to_left == to_right)[bounds[:-1]]
            star = np.repeat(settled, size) & (rows != head)
            links = [(head[star], rows[star])]
            for a, b in zip(bounds[:-1][~settled].tolist(), bounds[1:][~settled].tolist()):
                own = bits[a:b]
                found = spanning_links(
                    part[a:b] == to_left[a],
                    part[a:b] == to_right[a],
                    lambda i, others, own=own: np.bitwise_count(own[others] ^ own[i]).sum(axis=1) <= most,
                )
                if found:
                    links.append(tuple(np.array(found).T + a))
            yield _pairs(ids, links)

    return run


def _compare_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["family", "left", "right"]):
            ids, part, to_left, to_right = (table.column(k).to_numpy() for k in ("doc_id", "part", "left", "right"))
            first, elements = _values(table, "elements")
            links = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a > 1:
                    own = first[a : b + 1]
                    found = linked_sets(own - own[0], elements[own[0] : own[-1]], percent, part[a:b] == to_left[a], part[a:b] == to_right[a])
                    if found:
                        links.append(tuple(np.array(found).T + a))
            if links:
                yield _pairs(ids, links)

    return run


def _part_pairs(rows: DataFrame, group: str, values: str) -> DataFrame:
    """`rows` (doc_id, `group`, parts, `values`) dealt so that every two parts of a group meet in one
    task, sorted by group and pair of parts."""
    pair = ("part", "other")
    dealt = (
        rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("doc_id", group, "part", F.least(*pair).alias("left"), F.greatest(*pair).alias("right"), values)
    )
    return dealt.repartition(group, "left", "right").sortWithinPartitions(group, "left", "right", "doc_id")


def candidate_links(classes: DataFrame, percent: int, part_members: int = PART_MEMBERS) -> DataFrame:
    """(a, b): links that connect all `classes` (doc_id, bands, sketch) that share a band and
    have sketches as alike as those of sets with a similarity of `percent` / 100."""
    keyed = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("band", F.ceil(F.col("n") / F.lit(part_members)).alias("parts"))
    met = keyed.join(shared, "band").join(classes.select("doc_id", "sketch"), "doc_id")
    return _part_pairs(met, "band", "sketch").mapInArrow(_compare_sketches(most_different_bits(percent)), "a bigint, b bigint")


def duplicate_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, part_elements: int = PART_ELEMENTS, part_members: int = PART_MEMBERS
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs` (reads doc_id and text).

    Words are runs without ASCII white space, A-Z read as a-z; shingles are `size` words long.
    component_id is the smallest doc_id of the group, the document's own where it has no near
    duplicate. Texts that are NULL, empty or blank have no shingles and group with nothing.
    Repeated rows give repeated results; a NULL doc_id can't name a group, so such a row is only
    described: its component is that of its equals, or NULL.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = pinned(
        docs.mapInArrow(
            _describe(size, percent),
            "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>, sketch array<bigint>",
        )
    )
    prints = ["n_shingles", "print_a", "print_b"]
    classes = pinned(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    families = connected_components(candidate_links(classes, percent, part_members))
    families = pinned(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")))
    parts = (
        families.join(classes.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("family")
        .agg(F.ceil(F.sum("n_shingles") / F.lit(part_elements)).alias("parts"))
    )
    members = docs.join(families.join(parts, "family"), "doc_id").select("doc_id", "text", "family", "parts")
    sets = members.mapInArrow(_sets(size), "doc_id bigint, family bigint, parts bigint, elements array<bigint>")
    links = _part_pairs(sets, "family", "elements").mapInArrow(_compare_sets(percent), "a bigint, b bigint")
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.withColumnRenamed("doc_id", "class_id").drop("bands", "sketch").join(groups, "class_id", "left")
    named = named.select(*prints, F.coalesce("component", "class_id").alias("component_id"))
    return described.drop("bands", "sketch").join(named, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`docs`, all columns, with one document of each group of near duplicates: the one with the
    smallest id, one without an id last. Rows are told apart by id and text, so different texts under
    one id, or without any, are documents of their own; of rows that repeat both, one stays."""
    keyed = docs.withColumn("__row", F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string")))
    groups = duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), size, percent).distinct()
    ids = keyed.select("__row", F.col("doc_id").cast("bigint").alias("id")).distinct()
    named = groups.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group")).join(ids, "__row")
    order = F.struct(F.col("id").isNull(), "id", "__row")
    kept = named.groupBy("group").agg(F.min_by("__row", order).alias("__row")).select("__row")
    return keyed.join(kept, "__row").dropDuplicates(["__row"]).drop("__row")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are similar by 0.85 or more."""
    groups = duplicate_groups(corpus_table(spark, folder, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
