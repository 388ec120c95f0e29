"""Hard negatives for contrastive training: vectors of another label that score almost like positives.

The vectors are dealt into parts by ranges of their first component. Each part is packed into an R-tree
by sort-tile-recursion: sorted by one component, cut into slabs, each slab by the next component, until
the tiles have the size of a leaf. A node's box bounds every component of the vectors below it, hence
also their inner product with an anchor. The search opens the leaf with the highest bound first, for
many anchors at once. An anchor skips boxes whose bounds lie outside all wanted ranges of scores or
strictly below the worst of its results so far. All parts are searched for all anchors, in tasks of a
bounded number of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermaudit.llm.near_duplicates import whole_groups
from thermaudit.llm.tables import pinned

#: Vectors, and anchors, that one task compares.
TASK_ROWS = 1 << 16
#: Vectors of a leaf, and nodes below an inner node.
LEAF, FANOUT = 64, 16
#: Anchors that are searched for together.
TOGETHER = 1 << 10
#: Components are held within this bound, so that scores fit 64 bits.
LARGEST = 1 << 27
_ANY = (-(1 << 62), 1 << 62)


class Tree(NamedTuple):
    """Vectors in the order of the leaves, and the boxes of each level from the leaves up. A box is
    one row: the least value of every component, then the greatest."""

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    boxes: list[np.ndarray]


def tiles(points: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
    """`rows` in the order of sort-tile-recursion from component `axis` on."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or axis >= points.shape[1]:
        yield rows
        return
    slabs = int(np.ceil(leaves ** (1 / (points.shape[1] - axis))))
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    size = -(-leaves // slabs) * LEAF
    for i in range(0, len(rows), size):
        yield from tiles(points, rows[i : i + size], axis + 1)


def pack(points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Tree:
    """The R-tree of a part."""
    order = np.concatenate(list(tiles(points, np.arange(len(points)), min(1, points.shape[1] - 1))))
    points = points[order]
    low, high, size, boxes = points, points, LEAF, []
    while not boxes or len(low) > FANOUT:
        first = np.arange(0, len(low), size)
        low, high, size = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first), FANOUT
        boxes.append(np.concatenate([low, high], axis=1))
    return Tree(points, ids[order], labels[order], boxes)


class Found(NamedTuple):
    """The vectors found: the row of the anchor, the place of the range, the score and the id."""

    anchor: np.ndarray
    place: np.ndarray
    score: np.ndarray
    id: np.ndarray


def search(
    tree: Tree, anchors: np.ndarray, anchor_ids: np.ndarray, labels: np.ndarray, same: bool,
    least: np.ndarray, greatest: np.ndarray, most: int,
) -> Found:
    """For each anchor and each of its ranges of scores (a row of `least` and `greatest`), the first
    `most` vectors in it, by falling score and rising id. Takes vectors of the anchor's label or, if
    not `same`, of the other labels; never its id.

    All anchors meet a leaf in one product of matrices, except those that its box rules out."""
    count, places = least.shape
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    to_low, to_high = np.concatenate([above, below], axis=1).T, np.concatenate([below, above], axis=1).T
    floor, top = least.min(axis=1), greatest.max(axis=1)
    nodes = np.arange(len(tree.boxes[-1]))
    for level in range(len(tree.boxes) - 1, -1, -1):
        low, high = tree.boxes[level][nodes] @ to_low, tree.boxes[level][nodes] @ to_high
        fits = ((high >= floor) & (low <= top)).any(axis=1)
        nodes, low, high = nodes[fits], low[fits], high[fits]
        if level:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(tree.boxes[level - 1])]

    # One row per anchor and range; `worst` is the id of the last vector of a full row.
    least, greatest = least.ravel().copy(), greatest.ravel()
    worst, held = np.full(count * places, np.iinfo(np.int64).max), np.zeros(count * places, np.int64)
    best, best_ids = np.zeros((count * places, most), anchors.dtype), np.zeros((count * places, most), np.int64)
    for n in np.argsort(-high.max(axis=1), kind="stable") if len(nodes) else ():
        asks = np.flatnonzero((high[n] >= floor) & (low[n] <= top))
        if not len(asks):
            continue
        leaf = slice(nodes[n] * LEAF, (nodes[n] + 1) * LEAF)
        scores, ids = anchors[asks] @ tree.points[leaf].T, tree.ids[leaf]
        fits = (scores >= floor[asks, None]) & (scores <= top[asks, None])
        fits &= ((tree.labels[leaf] == labels[asks, None]) == same) & (ids != anchor_ids[asks, None])
        a, p = np.nonzero(fits)
        rows = asks[a, None] * places + np.arange(places)
        score, found = scores[a, p][:, None], ids[p][:, None]
        fits = (score <= greatest[rows]) & ((score > least[rows]) | ((score == least[rows]) & (found < worst[rows])))
        c, k = np.nonzero(fits)
        if not len(c):
            continue
        changed = np.unique(rows[c, k])
        old, slot = np.nonzero(np.arange(most) < held[changed, None])
        row = np.concatenate([rows[c, k], changed[old]])
        score = np.concatenate([score[c, 0], best[changed[old], slot]])
        found = np.concatenate([found[c, 0], best_ids[changed[old], slot]])
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, score, found, rank = (x[rank < most] for x in (row, score, found, rank))
        best[row, rank], best_ids[row, rank] = score, found
        held[changed] = np.bincount(np.searchsorted(changed, row), minlength=len(changed))
        full = changed[held[changed] == most]
        least[full], worst[full] = best[full, -1], best_ids[full, -1]
        floor[full // places] = least.reshape(count, places)[full // places].min(axis=1)
    row, slot = np.nonzero(np.arange(most) < held[:, None])
    return Found(row // places, row % places, best[row, slot].astype(np.int64), best_ids[row, slot])


def best_in_ranges(
    tree: Tree, anchor: np.ndarray, anchor_id: int, label: int, same: bool, ranges: list[tuple[int, int]], most: int
) -> list[list[tuple[int, int]]]:
    """`search` for one anchor: (-score, id) of the vectors found in each range."""
    least, greatest = (np.array([x], anchor.dtype) for x in zip(*ranges))
    found = search(tree, anchor[None], np.array([anchor_id]), np.array([label]), same, least, greatest, most)
    pairs = list(zip((-found.score).tolist(), found.id.tolist()))
    return [[pair for pair, place in zip(pairs, found.place.tolist()) if place == k] for k in range(len(ranges))]


def _lists(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a column of lists, and the length of each list."""
    lists = pa.concat_arrays(column.chunks)
    return lists.flatten(), np.diff(lists.offsets.to_numpy())


def _matrix(values: pa.Array, sizes: np.ndarray, width: int, missing: int = 0) -> np.ndarray:
    """Lists of integers as rows of `width` columns, filled up with `missing`."""
    out = np.full((len(sizes), width), missing, np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values.to_numpy()
    return out


def _search(same: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["part", "block"]):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(a, b - a)
                asks = group.column("anchor").is_valid().to_numpy()
                if asks.all() or not asks.any():
                    continue
                values, sizes = _lists(group.column("vector"))
                width = max(1, int(sizes.max()))
                vectors = _matrix(values, sizes, width)
                ids, labels = group.column("vec_id").to_numpy(), group.column("label").to_numpy()
                if width * int(np.abs(vectors).max()) ** 2 < 1 << 53:
                    vectors = vectors.astype(np.float64)  # exact, and multiplied faster
                tree = pack(vectors[~asks], ids[~asks], labels[~asks])
                asking = group.filter(pa.array(asks))
                anchors, ranges, sizes = asking.column("anchor").to_numpy(), *_lists(asking.column("ranges"))
                # A missing range holds no score.
                least = _matrix(ranges.field("low"), sizes, int(sizes.max()), _ANY[1]).astype(vectors.dtype)
                greatest = _matrix(ranges.field("high"), sizes, int(sizes.max()), _ANY[0]).astype(vectors.dtype)
                rows = np.flatnonzero(asks)
                for i in range(0, len(rows), TOGETHER):
                    some, k = rows[i : i + TOGETHER], slice(i, i + TOGETHER)
                    found = search(tree, vectors[some], ids[some], labels[some], same, least[k], greatest[k], most)
                    columns = (anchors[k][found.anchor], found.place, found.id, found.score)
                    yield pa.record_batch(dict(zip(("anchor", "place", "found", "score"), map(pa.array, columns))))

    return run


def _first_by_score(points: DataFrame, anchors: DataFrame, parts: int, blocks: int, same: bool, most: int) -> DataFrame:
    """(anchor, place, found, score, rank): for each anchor and each of its `ranges`, by its place, the
    first `most` vectors of the anchor's label or of the others."""
    asked = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int").alias("block"),
        "vec_id", "label", "vector", "anchor", "ranges",
    )
    offered = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # The work of a task is the product of its sides: by their size alone, few tasks would do it all.
    tasks = offered.unionByName(asked, allowMissingColumns=True)
    tasks = tasks.repartitionById(parts * blocks, F.col("part") * blocks + F.col("block")).sortWithinPartitions("part", "block")
    found = tasks.mapInArrow(_search(same, most), "anchor bigint, place bigint, found bigint, score bigint")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    steps: int = 256,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `vectors`
    (reads vec_id, embedding and label).

    Components are rounded down to 1 / `steps`; a score is the inner product of two such vectors, in
    whole steps. An anchor's positives are the `positives` other vectors of its label with the highest
    scores. For each, the negatives are the first `negatives` vectors of other labels that score between
    `least_percent` and `most_percent` of it. Ties go to the smaller vec_id.

    Rows with a NULL vec_id, label, vector or component, or one that isn't finite, take no part. Shorter
    vectors count as filled up with zeros. A repeated row is a further candidate; a repeated anchor
    counts once. Components beyond LARGEST / `steps` are held there.
    """
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    step = F.expr(f"transform(embedding, x -> cast(floor(greatest(least({steps}D * x, {LARGEST}D), -{LARGEST}D)) as int))")
    points = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    points = points.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        step.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    points = pinned(points)
    rows, asking = points.agg(F.count("*"), F.count_if("asks")).first()
    parts = max(-(-rows // task_rows), points.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, -(-asking // task_rows))
    anchors = points.where("asks").select("vec_id", "label", "vector").distinct()
    anchors = pinned(anchors.withColumn("anchor", F.xxhash64("vec_id", "label", "vector")))
    points = points.drop("asks").repartitionByRange(parts, F.get("vector", F.lit(0)), "vec_id")
    points = pinned(points.withColumn("part", F.spark_partition_id()))

    def span(low: Column, high: Column) -> Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    anywhere = anchors.withColumn("ranges", F.array(span(*map(F.lit, _ANY))))
    near = pinned(_first_by_score(points, anywhere, parts, blocks, True, positives))
    # Of a positive with a score below zero, no score lies between the two shares.
    share = F.col("score").cast("decimal(20)")
    low, high = F.ceil(share * least_percent / 100), F.floor(share * most_percent / 100)
    asked = near.where("score >= 0").groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", span(low, high).alias("range")))).alias("ranges")
    )
    asked = anchors.join(asked.withColumn("ranges", F.col("ranges.range")), "anchor")
    far = _first_by_score(points, asked, parts, blocks, False, negatives)
    far = far.select("anchor", (F.col("place") + 1).alias("of"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("of"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        far.join(near, ["anchor", "of"])
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
