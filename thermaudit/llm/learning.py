"""Labelled samples, held-out rows and calibration, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of up to `most` labelled documents that aren't held out, chosen by
    a hash of doc_id. Only the sample's ids are broadcast; their number is bounded by `most`."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = usable.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label")


class Calibration:
    """A rising curve from raw scores to the share of label 1 (isotonic regression, read between
    its steps by straight lines)."""

    def __init__(self, raw: np.ndarray, label: np.ndarray):
        order = np.argsort(raw, kind="stable")
        groups: list[list[float]] = []  # sum of scores, sum of labels, rows
        for x, y in zip(raw[order].tolist(), label[order].tolist()):
            groups.append([x, y, 1.0])
            while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
                last = groups.pop()
                groups[-1] = [a + b for a, b in zip(groups[-1], last)]
        self.at = np.array([x / n for x, _, n in groups] or [0.0])
        self.share = np.array([(y + 0.01) / (n + 0.02) for _, y, n in groups] or [0.0])

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(raw, self.at, self.share), 0.0, 1.0)
