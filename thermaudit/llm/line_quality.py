"""Document quality from good and bad lines, labelled by a linear-chain conditional random field.

Every line with words is described by its own measures and those of the lines before and after
it. The field learns how measures speak for a good or a bad line and how likely neighbouring lines
are to agree; each line of a labelled document takes the document's label. Forward-backward
gives every line its chance of being good, and their mean, weighted by the lines' words, is the
document's quality, calibrated on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.learning import Calibration, held_out, labelled_sample
from thermaudit.llm.line_rules import byte_set, count_between, in_repeated_runs, judge_lines
from thermaudit.llm.tables import corpus_table
from thermaudit.llm.words import SPACED, find_words, sums_by, text_slices

#: Labelled documents learned from at most.
MOST_EXAMPLES = 2000
STEPS = 120
PENALTY = 0.02
#: Score from which a document counts as good.
GOOD = 0.3

_DIGIT = byte_set("0123456789")
_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | byte_set("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
_SYMBOL = byte_set("#*$%&|<>{}[]=\\/_~^@+")
_MARK = byte_set(".!?,;:")
_ENDS = byte_set('.!?:;")')


class Sequences(NamedTuple):
    """Lines with words: first[i]:first[i + 1] are those of document i."""

    first: np.ndarray
    words: np.ndarray
    measures: np.ndarray


class Field(NamedTuple):
    """Weights of the measures for a good line, and scores of (previous, next) line labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    calibration: Calibration | None
    blank: float


def describe(data: np.ndarray, offsets: np.ndarray) -> Sequences:
    """Measures of each line, followed by those of the line before and of the line after it
    (zero beyond the ends of a text)."""
    words = find_words(data, offsets, SPACED)
    lines = judge_lines(data, offsets, words)
    at = np.flatnonzero(lines.words)
    text, start, end, n = lines.text[at], lines.start[at], lines.end[at], lines.words[at].astype(np.float64)
    size = np.maximum(1, end - start)
    begin, stop = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    bounds = np.append(begin, stop[-1:] if len(stop) else [0])
    same = np.zeros(len(words.hash), np.int64)
    same[1:] = words.hash[1:] == words.hash[:-1]
    letters = np.maximum(1, count_between(_LETTER[data], start, end))
    last = data[words.end[stop - 1] - 1]
    own = np.stack(
        [
            np.log1p(n),
            size / n,
            count_between(_SYMBOL[data], start, end) / n,
            count_between(_UPPER[data], start, end) / letters,
            count_between(_DIGIT[data], start, end) / size,
            np.minimum(2.0, count_between(_MARK[data], start, end) / n),
            _ENDS[last].astype(np.float64),
            lines.repeated[at].astype(np.float64),
            sums_by(bounds, same) / n,
            sums_by(bounds, in_repeated_runs(words)) / n,
        ],
        axis=1,
    ) if len(at) else np.zeros((0, 10))
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = np.flatnonzero(text[1:] == text[:-1])
    before[joined + 1], after[joined] = own[joined], own[joined + 1]
    return Sequences(np.searchsorted(text, np.arange(len(offsets))), n, np.concatenate([own, before, after], axis=1))


def marginals(first: np.ndarray, score: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chance of each line to be good, expected number of each move between labels), by
    forward-backward over all documents side by side. `score` speaks for good against bad."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    longer = [int(np.searchsorted(-length, -t, "left")) for t in range(longest + 1)]  # documents of more than t lines
    own = np.exp(np.stack([-score / 2, score / 2], axis=1) - np.abs(score[:, None]) / 2)
    step = np.exp(moves - moves.max())
    ahead, back = np.ones_like(own), np.ones_like(own)
    for t in range(longest):
        at = begin[: longer[t]] + t
        new = own[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = new / new.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begin[: longer[t + 1]] + t
        new = (own[at + 1] * back[at + 1]) @ step.T
        back[at] = new / new.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    inner = np.ones(len(score), np.bool_)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step[None] * (own[at] * back[at])[:, None, :]
    return both[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _quality(lines: Sequences, good: np.ndarray) -> np.ndarray:
    total = sums_by(lines.first, lines.words)
    return np.where(total > 0, sums_by(lines.first, lines.words * good) / np.maximum(total, 1), np.nan)


def line_scores(field: Field, measures: np.ndarray) -> np.ndarray:
    scaled = np.clip((measures - field.mean) / field.scale, -6, 6)
    return np.concatenate([scaled, np.ones((len(scaled), 1))], axis=1) @ field.weights


def train(lines: Sequences, labels: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> Field:
    """Fits the field by gradient ascent on the likelihood of the labelled lines; every document
    counts alike."""
    count = np.diff(lines.first)
    document = np.repeat(np.arange(len(count)), count)
    truth, share = labels[document].astype(np.float64), 1 / np.maximum(1, count[document])
    mean, scale = (lines.measures.mean(axis=0), lines.measures.std(axis=0) + 1e-3) if len(document) else (np.zeros(30), np.ones(30))
    field = Field(mean, scale, np.zeros(len(mean) + 1), np.zeros((2, 2)), None, 0.0)
    scaled = np.concatenate([np.clip((lines.measures - mean) / scale, -6, 6), np.ones((len(document), 1))], axis=1)
    stays = np.maximum(0, count - 1)
    seen = np.diag([stays[labels == 0].sum(), stays[labels == 1].sum()]).astype(np.float64)
    weights, moves, speed = field.weights, field.moves, np.zeros(len(mean) + 5)
    velocity = np.zeros_like(speed)
    for k in range(1, steps + 1 if len(document) else 1):  # Adam
        good, expected = marginals(lines.first, scaled @ weights, moves)
        slope = np.concatenate(
            [((truth - good) * share) @ scaled / len(count) - penalty * weights / 10, ((seen - expected) / max(1, stays.sum()) - penalty * moves).ravel()]
        )
        velocity, speed = 0.9 * velocity + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        change = 0.1 * (velocity / (1 - 0.9**k)) / (np.sqrt(speed / (1 - 0.99**k)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    field = field._replace(weights=weights, moves=moves)
    raw = _quality(lines, marginals(lines.first, line_scores(field, lines.measures), moves)[0])
    usable = ~np.isnan(raw)
    return field._replace(calibration=Calibration(raw[usable], labels[usable].astype(np.float64)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_EXAMPLES) -> Field:
    """Learns from up to `most` labelled documents; only the measures of their lines reach the
    driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                lines = describe(data, offsets)
                rows = np.concatenate([lines.words[:, None], lines.measures], axis=1)
                lists = [rows[a:b].astype(np.float32).ravel() for a, b in zip(lines.first[:-1], lines.first[1:])]
                yield pa.record_batch(
                    {"doc_id": batch.column(0).slice(i, j - i), "label": batch.column(2).slice(i, j - i), "lines": pa.array(lists, pa.list_(pa.float32()))}
                )

    rows = labelled_sample(docs, labels, label, most).mapInArrow(run, "doc_id bigint, label int, lines array<float>").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    flat = pc.list_flatten(rows["lines"]).to_numpy().astype(np.float64).reshape(-1, 31)
    count = pc.list_value_length(rows["lines"]).to_numpy() // 31
    first = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    return train(Sequences(first, flat[:, 0], flat[:, 1:]), rows["label"].to_numpy())


def quality_scores(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, score, n_lines, n_bad_lines) of every row of `docs` (reads doc_id, text). Lines
    end at line feeds; those without words don't count. A text without words, NULL and empty ones
    included, scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                lines = describe(data, offsets)
                good, _ = marginals(lines.first, line_scores(field, lines.measures), field.moves)
                raw = _quality(lines, good)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "score": pa.array(np.where(np.isnan(raw), field.blank, field.calibration(np.nan_to_num(raw)))),
                        "n_lines": pa.array(np.diff(lines.first)),
                        "n_bad_lines": pa.array(sums_by(lines.first, (good < 0.5).astype(np.int64))),
                    }
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id bigint, score double, n_lines bigint, n_bad_lines bigint"
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs = corpus_table(spark, folder, "documents")
    scored = quality_scores(docs, fit(docs, corpus_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )
