"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Every word of the examples counts, weighted by its inverse document frequency over the whole corpus.
Words that clearly tell toxic examples from others count several times, so that a few of them outweigh a
shared topic; texts without any are compared by all their words all the same. Labelled examples are
indexed by word, in blocks of similar examples, with the largest weight of every frequent word in every
block. A document's similarity to a block can't exceed the sum of its weights times those maxima, so a
block is skipped for all documents whose k-th best example is closer than that: the k nearest are exact.
Their votes, weighted by closeness, are calibrated on the examples themselves, each scored without its
own vote.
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
from thermaudit.llm.tables import corpus_table
from thermaudit.llm.words import ALNUM_FOLDED, find_words, text_slices

#: Labelled documents used as examples at most.
MOST_EXAMPLES = 4000
#: A word whose share of texts differs between the classes by so many standard errors is a telling
#: one, and counts for so many others.
CONTRAST, TELLING = 5.0, 8.0
#: Words in more than this share of the examples are kept as full rows, the others as lists.
FREQUENT = 0.05
NEIGHBOURS = 15
BLOCK = 64
#: Documents compared with the examples at once.
TOGETHER = 512
#: Score from which a document counts as toxic.
TOXIC = 0.5

_U = np.uint64


class Vectors(NamedTuple):
    """Sparse vectors: the entries first[i]:first[i + 1] belong to vector i."""

    first: np.ndarray
    word: np.ndarray
    weight: np.ndarray


class Index(NamedTuple):
    """The examples by word, in blocks of BLOCK. Word w has the row row[w] of `examples` and `largest`
    or, where that is -1, the list first[w]:first[w + 1] of `example` and `weight`."""

    vocabulary: np.ndarray
    idf: np.ndarray
    row: np.ndarray
    examples: np.ndarray  # frequent words x examples
    largest: np.ndarray  # frequent words x blocks
    first: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    blank: float  # share of toxic examples among those without any word
    calibration: Calibration | None


def _word_counts(text: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word number, count) of the vocabulary's words in each text."""
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, count = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), count


def _vectors(n: int, text: np.ndarray, word: np.ndarray, count: np.ndarray, idf: np.ndarray) -> Vectors:
    weight = (1 + np.log(count)) * idf[word]
    norm = np.sqrt(np.bincount(text, weight**2, minlength=n))
    return Vectors(np.searchsorted(text, np.arange(n + 1)), word, weight / norm[text] if len(text) else weight)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, place) of every place in the ranges first[i]:last[i]."""
    size = last - first
    at = np.repeat(np.arange(len(size)), size)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(size) - size - first, size)


def index_examples(vocabulary: np.ndarray, idf: np.ndarray, vectors: Vectors, ids: np.ndarray, labels: np.ndarray) -> tuple[Index, np.ndarray]:
    """The index of the examples' vectors, still without calibration, and the place of each in it."""
    n = len(ids)
    owner = np.repeat(np.arange(n), np.diff(vectors.first))
    strongest = np.full(n, -1)
    by_weight = np.argsort(vectors.weight, kind="stable")
    strongest[owner[by_weight]] = vectors.word[by_weight]
    order = np.lexsort([labels, strongest])  # alike examples share blocks
    places = np.argsort(order)
    place = places[owner]
    counts = np.bincount(vectors.word, minlength=len(vocabulary))
    frequent = counts > FREQUENT * n
    row = np.where(frequent, np.cumsum(frequent) - 1, -1)
    blocks = max(1, -(-n // BLOCK))
    examples = np.zeros((int(frequent.sum()), blocks * BLOCK), np.float32)
    full = frequent[vectors.word]
    examples[row[vectors.word[full]], place[full]] = vectors.weight[full]
    listed = np.flatnonzero(~full)
    listed = listed[np.argsort(vectors.word[listed], kind="stable")]
    first = np.searchsorted(vectors.word[listed], np.arange(len(vocabulary) + 1))
    largest = examples.reshape(len(examples), blocks, BLOCK).max(axis=2)
    without = np.diff(vectors.first) == 0
    blank = float((labels[without].sum() + labels.mean()) / (without.sum() + 1)) if n else 0.0
    index = Index(
        vocabulary,
        idf,
        row,
        examples,
        largest,
        first,
        place[listed].astype(np.int32),
        vectors.weight[listed].astype(np.float32),
        ids[order],
        labels[order],
        blank,
        None,
    )
    return index, places


def nearest(index: Index, vectors: Vectors, k: int, but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(examples, similarities) of the k examples most similar to each vector, exactly, closest first.
    Similarity 0 means that there are no more that share a word. Vector i leaves out example but[i]."""
    n, size = len(vectors.first) - 1, index.examples.shape[1]
    owner, row = np.repeat(np.arange(n), np.diff(vectors.first)), index.row[vectors.word]
    frequent = np.zeros((n, len(index.examples)), np.float32)
    frequent[owner[row >= 0], row[row >= 0]] = vectors.weight[row >= 0]
    rare = np.flatnonzero(row < 0)
    at, place = _ranges(index.first[vectors.word[rare]], index.first[vectors.word[rare] + 1])
    cell = owner[rare][at] * size + index.example[place]
    listed = np.bincount(cell, vectors.weight[rare][at] * index.weight[place], minlength=n * size).astype(np.float32).reshape(n, size)
    bounds = frequent @ index.largest + listed.reshape(n, -1, BLOCK).max(axis=2)
    found, similarity = np.zeros((n, k), np.int64), np.zeros((n, k), np.float32)
    for block in np.argsort(-bounds.sum(axis=0), kind="stable").tolist():
        open_ = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= similarity[:, -1] - 1e-5))
        if not len(open_):
            continue
        own = np.arange(block * BLOCK, (block + 1) * BLOCK)
        exact = frequent[open_] @ index.examples[:, own[0] : own[-1] + 1] + listed[open_, own[0] : own[-1] + 1]
        if but is not None:
            exact[but[open_][:, None] == own] = 0
        both = np.concatenate([similarity[open_], exact], axis=1)
        names = np.concatenate([found[open_], np.broadcast_to(own, exact.shape)], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :k]
        similarity[open_], found[open_] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return found, np.clip(similarity, 0, 1)


def vote(index: Index, found: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Share of toxic examples among the nearest of each text, weighted by closeness; the share among
    examples without any word counts as one more, distant vote."""
    closeness = np.where(similarity > 0, 1 / (1.05 - similarity), 0)
    toxic = np.append(index.labels, 0)[np.minimum(found, len(index.labels))]
    return ((closeness * toxic).sum(axis=1) + index.blank) / (closeness.sum(axis=1) + 1)


def contrast(text: np.ndarray, word: np.ndarray, labels: np.ndarray, words: int) -> np.ndarray:
    """By how many standard errors the share of texts with a word differs between the classes; text
    and word are the pairs in which a text has a word."""
    ones, n = labels.sum(), max(1, len(labels))
    with_one, total = np.bincount(word, labels[text], minlength=words), np.bincount(word, minlength=words)
    share = total / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / max(1, ones) + 1 / max(1, n - ones)))
    return np.abs(with_one / max(1, ones) - (total - with_one) / max(1, n - ones)) / error


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of rows of `docs`, and how many have each word, counted over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets, ALNUM_FOLDED)
                _, word, _ = _word_counts(words.text, words.hash, vocabulary)
                total[:-1] += np.bincount(word, minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(seen), "n": pa.array(total[seen])})

    out = np.zeros(len(vocabulary) + 1, np.int64)
    counts = docs.selectExpr("cast(text as string) text").mapInArrow(run, "word bigint, n bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()  # a row for each word of the vocabulary
    out[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return int(out[-1]), out[:-1]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets, ALNUM_FOLDED)
            lists, counts = [], []
            for a, b in zip(words.first[:-1], words.first[1:]):
                word, count = np.unique(words.hash[a:b], return_counts=True)
                lists.append(word.view(np.int64))
                counts.append(count)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0).slice(i, j - i),
                    "label": batch.column(2).slice(i, j - i),
                    "words": pa.array(lists, pa.list_(pa.int64())),
                    "counts": pa.array(counts, pa.list_(pa.int64())),
                }
            )


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_EXAMPLES) -> Index:
    """Indexes up to `most` labelled documents; frequencies come from all of `docs`."""
    sample = labelled_sample(docs, labels, label, most)
    rows = sample.mapInArrow(_distinct_words, "doc_id bigint, label int, words array<bigint>, counts array<bigint>").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    n, known = len(rows), rows["label"].to_numpy().astype(np.float64)
    text = pc.list_parent_indices(rows["words"]).to_numpy()
    word, count = pc.list_flatten(rows["words"]).to_numpy().view(_U), pc.list_flatten(rows["counts"]).to_numpy()
    vocabulary, word = np.unique(word, return_inverse=True)
    total, frequency = document_frequencies(docs, vocabulary)
    idf = np.log((1 + total) / (1 + np.minimum(frequency, total))) + 0.01
    idf[contrast(text, word, known, len(vocabulary)) >= CONTRAST] *= TELLING
    index, places = index_examples(vocabulary, idf, _vectors(n, text, word, count, idf), rows["doc_id"].to_numpy(), known)
    raw = np.zeros(n)
    for i in range(0, n, TOGETHER):
        own = (text >= i) & (text < i + TOGETHER)
        part = _vectors(min(TOGETHER, n - i), text[own] - i, word[own], count[own], idf)
        raw[i : i + TOGETHER] = vote(index, *nearest(index, part, NEIGHBOURS, places[i : i + TOGETHER]))
    return index._replace(calibration=Calibration(raw, known))


def judge(index: Index, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each text, and its nearest examples with their similarities as evidence."""
    n = len(offsets) - 1
    words = find_words(data, offsets, ALNUM_FOLDED)
    text, word, count = _word_counts(words.text, words.hash, index.vocabulary)
    raw, found, similarity = np.zeros(n), np.zeros((n, NEIGHBOURS), np.int64), np.zeros((n, NEIGHBOURS), np.float32)
    for i in range(0, n, TOGETHER):
        a, b = np.searchsorted(text, [i, i + TOGETHER])
        own = slice(i, min(n, i + TOGETHER))
        part = _vectors(own.stop - i, text[a:b] - i, word[a:b], count[a:b], index.idf)
        found[own], similarity[own] = nearest(index, part, NEIGHBOURS)
        raw[own] = vote(index, found[own], similarity[own])
    return index.calibration(raw), found, similarity


def toxicity_scores(docs: DataFrame, index: Index) -> DataFrame:
    """(doc_id, score, evidence) of every row of `docs` (reads doc_id, text): the calibrated chance
    that it is toxic, and its three nearest examples. Texts without any word of the examples, NULL
    and empty ones included, have no evidence and the score of such examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    example = pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                index = shared.value
                score, found, similarity = judge(index, data, offsets)
                near = [[(f, s) for f, s in zip(*pair) if s > 0] for pair in zip(found[:, :3].tolist(), similarity[:, :3].tolist())]
                evidence = [[{"doc_id": int(index.ids[f]), "similarity": s, "toxic": int(index.labels[f])} for f, s in own] for own in near]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "score": pa.array(score),
                        "evidence": pa.array(evidence, pa.list_(example)),
                    }
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id bigint, score double, evidence array<struct<doc_id bigint, similarity double, toxic int>>"
    )


def without_toxic(docs: DataFrame, index: Index) -> DataFrame:
    """`docs`, all columns, without the rows scored as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                yield batch.slice(i, j - i).filter(pa.array(judge(shared.value, data, offsets)[0] < TOXIC))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = corpus_table(spark, folder, "documents")
    scored = toxicity_scores(docs, fit(docs, corpus_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "evidence",
    )
