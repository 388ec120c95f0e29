"""Line-first cleaning: lines are judged one by one, failing lines removed, and documents that
lose too much of their text rejected.

A line fails when it
- repeats an earlier line of its document,
- is noise: one of # * $ % & | < > for every second word or more,
- shouts: four words or more, mostly in capitals,
- is navigation: three or more entries between menu separators, or a bare entry of one or two
  words without any punctuation at its end,
- is boilerplate: a short line with a phrase of site furniture (see BOILERPLATE),
- lacks punctuation: thirty words or more without a single mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermaudit.llm.tables import corpus_table
from thermaudit.llm.words import SPACED, Words, find_words, hash_spans, mix, sums_by, text_slices, windows

#: Phrases of site furniture; they count in lines of up to BOILERPLATE_WORDS words.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)
BOILERPLATE_WORDS = 20
#: Documents below so many words, or with more than half of them in repeated 3-word runs, fail.
LEAST_WORDS = 50
#: Largest share of its words that a document may lose with its failing lines.
MOST_LOST = 0.5

_U = np.uint64


def byte_set(characters: str) -> np.ndarray:
    """Which of the 256 bytes are among the ASCII characters."""
    out = np.zeros(256, np.bool_)
    out[list(characters.encode())] = True
    return out


_SYMBOL = byte_set("#*$%&|<>")
_MARK = byte_set(".!?,;:")
_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = byte_set("abcdefghijklmnopqrstuvwxyz")
_MENU = byte_set("|>")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


class Lines(NamedTuple):
    """Lines in the order of the texts, and whether each one fails."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    failed: np.ndarray


def count_between(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Flags set in each range start[i]:end[i]."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[end] - total[start]


def places(data: bytes, phrases: tuple[str, ...]) -> np.ndarray:
    """(first byte, end) of all places where one of the phrases stands."""
    out = []
    for phrase in map(str.encode, phrases):
        at = data.find(phrase)
        while at >= 0:
            out.append((at, at + len(phrase)))
            at = data.find(phrase, at + 1)
    return np.array(out, np.int64).reshape(-1, 2)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), np.bool_)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def judge_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> Lines:
    """Splits texts at line feeds and applies the rules to each line."""
    feeds = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    end = np.sort(np.concatenate([feeds, offsets[1:]]))
    text = np.repeat(np.arange(len(offsets) - 1), 1 + np.diff(np.searchsorted(feeds, offsets)))
    first = np.searchsorted(words.start, start)
    last = np.searchsorted(words.start, end)
    count = last - first
    full = count > 0
    repeated = np.zeros(len(start), np.bool_)
    at = np.flatnonzero(full)
    repeated[at] = _seen_before(mix(hash_spans(data, start[at], end[at], SPACED) + text[at].astype(_U)))
    symbols = count_between(_SYMBOL[data], start, end)
    upper, lower = count_between(_UPPER[data], start, end), count_between(_LOWER[data], start, end)
    marks, menu = count_between(_MARK[data], start, end), count_between(_MENU[data], start, end)
    final = np.zeros(len(start), np.uint8)
    final[at] = data[words.end[last[at] - 1] - 1]
    furniture = np.zeros(len(start), np.bool_)
    phrase, phrase_end = places(data.tobytes().lower(), BOILERPLATE).T
    line = np.searchsorted(start, phrase, "right") - 1
    furniture[line[phrase_end <= end[line]]] = True
    failed = full & (
        repeated
        | (2 * symbols >= count)
        | ((count >= 4) & (upper > lower))
        | ((menu >= 2) & (menu * 6 >= count))
        | ((count <= 2) & (final < 0x80) & ((_LOWER | _UPPER)[final]) & (marks == 0))
        | (furniture & (count <= BOILERPLATE_WORDS))
        | ((count >= 30) & (marks == 0))
    )
    return Lines(text, start, end, count, repeated, failed)


def in_repeated_runs(words: Words) -> np.ndarray:
    """1 for each word inside a 3-word run that its text has twice or more, else 0."""
    at, hashes = windows(words, 3)
    keys = mix(hashes + words.text[at].astype(_U))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    often = np.zeros(len(keys), np.bool_)
    often[order[1:]] = same
    often[order[:-1]] |= same
    edge = np.zeros(len(words.hash) + 1, np.int64)
    edge[at[often]] += 1
    edge[at[often] + 3] -= 1
    return (np.cumsum(edge)[:-1] > 0).astype(np.int64)


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    """The measures and verdict of each text, and its judged lines."""
    words = find_words(data, offsets, SPACED)
    lines = judge_lines(data, offsets, words)
    n = np.diff(words.first)
    by_text = np.searchsorted(lines.text, np.arange(len(offsets)))
    characters = count_between(_FIRST_BYTE[data], words.start, words.end)
    out = {
        "n_words": n,
        "word_chars": sums_by(words.first, characters),
        "n_symbols": count_between(_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": sums_by(by_text, lines.repeated.astype(np.int64)),
        "n_repeat_words": sums_by(words.first, in_repeated_runs(words)),
        "n_failed_lines": sums_by(by_text, lines.failed.astype(np.int64)),
        "n_lost_words": sums_by(by_text, np.where(lines.failed, lines.words, 0)),
    }
    out["base_failed"] = (n < LEAST_WORDS) | (100 * out["n_repeat_words"] > 50 * n)
    out["kept"] = ~out["base_failed"] & (out["n_lost_words"] <= MOST_LOST * n)
    return out, lines


_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_failed_lines bigint, n_lost_words bigint"
)


def quality_measures(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (reads doc_id and text): its measures and whether it is kept.
    Words are runs without ASCII white space. A NULL, empty or blank text has no words and fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                measures, _ = measure(data, offsets)
                columns = {"doc_id": batch.column(0).slice(i, j - i)} | {k: pa.array(v) for k, v in measures.items()}
                yield pa.record_batch({k.split()[0]: columns[k.split()[0]] for k in _SCHEMA.split(", ")})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, _SCHEMA)


def _without(data: bytes, start: np.ndarray, end: np.ndarray, failed: np.ndarray) -> str:
    return b"\n".join(data[a:b] for a, b, bad in zip(start.tolist(), end.tolist(), failed.tolist()) if not bad).decode()


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns: `text` without its failing lines, and
    `n_chars`, where there is such a column, counted anew. Unchanged texts stay as they are."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                measures, lines = measure(data, offsets)
                kept = np.flatnonzero(measures["kept"])
                part = batch.slice(i, j - i).take(pa.array(kept))
                texts, changed = part.column("text").to_pylist(), measures["n_failed_lines"][kept] > 0
                by_text = np.searchsorted(lines.text, np.arange(j - i + 1))
                raw = data.tobytes() if changed.any() else b""
                for k in np.flatnonzero(changed).tolist():
                    a, b = by_text[kept[k]], by_text[kept[k] + 1]
                    texts[k] = _without(raw, lines.start[a:b], lines.end[a:b], lines.failed[a:b])
                columns = {c: part.column(c) for c in part.schema.names}
                columns["text"] = pa.array(texts, part.schema.field("text").type)
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([len(t) for t in texts]).cast(part.schema.field("n_chars").type)
                yield pa.record_batch(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_measures(corpus_table(spark, folder, "documents"))
