"""Licence notices in documents: exact phrases, and a set-similarity join with templates.

For each template, texts are cut into blocks of at least twice its words that overlap by half, so
that a notice as long as the template lies wholly in one. A block holds a template when it has at least `THRESHOLD` of the template's
different words. The join is exact: words are ordered by their frequency in the whole corpus,
and a block that reaches the threshold must share enough of the template's rarest words (prefix
filter), have enough template words at all (length filter), and enough of them after the first
shared one (positional filter). Only blocks that pass are compared in full. Most notices differ in
the licence's name alone, so the words that name it have to stand in the notice as well.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.license_texts import BODIES
from thermaudit.llm.tables import corpus_table
from thermaudit.llm.words import ALNUM_FOLDED, Words, find_words, text_buffer, text_slices

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual wordings of licence notices, and the text of the licences.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the bsd 2 clause license": "bsd-2-clause",
    "licensed under the bsd 3 clause license": "bsd-3-clause",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu lesser general public license version 3": "lgpl-3",
    "released under the mit license": "mit",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
} | BODIES

#: The words that name each licence. Notices are worded alike, so a notice that lacks one of them,
#: where the template has it, is that of another licence.
NAMES = {
    "apache-2": "apache",
    "bsd-2-clause": "bsd 2",
    "bsd-3-clause": "bsd 3",
    "cc-by": "cc by",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "gpl-3": "general public",
    "lgpl-3": "lesser general public",
    "mit": "mit",
    "mpl-2": "mozilla",
    "unlicense": "unencumbered",
}

#: Share of a template's different words that a block must have.
THRESHOLD = 0.8
#: Words of a block at least; longer templates have longer blocks.
BLOCK_WORDS = 32


class Template(NamedTuple):
    label: str
    words: np.ndarray  # numbers in the vocabulary, rarest first
    needed: int
    wording: list[int]  # the same numbers in the order of the text
    names: frozenset[int]  # words that fewest other licences use
    required: frozenset[int]  # words that name the licence


class Match(NamedTuple):
    """A block that reaches a template's threshold."""

    block: int
    template: int
    containment: float
    copies: list[frozenset[int]]  # places of the template's words, for each time it stands there


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words = find_words(*text_buffer(pa.array(texts)), ALNUM_FOLDED)
    return [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where the phrase's words stand one after the other in a text."""
    at = np.flatnonzero(words.hash == phrase[0])
    at = at[at + len(phrase) <= words.first[words.text[at] + 1]]
    for k, word in enumerate(phrase[1:], 1):
        at = at[words.hash[at + k] == word]
    return at


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted `vocabulary` (hashes) stands in the whole of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                at, known = numbered(find_words(data, offsets, ALNUM_FOLDED).hash, vocabulary)
                total += np.bincount(at[known], minlength=len(vocabulary))
        yield pa.record_batch({"word": pa.array(np.arange(len(total))), "n": pa.array(total)})

    counts = docs.selectExpr("cast(text as string) text").mapInArrow(run, "word bigint, n bigint")
    out = np.zeros(len(vocabulary), np.int64)
    for word, n in counts.groupBy("word").agg(F.sum("n")).collect():  # one row per word of the vocabulary
        out[word] = n
    return out


def numbered(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number in the sorted vocabulary, whether it is there) of each hash."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return at, vocabulary[at] == hashes


def copies(wording: list[int], block: list[int], start: int, share: float) -> list[frozenset[int]]:
    """Places of the wording in a block that begins at word `start`: those of its longest common
    runs, then again in what is left, as long as that holds `share` of the wording."""
    out: list[frozenset[int]] = []
    block = list(block)
    while True:
        runs = SequenceMatcher(None, wording, block, autojunk=False).get_matching_blocks()
        places = [k for run in runs for k in range(run.b, run.b + run.size)]
        if out and len(places) < share * len(wording):
            return out
        out.append(frozenset(start + k for k in places))
        for k in places:
            block[k] = -1


def separate_notices(matches: list[Match], templates: list[Template], at: np.ndarray) -> list[Match]:
    """`matches` without those that only repeat a fuller match of another template: all their words
    stand at its places, apart from words that don't name the licence ('released')."""
    standing = defaultdict(list)
    for m in matches:
        for places in m.copies:
            size = (len(places), len(places) / len(templates[m.template].wording))
            for place in places:
                standing[place].append((size, m.template, places))

    def repeats(m: Match, places: frozenset[int]) -> bool:
        size, names = (len(places), len(places) / len(templates[m.template].wording)), templates[m.template].names
        fuller = {id(other): other for place in places for larger, k, other in standing[place] if k != m.template and larger > size}
        return any(not any(int(at[place]) in names for place in places - other) for other in fuller.values())

    return [m for m in matches if not all(repeats(m, places) for places in m.copies)]


def matching_blocks(words: Words, vocabulary: np.ndarray, rank: np.ndarray, templates: list[Template]) -> list[Match]:
    """Every block that reaches a template's threshold, for each template that isn't merely worded
    like a fuller one at the same places."""
    at, known = numbered(words.hash, vocabulary)
    place = np.flatnonzero(known)
    word, begin = at[place], words.first[words.text[place]]
    matches = []
    for k, t in enumerate(templates):
        spare = len(t.words) - t.needed
        prefix = t.words[: max(spare + 1, len(t.words) // 2)]
        rare = np.zeros(len(vocabulary), np.bool_)
        rare[prefix] = True
        hit = np.flatnonzero(rare[word])
        step = max(BLOCK_WORDS // 2, len(t.wording))
        own = begin[hit] + (place[hit] - begin[hit]) // step * step
        blocks, count = np.unique(np.concatenate([own, own[own > begin[hit]] - step]), return_counts=True)
        for a in blocks[count >= len(prefix) - spare].tolist():
            b = min(a + 2 * step, int(words.first[words.text[a] + 1]))
            block = np.unique(at[a:b][known[a:b]])
            if len(block) < t.needed:
                continue
            position = {word: i for i, word in enumerate(block[np.argsort(rank[block])].tolist())}
            p, q = next((p, position[w]) for p, w in enumerate(t.words.tolist()) if w in position)
            if 1 + min(len(t.words) - p - 1, len(block) - q - 1) < t.needed:
                continue
            shared = sum(w in position for w in t.words.tolist())
            if shared >= t.needed:
                found = copies(t.wording, np.where(known[a:b], at[a:b], -1).tolist(), a, t.needed / len(t.words))
                found = [places for places in found if t.required <= {int(at[place]) for place in places}]
                if found:
                    matches.append(Match(a, k, shared / len(t.words), found))
    return separate_notices(matches, templates, at)


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, n_words, places, blocks) of every row of `docs` (reads doc_id, text).

    `places` has the first word and the label of every exact phrase, `blocks` the first word, the
    label and the containment of every text block that reaches a template's threshold. Words are
    runs of digits, letters and non-ASCII characters, A-Z read as a-z. A NULL or empty text has
    none of them.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    wordings = _hashes(list(templates))
    sets = [np.unique(h) for h in wordings]
    vocabulary = np.unique(np.concatenate(sets))
    frequency = word_frequencies(docs, vocabulary)
    rank = np.argsort(np.lexsort([vocabulary, frequency]))
    using = Counter(word for word, _ in {(word, label) for label, words in zip(templates.values(), sets) for word in np.searchsorted(vocabulary, words).tolist()})
    own = []
    for label, words, wording in zip(templates.values(), sets, wordings):
        numbers = np.searchsorted(vocabulary, words)
        fewest = min(using[word] for word in numbers.tolist())
        names = frozenset(word for word in numbers.tolist() if using[word] == fewest)
        needed = math.ceil(threshold * len(numbers) - 1e-9)
        required = frozenset(np.searchsorted(vocabulary, np.intersect1d(words, _hashes([NAMES.get(label, "")])[0])).tolist())
        wording = np.searchsorted(vocabulary, wording).tolist()
        own.append(Template(label, numbers[np.argsort(rank[numbers])], needed, wording, names, required))
    exact = list(zip(_hashes(list(phrases)), phrases.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, ALNUM_FOLDED)
                places: list[list[dict]] = [[] for _ in range(j - i)]
                blocks: list[list[dict]] = [[] for _ in range(j - i)]
                for phrase, label in exact:
                    for at in phrase_places(words, phrase).tolist():
                        text = words.text[at]
                        places[text].append({"word": at - int(words.first[text]), "label": label})
                for at, k, share, _ in matching_blocks(words, vocabulary, rank, own):
                    text = words.text[at]
                    blocks[text].append({"word": at - int(words.first[text]), "label": own[k].label, "containment": share})
                place = pa.struct({"word": pa.int64(), "label": pa.string()})
                block = pa.struct({"word": pa.int64(), "label": pa.string(), "containment": pa.float64()})
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i),
                        "n_words": pa.array(np.diff(words.first)),
                        "places": pa.array(places, pa.list_(place)),
                        "blocks": pa.array(blocks, pa.list_(block)),
                    }
                )

    return docs.mapInArrow(
        run,
        "doc_id bigint, n_words bigint, places array<struct<word bigint, label string>>, "
        "blocks array<struct<word bigint, label string, containment double>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of exact phrases."""
    found = license_notices(corpus_table(spark, folder, "documents"))
    named = F.transform("places", lambda p: p.label)
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p.word)).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("blocks", lambda b: b.label))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.transform("blocks", lambda b: b.containment)), F.lit(0.0)))
        .alias("score"),
    )
