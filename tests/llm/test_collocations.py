"""Phrase mining against counts of every phrase by plain Python; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from thermaudit.llm import collocations


def brute(rows, least, top, covered=80):
    """rows: (lang, text)."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for m in range(1, 5):
                for i in range(len(words) - m + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + m])] += 1
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        best = []
        for p in phrases:
            inside = any(
                len(q) > len(p) and 100 * f[q] >= covered * f[p] and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q in phrases
            )
            if not inside:
                score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def made_up_rows(seed=1):
    rng = random.Random(seed)
    rows = [(None, "A b. a B c"), ("en", None), ("en", ""), ("en", " \t\n"), (None, None), ("xx", "once only"), ("en", "é" * 70_000)]
    stock = ["terms of use apply", "New York", "éa öb\x00 c", "of the of the of", "one one one one one"]
    for k in range(400):
        words = [rng.choice(stock) if rng.random() < 0.3 else f"w{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(60))]
        rows.append((("en", "fr", None)[k % 5 % 3], "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in words)))
    return rows + rows[-5:]


@pytest.mark.parametrize("hot, bucket", [(collocations.HOT, collocations.BUCKET_WORDS), (20, 500)])
def test_phrases_equal_those_of_a_full_count(spark, monkeypatch, hot, bucket):
    monkeypatch.setattr(collocations, "HOT", hot)
    monkeypatch.setattr(collocations, "BUCKET_WORDS", bucket)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(5)
    for least, top in ((8, 50), (3, 2000)):
        got = collocations.collocations(docs, least, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == brute(rows, least, top)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_partitioning_counts_every_frequent_prefix():
    rng = np.random.default_rng(5)
    for least in (1, 7):
        words = rng.integers(1, 6, (3000, 4)).astype(np.uint64) * np.uint64(2**61)
        words[np.arange(3000)[:, None] % 5 < np.arange(4)[None] - 1] = 0  # some suffixes end early
        weight = rng.integers(1, 4, 3000)
        expected = Counter()
        for row, n in zip(words.tolist(), weight.tolist()):
            for k in range(1, 5):
                if row[k - 1]:
                    expected[tuple(row[:k])] += n
        got = {}
        for length, found in enumerate(collocations.frequent_prefixes(list(words.T.copy()), weight, least), 1):
            for i, n in found:
                assert got.setdefault(tuple(words[i, :length].tolist()), n) == n
        assert got == {p: n for p, n in expected.items() if n >= least}
