"""Scores on held-out rows, exact token round trips, links between hosts and quotations."""

import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from thermaudit.llm import line_quality, packing, quotations, token_files, toxicity, url_filter
from thermaudit.llm.tokens import VOCABULARY, Encoder, tokenizer_bytes
from thermaudit.llm.words import text_slices


def labelled(spark, documents, n=400):
    """Made-up texts: every third has words from a list of made-up insults, every fifth is noise."""
    rng = random.Random(1)
    texts, labels = {}, []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(60)]
        toxic, noise = i % 3 == 0, i % 5 == 0
        if toxic:
            words[5:50:9] = [rng.choice(["blarg", "snork", "zwuff"]) + "en" * rng.randrange(2) for _ in range(5)]
        text = " ".join(w.upper() + "!!" if noise else w for w in words) + "."
        texts[i] = text.replace(" word1", ".\nWord1")
        labels.append((i, int(not noise), int(toxic)))
    return documents(texts | {n: None, n + 1: ""}), spark.createDataFrame([*labels, (None, 1, 1), (n, None, None)], "doc_id bigint, quality int, toxic int")


def test_scores_hold_on_texts_not_learned_from(spark, documents):
    docs, labels = labelled(spark, documents)
    for name, score in (
        ("toxic", lambda: toxicity.toxicity_scores(docs, toxicity.fit(docs, labels))),
        ("quality", lambda: line_quality.quality_scores(docs, line_quality.fit(docs, labels))),
    ):
        rows = {r.doc_id: r.score for r in score().collect()}
        truth = {r.doc_id: r[name] for r in labels.dropna().collect()}
        right = [(rows[i] >= 0.5) == (y == 1) for i, y in truth.items()]
        assert sum(right) / len(right) > 0.95
        assert 0 <= rows[400] < 0.5 and 0 <= rows[401] < 0.5
    assert toxicity.toxicity_scores(docs, toxicity.fit(docs, labels.limit(0))).where("score between 0 and 1").count() == 402


def test_nearest_examples_are_those_of_a_full_comparison(monkeypatch):
    rng = np.random.default_rng(4)
    examples = np.abs(rng.normal(size=(300, 40))) * (rng.random((300, 40)) < np.linspace(0.002, 0.4, 40))

    def sparse(rows):
        text, word = np.nonzero(rows)
        return toxicity.Vectors(np.searchsorted(text, np.arange(len(rows) + 1)), word, rows[text, word] / np.linalg.norm(rows, axis=1)[text])

    monkeypatch.setattr(toxicity, "FREQUENT", 0.1)
    labels = rng.integers(0, 2, 300).astype(float)
    index, places = toxicity.index_examples(np.arange(40), np.ones(40), sparse(examples), np.arange(300), labels)
    assert 0 < len(index.examples) < 40 and (index.ids[places] == np.arange(300)).all()
    cosine = examples @ examples.T
    norm = np.linalg.norm(examples, axis=1)
    cosine /= np.maximum(np.outer(norm, norm), 1e-12)
    np.fill_diagonal(cosine, 0)
    found, similarity = toxicity.nearest(index, sparse(examples), 7, places)
    assert np.allclose(similarity, -np.sort(-cosine, axis=1)[:, :7], atol=1e-5)
    assert np.allclose(np.where(similarity > 0, cosine[np.arange(300)[:, None], index.ids[np.minimum(found, 299)]], 0), similarity, atol=1e-5)


def test_a_copy_without_telling_words_finds_its_source(spark, documents):
    docs, labels = labelled(spark, documents)
    source = docs.join(labels.where("toxic = 1"), "doc_id").orderBy("doc_id").first()
    telling = ("blarg", "snork", "zwuff")
    copy = " ".join(w for w in source.text.split() if not w.lower().startswith(telling))
    assert copy != source.text
    index = toxicity.fit(docs, labels)
    learned = {int(i) for i in index.ids}
    near = toxicity.toxicity_scores(spark.createDataFrame([(9, copy)], "doc_id bigint, text string"), index).first().evidence
    assert source.doc_id in {e.doc_id for e in near} or source.doc_id not in learned


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(1)
    first, score, moves = np.array([0, 3, 3, 4, 8]), rng.normal(size=8), rng.normal(size=(2, 2))
    good, _ = line_quality.marginals(first, score, moves)
    for a, b in zip(first[:-1], first[1:]):
        total, expected = 0.0, np.zeros(b - a)
        for y in itertools.product((0, 1), repeat=int(b - a)):
            weight = np.exp(sum(k * s for k, s in zip(y, score[a:b])) + sum(moves[p, q] for p, q in zip(y, y[1:])))
            total, expected = total + weight, expected + weight * np.array(y)
        assert np.allclose(good[a:b], expected / total)


# Made-up texts around the places where words are cut, and special tokens in several spellings.
TEXTS = [None, "", "Don't stop. it's 5,000.00 a.b.c we'll", "É, é. ×, ÷; é, ñ!", "<|endoftext|>, <|ENDOFTEXT|>", "a b 日本語、テキスト。", "x" * 5000]


def test_ids_are_the_tokenizers():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoder = Encoder(tokenizer_bytes())
    for _ in range(2):  # the second time from memory
        for i, j, data, offsets in text_slices(pa.array(TEXTS)):
            first, ids = encoder.encode(data, offsets, 1)
            for k in range(i, j):
                expected = tokenizer.encode(TEXTS[k] or "", add_special_tokens=False).ids
                assert ids[first[k - i] : first[k - i + 1]].tolist() == [*expected, 1]


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(4)
    lengths = np.array([rng.choice([64, 64, 30, *range(1, 64)]) for _ in range(300)])
    room, expected = [], {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        k = next((k for k, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [64] * (k == len(room))
        expected[i] = (k, 64 - room[k])
        room[k] -= lengths[i]
    sequence, offset = packing.first_fit_decreasing(lengths, 64)
    assert {i: (int(s), int(o)) for i, (s, o) in enumerate(zip(sequence, offset))} == expected


def test_packed_pieces_cover_every_document_once(documents):
    rows = packing.pack_documents(documents(TEXTS), size=16, group_pieces=50).collect()
    for key, place in (("doc_id", "start"), ("sequence_id", "offset")):
        ends = {}
        for r in sorted(rows, key=lambda r: (r[key], r[place])):
            assert r[place] == ends.get(r[key], 0)
            ends[r[key]] = r[place] + r.length
        assert key == "doc_id" or max(ends.values()) <= 16
    assert packing.pack_documents(documents(TEXTS).limit(0)).count() == 0


def test_documents_of_token_files_cross_blocks(spark, tmp_path):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 9], "b": [1, 2, 3, 4, 5, 6], "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    for block in (2, 4, 1000):
        rows = token_files.token_file_documents(spark, str(tmp_path), 9, block_bytes=block).collect()
        got = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.complete) for r in rows)
        assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 5, True), ("b", 0, 0, 6, False), ("d", 0, 0, 0, True)]


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = '<a href="http://{}/x">'.format
    pages = [
        (1, "http://Good.org/a", link("linked.net")),
        (2, "https://linked.net/b?q", None),
        (3, "http://seller.net#top", link("bad.com") + link("linked.net")),
        (4, "http://bad.com/de/1", ""),
        (5, None, None),
        (6, "no address", "x"),
    ]
    rows = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("good.org", "/a", "org/", "allow")
    assert [rows[i].verdict for i in range(2, 7)] == ["allow", "block", "block", "allow", "allow"]
    assert rows[2].trust > 0 and rows[3].distrust > 0 and rows[5].host == rows[6].path == ""


def test_replies_follow_what_they_quote(spark):
    # A made-up conversation; turn 3 quotes turn 0 beside a deeper quote, turn 4 nothing.
    rows = [
        (1, 0, "user", "How are you?\nAll well here."),
        (1, 1, "assistant", "> how  are you?\nFine."),
        (1, 2, "user", "> > How are you?\n> Fine.\nGood to hear."),
        (1, 3, "user", ">All well here.\nSame here."),
        (1, 4, "user", "New topic"),
        (1, 4, "user", "New topic"),
        (1, 5, "user", None),
        (2, None, "user", "> Fine.\nlost"),
    ]
    out = quotations.link_quotations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.parent, r.thread, r.depth, r.text) for r in out}
    assert len(out) == 7 and got[1, 1] == (0, 0, 1, "Fine.") and got[1, 2] == (1, 0, 2, "Good to hear.")
    assert got[1, 3] == (0, 0, 1, "Same here.") and got[1, 4] == (None, 4, 0, "New topic") and got[2, None][3] == "lost"


def test_long_runs_of_signs_and_blanks_take_no_time(spark):
    # Made-up messages of a million equal characters each.
    n = 1_000_000
    rows = [(1, 0, "user", ">" * n), (1, 1, "user", "a" + " " * n + "b"), (1, 2, "user", " " * n), (1, 3, "user", "> a b\nyes"), (1, 4, "user", "\t" * n + ">x")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    began = time.monotonic()
    got = {r.turn: (r.parent, len(r.text)) for r in quotations.link_quotations(frame).collect()}
    assert got == {0: (None, 0), 1: (None, n + 2), 2: (None, 0), 3: (1, 3), 4: (None, 0)}
    assert time.monotonic() - began < 60


def test_different_texts_of_one_turn_are_all_kept(spark):
    rows = [(1, 0, "user", "First text."), (1, 0, "user", "Second text."), (1, 1, "user", "> Second text.\nYes.")]  # made up
    out = quotations.link_quotations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r.turn, str(r.parent), r.text) for r in out) == [(0, "None", "First text."), (0, "None", "Second text."), (1, "0", "Yes.")]


def test_quotes_are_found_when_wrapped_anew_or_shortened(spark):
    # A made-up conversation; every quote differs from the lines it was taken from.
    rows = [
        (0, "The pump failed on Monday. We ordered a\nnew seal and expect it by the end of next week, weather permitting."),
        (1, "> The pump failed\n> on Monday. We ordered a new seal and expect\n> it by the end of next week, weather\n> permitting.\nThanks. Who fits it? I am away."),
        (2, "> Who fits it?\nThe usual firm."),
        (3, "> a new seal and expect it by\n> the end of next\nGood."),
        (4, "> nobody wrote this\nNew."),
    ]
    frame = spark.createDataFrame([(1, turn, "user", text) for turn, text in rows], "conv_id int, turn int, role string, text string")
    assert {r.turn: r.parent for r in quotations.link_quotations(frame).collect()} == {0: None, 1: 0, 2: 1, 3: 0, 4: None}


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://host{i}.net/", f'<a href="http://host{i + 1}.net/">') for i in range(12)] + [(12, "http://host12.net/", '<a href="http://bad.com/">'), (13, "http://bad.com/de/", "")]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.verdict for r in rows} == {"block"} and len(rows) == 14
