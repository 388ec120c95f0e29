"""Operators on document texts against plain-Python versions, odd rows included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from thermaudit.llm import benchmark_overlap, components, license_scan, line_rules, near_duplicates
from thermaudit.llm.license_texts import BODIES
from thermaudit.llm.words import ALNUM_FOLDED, SPACED, SPACED_FOLDED, find_words, text_buffer, text_slices

# Made-up texts with the odd cases: NULL, empty, blank, one word, accents, one very long word.
ODD = [None, "", "  \n\t", "word", "Éa b\x0bc\x00d", "ab", "cd", "x" * 200_000, "a b c a b c a b c"]


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def brute_sets(texts, size):
    out = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        out[i] = runs or ({tuple(words)} if words else set())
    return out


def brute_groups(texts, size, percent):
    sets = brute_sets(texts, size)
    parent = {i: i for i in texts}

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for i in texts:
        for k in texts:
            if i < k and sets[i] and sets[k] and 100 * len(sets[i] & sets[k]) >= percent * len(sets[i] | sets[k]):
                a, b = sorted((find(i), find(k)))
                parent[b] = a
    return {i: find(i) for i in texts}


@pytest.mark.parametrize(
    "letters, pattern, fold",
    [(SPACED, r"[^\x20\x09-\x0D]+", False), (SPACED_FOLDED, r"[^\x20\x09-\x0D]+", True), (ALNUM_FOLDED, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)],
)
def test_words_are_those_of_the_pattern(letters, pattern, fold):
    expected = [(i, w) for i, t in enumerate(ODD) for w in re.findall(pattern, lower(t) if fold else t or "")]
    data, offsets = text_buffer(pa.array(ODD))
    words = find_words(data, offsets, letters)
    raw = data.tobytes()
    got = [(int(t), raw[a:b].decode()) for t, a, b in zip(words.text, words.start, words.end)]
    assert [(t, lower(w) if fold else w) for t, w in got] == expected
    hashes = {}
    assert all(hashes.setdefault(w, h) == h for (_, w), h in zip(expected, words.hash))
    assert len(set(hashes.values())) == len(hashes)
    assert [x[:2] for x in text_slices(pa.array(ODD), 10)][0][0] == 0


def near_copies(seed=3):
    """Made-up texts: families of edited copies, some of them linked only through others."""
    rng = random.Random(seed)
    texts = dict(enumerate(ODD))
    for _ in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(7):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return texts


@pytest.mark.parametrize("part_elements, part_members", [(near_duplicates.PART_ELEMENTS, near_duplicates.PART_MEMBERS), (60, 2)])
def test_groups_equal_those_of_all_pairs(documents, part_elements, part_members):
    texts = near_copies()
    rows = near_duplicates.duplicate_groups(documents(texts), 3, 85, part_elements, part_members).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(texts, 3, 85)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in brute_sets(texts, 3).items()}


def signed(spark, sets, percent):
    """Classes of sets of numbers, as they enter the search for candidates."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    elements = near_duplicates.mix(np.concatenate([np.sort(s) for s in sets]).astype(np.uint64))
    signature = near_duplicates.super_minhash(first, elements, near_duplicates.BAND_ROWS * near_duplicates.bands_for(percent))
    keys, bits = (x.view(np.int64).tolist() for x in (near_duplicates.band_keys(signature), near_duplicates.sketches(signature)))
    return spark.createDataFrame(list(zip(range(len(sets)), keys, bits)), "doc_id bigint, bands array<bigint>, sketch array<bigint>")


@pytest.mark.parametrize("part_members", [near_duplicates.PART_MEMBERS, 3])
def test_a_shared_footer_makes_no_candidates(spark, part_members):
    footer = np.arange(100)
    unlike = [np.concatenate([footer, 10**6 + 135 * k + np.arange(135)]) for k in range(600)]
    copies = [np.concatenate([footer, 10**7 + np.arange(135 - k)]) for k in range(20)]
    classes = signed(spark, unlike + copies, 80)
    links = near_duplicates.candidate_links(classes, 80, part_members)
    groups = {r.node: r.component for r in components.connected_components(links).collect()}
    assert groups == {k: 600 for k in range(600, 620)}
    bands = classes.where("doc_id < 600").selectExpr("explode(bands) AS band").groupBy("band").count()
    assert bands.where("count > 1").agg({"count": "sum"}).first()[0] > 50  # the unlike texts do meet in bands


def test_sketches_of_similar_sets_are_rarely_told_apart():
    rng = np.random.default_rng(4)
    for percent in (80, 85):
        positions, most = near_duplicates.BAND_ROWS * near_duplicates.bands_for(percent), near_duplicates.most_different_bits(percent)
        own, shared = 100 - percent, 2 * percent  # each pair shares `shared` elements and adds `own` twice
        sets = [rng.integers(0, 2**63, shared + 2 * own, np.uint64) for _ in range(400)]
        pairs = [np.concatenate([s[:shared], part]) for s in sets for part in np.split(s[shared:], 2)]
        first = np.concatenate([[0], np.cumsum([len(s) for s in pairs])])
        bits = near_duplicates.sketches(near_duplicates.super_minhash(first, np.concatenate(pairs), positions))
        assert np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1).max() <= most < positions / 4


@pytest.mark.parametrize("halves", [False, True])
def test_spanning_links_join_what_all_pairs_join(halves):
    rng = np.random.default_rng(9)
    for _ in range(50):
        n = 30
        like = rng.random((n, n)) < 0.05
        like |= like.T
        left = rng.random(n) < 0.5 if halves else np.ones(n, np.bool_)
        right = ~left if halves else left
        links = near_duplicates.spanning_links(left, right, lambda i, others: like[i, others])
        allowed = like & ((left[:, None] & right) | (right[:, None] & left))
        assert all(allowed[i, k] for i, k in links)

        def groups(pairs):
            name = list(range(n))
            for i, k in pairs:
                name = [min(name[i], name[k]) if x in (name[i], name[k]) else x for x in name]
            return name

        assert groups(links) == groups(zip(*np.nonzero(allowed)))
        assert len(links) == n - len(set(groups(links)))


def test_one_document_of_each_group_stays(documents):
    texts = near_copies(5)
    kept = near_duplicates.without_near_duplicates(documents(texts).union(documents({3: "word"})))
    groups = brute_groups(texts, 5, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == ["doc_id", "text", "family", "score", "n_words"]
    assert near_duplicates.without_near_duplicates(documents(texts).limit(0)).count() == 0


def test_different_texts_under_one_id_are_all_kept(spark):
    # Made-up rows: ids 1 and NULL are used for several texts, and one text has a near copy.
    long = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    rows = [(1, long[0]), (1, long[1]), (1, long[1]), (2, long[1] + " end"), (None, long[2]), (None, long[3]), (3, long[3]), (4, None), (4, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[k] for k in (0, 1, 4, 6, 7, 8)]))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 300, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
    first = np.array([0, 400, 800, 800, 801])
    elements = np.concatenate([shared, own[:100], shared, own[100:], own[:1]])
    signature = near_duplicates.super_minhash(first, elements, 240, block=128)
    assert abs((signature[0] == signature[1]).mean() - 300 / 500) < 0.1
    assert (signature[2] == 0xFFFFFFFF).all()  # an empty set
    assert sorted(signature[3] >> 24) == list(range(240))  # one element fills every rank once


def test_components_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_benchmark_matches_are_the_longest_common_runs(documents, spark):
    passage = [f"p{k}" for k in range(30)]
    texts = dict(enumerate(ODD)) | {
        20: "x " + " ".join(passage[3:25]) + ". Y",
        21: " ".join(passage[:9]),
        22: "say Short item! twice short ITEM",
        23: "z " * 50,
    }
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "short item"), (3, None), (4, "..."), (5, "z " * 12)], "item_id int, text string")
    for block_bytes in (1 << 20, 1):
        rows = benchmark_overlap.benchmark_matches(documents(texts), items, block_bytes=block_bytes).collect()
        found = {r.doc_id: {(m.item_id, m.item_word, m.doc_word, m.length) for m in r.matches} for r in rows}
        assert found[20] == {(1, 3, 1, 22)} and not found[21] and found[22] == {(2, 0, 1, 2), (2, 0, 4, 2)}
        assert max(m[3] for m in found[23]) == 12
        assert not any(found[i] for i in range(len(ODD)))
    kept = benchmark_overlap.without_benchmark_text(documents(texts), items)
    assert {r.doc_id for r in kept.collect()} == set(texts) - {20, 22, 23}
    assert benchmark_overlap.benchmark_matches(documents(texts), items.limit(0)).where("size(matches) > 0").count() == 0


def test_lines_and_documents_are_judged_in_turn(documents):
    body = "\n".join(" ".join(f"Made{i}up{k}" for k in range(10)) + " is a line." for i in range(8))
    menu = "Home | News | Sport | Weather | Login | Help"
    texts = dict(enumerate(ODD)) | {20: body, 21: body + "\n" + menu + "\nAll rights reserved.", 22: "\n".join([menu + f" | {i}" for i in range(30)])}
    rows = {r.doc_id: r for r in line_rules.quality_measures(documents(texts)).collect()}
    assert {i for i, r in rows.items() if r.kept} == {20, 21}
    assert rows[21].n_failed_lines == 2 and rows[20].n_lost_words == 0
    assert rows[8].n_repeat_words == 9 and rows[0].n_words == 0
    kept = {r.doc_id: r.text for r in line_rules.clean_documents(documents(texts)).collect()}
    assert kept == {20: body, 21: body}


def test_license_notices(documents):
    texts = dict(enumerate(ODD)) | {
        20: "Foo.\nReleased under the MIT License.",
        21: "This work is licensed under the GNU General Public License, version 3.",
        22: "under the license mit",
        23: "word " * 500 + "licensed under CC BY-NC 4.0. " + "word " * 500,
    }
    rows = {r.doc_id: r for r in license_scan.license_notices(documents(texts)).collect()}
    labels = {i: ({p.label for p in r.places}, {b.label for b in r.blocks}) for i, r in rows.items()}
    assert labels[20] == ({"mit"}, {"mit"}) and labels[21] == (set(), {"gpl-3"}) and labels[23] == ({"cc-by-nc"}, {"cc-by-nc"})
    assert not labels[22][0] and all(labels[i] == (set(), set()) for i in range(len(ODD)))
    assert rows[20].places[0].word == 2 and rows[23].places[0].word == 502


def test_notices_side_by_side_are_all_found(documents):
    texts = {  # made-up notices
        "apache-2,bsd-3-clause": "Licensed under the Apache License, Version 2.0. Licensed under the BSD 3-Clause License.",
        "apache-2,mit": "Licensed under the MIT or Apache License, Version 2.0.",
        "cc-by,cc-by-nc": "Text licensed under CC BY 4.0 and CC BY-NC 4.0.",
        "gpl-3,lgpl-3": " ".join(f"This work is licensed under the GNU {x}General Public License version 3." for x in ("Lesser ", "")),
        "lgpl-3": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "apache-2": "Released under the Apache License, Version 2.0.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    }
    rows = license_scan.license_notices(documents(list(texts.values()))).collect()
    assert {r.doc_id: ",".join(sorted({b.label for b in r.blocks})) for r in rows} == dict(enumerate(texts))


def test_notices_of_other_licences_get_no_label(documents):
    texts = {  # made-up notices and a sentence that is none
        "Licensed under the Mozilla Public License, Version 2.0.": set(),
        "This project is released under the Foo license.": set(),
        "A film released under the title Foo after a license dispute.": set(),
        "Apache helicopters. Licensed under the Mozilla Public License, Version 2.0.": set(),
        "Subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2"},
    }
    rows = license_scan.license_notices(documents(list(texts))).collect()
    assert {r.doc_id: {b.label for b in r.blocks} for r in rows} == dict(enumerate(texts.values()))


def test_matches_are_those_of_a_scan_of_all_blocks(documents):
    # Made-up templates of words that the texts also use elsewhere, so that most blocks come close.
    rng = random.Random(8)
    templates = {" ".join(f"t{rng.randrange(30)}" for _ in range(n)): f"made-{n}" for n in (5, 9, 20)}
    texts = []
    for _ in range(60):
        words = [f"t{rng.randrange(40)}" for _ in range(rng.randrange(150))]
        for template in templates:
            if rng.random() < 0.5:
                copy = [w if rng.random() < 0.9 else "x" for w in template.split()]
                at = rng.randrange(len(words) + 1)
                words[at:at] = copy
        texts.append(" ".join(words))
    rows = license_scan.license_notices(documents(texts), {}, templates).collect()
    found = {(r.doc_id, b.word, b.label) for r in rows for b in r.blocks}
    expected, fuller = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        for template, label in templates.items():
            wanted = set(template.split())
            step = max(license_scan.BLOCK_WORDS // 2, len(template.split()))
            for a in range(0, len(words), step):
                if len(wanted & set(words[a : a + 2 * step])) >= 0.8 * len(wanted) - 1e-9:
                    expected.add((i, a, label))
                    fuller.setdefault(i, set()).add(label)
    assert found <= expected and len(expected) > 100
    # Only blocks whose words all repeat a fuller match of another template may be missing.
    assert all(len(fuller[i]) > 1 for i, _, _ in expected - found)


def test_long_templates_are_found_wherever_they_stand(documents):
    # Made-up wordings of 30 and 60 different words, and the licences' own texts.
    long = {" ".join(f"term{n}x{k}" for k in range(n)): f"made-{n}" for n in (30, 60)}
    texts = [(label, "word " * before + text + " word" * 99) for text, label in long.items() for before in range(0, 70, 7)]
    rows = license_scan.license_notices(documents([text for _, text in texts]), templates=long).collect()
    assert all({(b.label, b.containment) for b in r.blocks} >= {(texts[r.doc_id][0], 1.0)} for r in rows)
    bodies = [(label, "word " * 150 + text + " word" * 99) for text, label in BODIES.items()]
    rows = license_scan.license_notices(documents([text for _, text in bodies])).collect()
    assert {r.doc_id: {b.label for b in r.blocks} for r in rows} == {i: {label} for i, (label, _) in enumerate(bodies)}


def test_overlap_equals_a_search_of_every_window(documents, spark):
    # Made-up items that share a prompt, and texts that repeat parts of them.
    rng = random.Random(6)
    prompt = [f"q{k}" for k in range(14)]
    items = {k: prompt + [f"i{k}x{n}" for n in range(rng.randrange(14))] for k in range(40)} | {90: ["two", "words"], 91: [], 92: ["two", "words"]}
    texts = []
    for _ in range(40):
        words = []
        for _ in range(rng.randrange(8)):
            source = rng.choice(list(items.values()))
            words += source[rng.randrange(3) :] + [f"w{rng.randrange(9)}" for _ in range(rng.randrange(4))]
        texts.append(" ".join(words))
    texts += ODD
    frame = spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()] + [(99, None)], "item_id int, text string")
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), set(), set()
        for k, item in items.items():
            size = min(10, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(words)):
                if tuple(words[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found.add(k)
        expected[i] = (len(words), len(hit), found)
    for block_bytes in (1 << 20, 200):
        rows = benchmark_overlap.benchmark_overlap(documents(texts), frame, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in rows} == expected


def test_matches_of_a_shared_prompt_come_in_portions():
    prompt = " ".join(f"q{k}" for k in range(12))
    index = benchmark_overlap.index_benchmark(list(range(2000)), [f"{prompt} made up {k}" for k in range(2000)])
    words = find_words(*text_buffer(pa.array([f"{prompt} x " * 1000])), ALNUM_FOLDED)
    sizes = [len(x) for x, _, _ in benchmark_overlap.longest_matches(index, words)]
    assert sum(sizes) == 2_000_000 and max(sizes) <= benchmark_overlap.PAIRS + 1000


def test_every_row_keeps_its_own_matches_however_large_the_benchmark(spark):
    rows = [(None, "a made up item"), (None, "another short one"), (7, "a made up item"), (7, "a made up item"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "made up item"), (2, "another short one")], "item_id int, text string")
    for block_bytes in (1 << 20, 1):
        found = benchmark_overlap.benchmark_matches(docs, items, block_bytes=block_bytes).collect()
        got = sorted((r.doc_id or 0, [m.item_id for m in r.matches]) for r in found)
        assert got == [(0, [1]), (0, [2]), (7, [1]), (7, [1]), (8, [])]
