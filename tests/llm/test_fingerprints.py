"""SimHash groups against all pairs by plain Python; all texts are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from thermaudit.llm import fingerprints
from thermaudit.llm.words import text_buffer


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, differing):
    """prints: (id, fingerprint) rows; the smallest id reachable for each fingerprint."""
    distinct = sorted({p for _, p in prints})
    group = {p: p for p in distinct}

    def find(p):
        return p if group[p] == p else find(group[p])

    for i, p in enumerate(distinct):
        for q in distinct[i + 1 :]:
            if (p ^ q).bit_count() <= differing:
                group[find(q)] = find(p)
    least = {}
    for doc, p in prints:
        if doc is not None:
            least[find(p)] = min(doc, least.get(find(p), doc))
    return {p: least.get(find(p)) for p in distinct}


def made_up_texts(seed=2):
    rng = random.Random(seed)
    texts = [None, "", " \n", "word", "Two words", "two\x0bWORDS ", "Éa b\x00c d e", "x" * 150_000, "a b c " * 50_000]
    for _ in range(8):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(12):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return texts + texts[-3:]


def test_groups_equal_those_of_all_pairs(documents):
    texts = made_up_texts()
    rows = fingerprints.fingerprint_groups(documents(texts)).collect()
    prints = [(i, brute_print(t)) for i, t in enumerate(texts)]
    groups = brute_groups(prints, 2)
    assert len(set(groups.values())) < len(groups)
    assert sorted(map(tuple, rows)) == [(i, f"{p:016x}", groups[p]) for i, p in prints]


@pytest.mark.parametrize("differing, at_home", [(2, fingerprints.AT_HOME), (2, 3), (1, 2)])
def test_links_equal_those_of_all_pairs(spark, differing, at_home):
    rng = random.Random(7)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))))
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print bigint").repartition(4)
    got = {tuple(sorted((a % 2**64, b % 2**64))) for a, b in fingerprints.fingerprint_links(frame, differing, at_home).collect()}
    assert got == {(p, q) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= differing}


def test_every_neighbour_visits_the_home_anchor():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    flips = np.array([(1 << a) | (1 << b) for a, b in rng.integers(0, 64, (300, 2)).tolist()], np.uint64)
    at, anchors = fingerprints.visited_anchors(prints ^ flips, 2)
    visits = set(zip(at.tolist(), anchors.tolist()))
    assert all((i, a) in visits for i, a in enumerate(fingerprints.home_anchor(prints).tolist()))
    assert len(visits) == len(at) and 60 < len(at) / 300 < 90
    low = np.uint64(2**46 - 1)
    assert (np.bitwise_count((prints ^ flips)[at] & low ^ anchors.astype(np.uint64)) <= 8).all()


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints.fingerprint_groups(empty).count() == 0
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "quite another text it is"), (7, "quite another text it is"), (None, "alone here it stands")]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("5", "5"), ("5", "5"), ("7", "5"), ("None", "5"), ("None", "None")]


def test_texts_of_one_buffer_keep_apart():
    texts = ["ab", "cd", None, "ef gh ij kl", "mn"]
    data, offsets = text_buffer(pa.array(texts))
    assert fingerprints.fingerprints(data, offsets).tolist() == [brute_print(t) for t in texts]
