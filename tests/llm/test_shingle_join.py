"""Shingle similarity components against comparing every two documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from campusflow.llm.shingle_join import linked_documents, segment_keys, shingles, similar_documents
from tests.conftest import data_dir, rows


def shingle_set(text):
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def components(docs):
    """(doc_id, n_shingles, component_id) by comparing all pairs of different sets of similar size."""
    sets = [(d, shingle_set(t)) for d, t in docs if d is not None]
    distinct = sorted({s for _, s in sets if s}, key=len)
    root = {s: s for s in distinct}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if len(b) * 9 > len(a) * 10:
                break
            common = len(a & b)
            if 100 * common >= 90 * (len(a) + len(b) - common):
                root[find(a)] = find(b)
    smallest = {}
    for d, s in sets:
        if s:
            smallest[find(s)] = min(d, smallest.get(find(s), d))
    return sorted((d, len(s), smallest[find(s)] if s else d) for d, s in sets)


def altered(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["x1", "x2", f"w{rng.randrange(10**6)}"])
    return " ".join(words)


@pytest.mark.parametrize("group_shingles", [12_000, 1 << 22])
def test_equals_all_pairs(spark, group_shingles):
    rng = random.Random(3)
    docs = [(None, "no id here"), (0, None), (1, ""), (2, " \t "), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É é"), (7, "é é")]
    for words, copies, most in ((130, 120, 6), (60, 40, 3), (12, 40, 2), (900, 12, 40)):
        base = [f"v{rng.randrange(10**6)}" for _ in range(words)]
        docs += [(len(docs) + i, altered(rng, base, rng.randrange(most + 1))) for i in range(copies)]
    docs += [(len(docs) + i, " ".join(rng.choice("abc") for _ in range(40))) for i in range(60)]
    docs += [docs[20], (20, docs[200][1]), (9000, docs[40][1].upper())]
    got = linked_documents(
        spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, node long, key string"),
        group_shingles=group_shingles,
    )
    want = components(docs)
    assert len({c for *_, c in want}) < len(want) - 60  # many are linked, many are not
    assert sorted(map(tuple, got.collect())) == want


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for size in [*range(9, 60), 99, 100, 101, 400, 3000]:
        for _ in range(20):
            other = rng.integers(size * 9 // 10 + (size % 10 > 0), size + 1)  # sizes that can be linked at all
            most = (size + other) // 19
            a = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
            gone = (size - other + most) // 2
            b = np.concatenate([a[gone:size], a[size : size + other - (size - gone)]])
            assert len(np.setxor1d(a[:size], b)) <= most
            assert len(np.intersect1d(segment_keys(np.sort(a[:size])), segment_keys(np.sort(b)))) or np.array_equal(a[:size], b)


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_of_few_words():
    assert [len(shingles(t)) for t in (b"", b"a", b"a b", b"a b c", b"a b c a b c")] == [0, 1, 1, 1, 3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_documents(spark, scale):
    docs = [(r["doc_id"], r["text"]) for r in rows(data_dir(scale), "documents")]
    assert sorted(map(tuple, similar_documents(spark, data_dir(scale)).collect())) == components(docs)
