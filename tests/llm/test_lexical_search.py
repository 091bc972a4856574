"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from campusflow.llm.lexical_search import benchmark_search, ranked_search
from tests.conftest import data_dir, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs, items, top=10):
    counts = [(d, Counter(words(t))) for d, t in docs if d is not None]
    counts = [(d, c) for d, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(w for _, c in counts for w in c)
    wanted = {}
    for i, text in items:
        if i is not None:
            wanted.setdefault(i, set()).update(words(text))
    out = []
    for i, terms in wanted.items():
        scored = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * len(counts) // total
            weight = {w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[w] + 1))) for w in terms & c.keys()}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), d))
        out += [(i, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scored if x[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_words", [3, 1000])
def test_odd_texts(spark, block_words):
    docs = [(1, "The cat, the CAT."), (2, "cat-like É été"), (3, None), (4, ""), (5, "--- ..."), (6, "été cat"), (None, "cat cat")]
    docs += [(7, "concatenate dog"), (8, "dog " * 5000), (9, "the cat, the cat."), (9, "the cat, the cat."), (10, "İ ı ß 1999 x")]
    items = [(1, "a CAT and the dog"), (2, "été É"), (2, "ß"), (3, None), (4, "unseen"), (None, "cat"), (5, "!!"), (6, "1999, the")]
    got = ranked_search(
        spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, n long, words long"),
        spark.createDataFrame(items, "item_id long, text string"),
        top=4,
        block_words=block_words,
    )
    assert sorted(map(tuple, got.collect())) == best(docs, items, 4)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "cat")], docs)
    assert ranked_search(spark.createDataFrame([], docs), some.toDF("item_id", "text")).count() == 0
    assert ranked_search(some, spark.createDataFrame([], items)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_benchmark_search(spark, scale):
    documents = [(r["doc_id"], r["text"]) for r in rows(data_dir(scale), "documents")]
    items = [(r["item_id"], r["text"]) for r in rows(data_dir(scale), "benchmark")]
    got = benchmark_search(spark, data_dir(scale))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best(documents, items)
