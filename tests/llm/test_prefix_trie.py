"""The conversation prefix tree against a direct count over all openings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from campusflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def openings(turns, ids=()):
    """Every node by definition: (conv_id, depth) with all that is reported of it."""
    convs = defaultdict(list)
    for c in ids:
        convs[c] = []
    for c, turn, role, text, *_ in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        words = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(inside), len(path), parent, len(inside), len(children), len(leaves), words, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns", [1, 4])
def test_equals_direct_count(spark, block_turns):
    # Made-up chat turns: few texts, so that many conversations open alike.
    rng = random.Random(7)
    texts = ["hello there", "how do I\tsort a list", "", None, "a b  c", "use sorted"]
    rows = []
    for c in range(60):
        for t in range(rng.choice([0, 1, 2, 4, 5, 9])):
            rows.append((c, t, rng.choice(["user", None]) if rng.random() < 0.1 else "user", texts[min(rng.randrange(9), 5) if t > 2 else rng.randrange(2)], "x"))
    rows += [(100, None, "user", "hello there", "x"), (100, 3, "user", "a b  c", "x"), (None, 1, "user", "lost", "x")]
    rows += [(c, t, "user", "same again", "x") for c in (7000, 200, 90000) for t in range(11)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(500,), (200,), (None,)], "conv_id long"), block_turns=block_turns)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == openings(rows, [500])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
