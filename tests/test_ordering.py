"""Skew-safe running aggregates against brute force, on small invented rows."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campusflow.operators.ordering import global_prefix_sum, prior_count, prior_max

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "hot", "hot", "hot"]), st.booleans(), st.integers(-5, 5)),
    min_size=0,
    max_size=40,
)


def _brute(rows):
    out = {}
    for seq, (key, flag, value) in enumerate(rows):
        earlier = [(f, v) for s, (k, f, v) in enumerate(rows) if s < seq and k == key]
        out[seq] = (sum(1 for f, _ in earlier if f), max((v for _, v in earlier), default=None))
    return out


@settings(max_examples=15, deadline=None)
@given(ROWS, st.sampled_from([1, 3, 1 << 14]))
def test_prior_count_and_max(spark, rows, width):
    df = spark.createDataFrame(
        [(i, k, f, v) for i, (k, f, v) in enumerate(rows)], "seq long, k string, flag boolean, v int"
    )
    counted = prior_count(df, ["k"], F.col("flag"), "n", bucket_width=width)
    maxed = prior_max(counted, ["k"], F.col("v"), "m", bucket_width=width)
    got = {r["seq"]: (r["n"], r["m"]) for r in maxed.collect()}
    assert got == _brute(rows)


@pytest.mark.parametrize("width", [2, 5])
def test_running_max_over_all_rows(spark, width):
    values = random.Random(3).choices([None, *range(50)], k=60)
    df = spark.createDataFrame(list(enumerate(values)), "seq long, v int")
    got = {r["seq"]: r["m"] for r in prior_max(df, [], F.col("v"), "m", bucket_width=width).collect()}
    assert got == {i: max((v for v in values[:i] if v is not None), default=None) for i in range(60)}


def test_global_prefix_sum_over_ranges(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["x", "y"]), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {r["id"]: r["before"] for r in global_prefix_sum(df, ["g", "id"], "v", "before", partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    total, want = 0, {}
    for i, _, v in ordered:
        want[i] = total
        total += v
    assert got == want


@pytest.mark.parametrize("hot_share", [0.34, 0.9])
def test_hot_key_is_split_across_buckets(spark, hot_share):
    rnd = random.Random(1)
    rows = [(i, "hot" if rnd.random() < hot_share else f"k{i % 17}") for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, k string")
    got = {r["seq"]: r["n"] for r in prior_count(df, ["k"], F.lit(True), "n", bucket_width=64).collect()}
    seen: dict = {}
    for seq, key in rows:
        assert got[seq] == seen.get(key, 0)
        seen[key] = seen.get(key, 0) + 1
