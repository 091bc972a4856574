"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most three
bits.  Cut into two halves, such a pair has one half that differs by at most one
bit, so both fingerprints share that half with one bit left out.  Every distinct
fingerprint is indexed under its 2 x 32 halves with one bit left out; an equality
grouping brings candidates together and the full distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import key_runs, stored, table
from campusflow.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 3

_CHUNK = 1 << 16
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("bucket", pa.int64())])


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : min(at + _CHUNK, n) + width - 1]
        shingles = zip(*(part[i:] for i in range(width)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) for every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def _spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Links that join ``prints`` as all links within the distance would, at most one for each.

    Grows one component at a time against the fingerprints not yet reached, so a
    dense group is used up in a few steps and never compared pair by pair.
    """
    left = prints
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = np.array([first])
        while len(frontier) and len(left):
            some, frontier = frontier[:32], frontier[32:]
            near = (np.bitwise_count(left[None, :] ^ some[:, None]) <= MAX_DISTANCE).any(axis=0)
            if near.any():
                reached, left = left[near], left[~near]
                yield reached, first
                frontier = np.concatenate([frontier, reached])


def _link_buckets(limit: int | None):
    """Links within each bucket; buckets of more than ``limit`` fingerprints are handed back whole."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, prints in key_runs(batches):
            prints = prints.view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
            sizes = np.diff(np.append(starts, len(buckets)))
            # Where all agree on the bit left out, another bucket holds the same pairs; bit 0 stands for them all.
            place = ((buckets >> 32) & 63).astype(np.uint64)
            bit = (prints >> place) & np.uint64(1)
            mixed = np.minimum.reduceat(bit, starts) != np.maximum.reduceat(bit, starts)
            use = (sizes > 1) & (mixed | (place[starts] % np.uint64(32) == 0))
            a, b, back = [], [], []
            two = starts[use & (sizes == 2)]
            close = np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_DISTANCE
            a.append(prints[two[close]])
            b.append(prints[two[close] + 1])
            for start, size in zip(starts[use & (sizes > 2)], sizes[use & (sizes > 2)], strict=True):
                if limit and size > limit:
                    back.append((prints[start : start + size], buckets[start]))
                    continue
                for reached, first in _spanning_links(prints[start : start + size]):
                    a.append(reached)
                    b.append(np.full(len(reached), first))
            a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], schema=_LINKS)
            for members, bucket in back:
                own = pa.array(members.view(np.int64))
                yield pa.RecordBatch.from_arrays([own, own, pa.array(np.full(len(members), bucket))], schema=_LINKS)

    return link


def _variants(print_: Column) -> Column:
    """The 64 buckets of a fingerprint: which bit is left out (from bit 32 on) and the rest of its half."""

    def bucket(place: Column) -> Column:
        half = F.when(place < 32, print_.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(print_, 32))
        hole = F.element_at(F.array(*[F.lit(~(1 << i) & 0xFFFFFFFF) for i in range(32)]), (place % 32 + 1).cast("int"))
        return half.bitwiseAND(hole) + place * F.lit(1 << 32)

    return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long")), bucket)


def near_links(prints: DataFrame, *, bucket_limit: int = 1 << 16) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within the distance, for distinct ``fingerprint`` rows.

    A bucket of more than ``bucket_limit`` fingerprints is split once more: its
    pairs agree on one of the four bytes of the other half, which bounds what one
    task holds to 2^25 fingerprints at the very most.
    """
    indexed = prints.select(F.explode(_variants(F.col("fingerprint"))).alias("bucket"), "fingerprint")

    def linked(rows: DataFrame, limit: int | None) -> DataFrame:
        dealt = rows.repartition("bucket").sortWithinPartitions("bucket")
        return stored(dealt.mapInArrow(_link_buckets(limit), "a long, b long, bucket long"), "fingerprint-links")

    links = linked(indexed, bucket_limit)
    large = links.filter("bucket is not null")
    links = links.filter("bucket is null").select("a", "b")
    if large.isEmpty():
        return links
    other = F.when(F.shiftright("bucket", 32) < 32, F.shiftrightunsigned("a", 32)).otherwise(F.col("a"))
    pieces = F.array(
        *[
            F.shiftrightunsigned(other, 8 * i).bitwiseAND(F.lit(255)) * F.lit(1 << 40) + F.lit(i) * F.lit(1 << 48) + F.col("bucket")
            for i in range(4)
        ]
    )
    finer = large.select(F.explode(pieces).alias("bucket"), F.col("a").alias("fingerprint"))
    return links.unionByName(linked(finer, None).select("a", "b"))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id
    reachable over links of at most three differing bits.  Null and empty texts
    have fingerprint zero and are linked like any other.  Rows without an id are
    returned too but never name a component unless nothing else is in it (then it
    is null); repeated rows are returned as often as they occur.
    """
    found = stored(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words), "fingerprints")
    smallest = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprint-groups")
    roots = connected_components(near_links(smallest.select("fingerprint")))
    grouped = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    labels = grouped.join(components, "root").select("fingerprint", "component_id")
    return found.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, location, "documents"))
