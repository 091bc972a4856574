"""Documents linked by the Jaccard similarity of their word shingles, by parity sketches.

A document's shingles are dealt to segments by their hash, and each flips one bit of its
segment.  Two sketches differ in at most as many bits as the sets differ in shingles, so
when a pair may differ in t shingles and there are more than t segments, at least one
segment is equal in both.  Segments are very wide and nearly empty, so each is kept as the
exclusive or of a random number for each of its bits.  Documents are indexed by their
segments within bands of similar size, and documents that share one are compared exactly.

A large group of copies that differ a little would give a pair of every two.  Instead,
each member is compared with one, the pivot, and members are compared with each other
by what sets them apart from it: two that aren't both linked to the pivot can only be
linked if they have some of these differences in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import stored, table
from campusflow.llm.components import connected_components

SHINGLE_WORDS = 3
GROUP_SHINGLES = 1 << 22
"""Shingles of a group that one task compares; larger groups are split by their differences."""

_MEMBER = 256  # what a member costs besides its shingles

# Linked: 100 * intersection >= 90 * union, which is 19 * difference <= the sum of both sizes.
_SIZES_PER_DIFFERENCE = 19
_SMALLEST = 9  # with fewer shingles, only equal sets are linked
_BAND = 1.3
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_PARITY_WORDS = 4
_FILTER_BITS = 1 << 23
_LINK = "a long, b long, key long"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX[0]
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined * _MIX[1] + hashes[i : i + n])
    return np.unique(joined)


def _band(size: float) -> int:
    return int(np.log(size / _SMALLEST + 1e-9) / np.log(_BAND))


def segment_keys(found: np.ndarray) -> np.ndarray:
    """Keys of which two linked but different sets share at least one.

    Segments that few shingles fell into say little and would bring strangers
    together.  There are a few segments more than needed, so that as many can be left out.
    """
    if len(found) < _SMALLEST:
        return np.zeros(0, np.uint64)
    keys = []
    for band in {_band(len(found)), _band(len(found) / 0.9)}:
        most = int(_SMALLEST * _BAND ** (band + 1)) // 9 + 1
        spare = most // 12
        count = most + 1 + spare
        segment = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
        parity = np.zeros(count, np.uint64)
        parity[segment[starts]] = np.bitwise_xor.reduceat(_mixed(found), starts)
        numbers = np.arange(count, dtype=np.uint64) + np.uint64(band << 32)
        telling = np.bincount(segment.view(np.int64), minlength=count) > 2
        if count - telling.sum() > spare:
            telling[:] = True
        keys.append(_mixed(_mixed(numbers + _MIX[2]) + parity)[telling])
    return np.concatenate(keys)


def whole_parity(found: np.ndarray) -> np.ndarray:
    """A sketch of fixed size of the whole set, to tell strangers apart without their shingles."""
    odd = np.bincount((found >> np.uint64(8)).astype(np.uint8), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, parities, keys = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py() or b"")
            sizes.append(len(found))
            digests.append(hashlib.md5(found.tobytes()).digest())
            parities.append(whole_parity(found))
            keys.append(segment_keys(found).view(np.int64))
        lists = [pa.array(c, pa.list_(pa.int64())) for c in (parities, keys)]
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "parity", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each node.  Of texts that share an id, only the one with the node's digest is used."""
    for batch in batches:
        found = [shingles(t.as_py() or b"").tobytes() for t in batch.column("text")]
        right = [hashlib.md5(f).digest() == d.as_py() for f, d in zip(found, batch.column("digest"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"]).filter(pa.array(right, pa.bool_()))


def _pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node: every node with the first node of its key.

    ``crowded`` is false where no third node has the key (it may be true for others).
    """
    key = pivot = None
    for batch in batches:
        keys, nodes = (batch.column(c).to_numpy() for c in ("key", "node"))
        if not len(keys):
            continue
        new = np.diff(keys, prepend=keys[0]) != 0
        new[0] = keys[0] != key
        starts = np.flatnonzero(new)
        which = np.cumsum(new)
        pivots = np.concatenate([[nodes[0] if pivot is None else pivot], nodes[starts]])[which]
        crowded = np.concatenate([[True], np.diff(starts, append=len(keys)) > 2])
        crowded[-1] = True  # it may go on in the next batch
        key, pivot = keys[-1], pivots[-1]
        other = pivots != nodes
        columns = [pa.array(c[other]) for c in (pivots, nodes, crowded[which])]
        yield pa.RecordBatch.from_arrays(columns, ["pivot", "node", "crowded"])


def _apart(base: np.ndarray, found: np.ndarray) -> np.ndarray:
    """What is in one of two sorted sets only: first what ``base`` lacks, then what ``found`` lacks."""
    place = np.minimum(np.searchsorted(base, found), len(base) - 1)
    common = base[place] == found
    missing = np.ones(len(base), bool)
    missing[place[common]] = False
    return np.concatenate([found[~common], base[missing]])


def _telling(size: int) -> int:
    """How many first differences of a member are enough to share one with any it can be linked to."""
    return int(size) // 9 + 1


def _linked(differences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _SIZES_PER_DIFFERENCE * differences <= sizes


def _group_links(nodes: np.ndarray, sizes: np.ndarray, apart: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the members of a group as all its links would; the first member is the pivot.

    ``apart`` holds each member's differences from the pivot.  Grows one component at a
    time; a member is compared only with those that share a difference with it.
    """
    counts = np.array([len(a) for a in apart])
    left = ~_linked(counts, sizes + sizes[0])
    yield from ((nodes[0], node) for node in nodes[1:][~left[1:]])
    _, element = np.unique(np.concatenate(apart), return_inverse=True)
    order = np.argsort(element, kind="stable")
    holders = np.repeat(np.arange(len(apart)), counts)[order]
    first = np.searchsorted(element[order], np.arange(element.max(initial=-1) + 2))
    at = np.concatenate([[0], np.cumsum(counts)])
    frontier = list(np.flatnonzero(~left))
    while left.any():
        if not frontier:
            frontier = [int(np.argmax(left))]
            left[frontier[0]] = False
        one = frontier.pop()
        own = element[at[one] : at[one + 1]]
        if not any(left[holders[first[e] : first[e + 1]]].any() for e in own[: _telling(sizes[one])]):
            continue
        common = np.bincount(np.concatenate([holders[first[e] : first[e + 1]] for e in own]), minlength=len(apart))
        reached = np.flatnonzero(left & (common > 0) & _linked(counts + counts[one] - 2 * common, sizes + sizes[one]))
        left[reached] = False
        frontier.extend(reached)
        yield from ((nodes[one], nodes[r]) for r in reached)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group, or for a part of a split group its links to the pivot and keys for the next round.

    Rows come sorted by group, the pivot first.
    """
    group, members = None, []

    def done() -> pa.RecordBatch:
        links = []
        if len(members) > 1:
            nodes, sizes, apart = zip(*members, strict=True)
            links = list(_group_links(np.array(nodes), np.array(sizes), apart))
        return out(links)

    def out(links: list[tuple], keys: np.ndarray | None = None, node: int = 0) -> pa.RecordBatch:
        pairs = np.array(links, np.int64).reshape(-1, 2)
        found = np.zeros(0, np.int64) if keys is None else keys.view(np.int64)
        a, b = (np.concatenate([pairs[:, i], np.full(len(found), node)]) for i in (0, 1))
        key = pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(found)])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), key], ["a", "b", "key"])

    for batch in batches:
        names = ("pivot", "part", "parts", "node", "shingles")
        for pivot, part, parts, node, held in zip(*(batch.column(c) for c in names), strict=True):
            found, node = np.frombuffer(held.as_buffer(), np.uint64), node.as_py()
            if (pivot.as_py(), part.as_py()) != group:
                yield done()
                group, base = (pivot.as_py(), part.as_py()), found.copy()
                members = [(node, len(base), base[:0])]
                continue
            if node == group[0]:
                continue  # the pivot again, from a repeated row
            apart = _apart(base, found)
            if parts.as_py() == 1:
                members.append((node, len(found), apart))
                continue
            telling = apart[: _telling(len(found))]
            link = [(group[0], node)] if _linked(len(apart), len(base) + len(found)) else []
            yield out(link, _mixed(telling + _mixed(np.uint64([group[0]]))), node)
    yield done()


def _can_be_linked() -> Column:
    """Whether the sizes and sketches of two sets (``p_`` and ``n_`` columns) allow a link."""
    apart = reduce(Column.__add__, [F.bit_count(F.get("p_parity", i).bitwiseXOR(F.get("n_parity", i))) for i in range(_PARITY_WORDS)])
    least = F.greatest(apart, F.abs(F.col("p_size") - F.col("n_size")))
    return least * _SIZES_PER_DIFFERENCE <= F.col("p_size") + F.col("n_size")


def _pairs(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """``pivot, node, size``: whom to compare with whom.  Pairs that stand alone are dropped if they can't be linked."""
    dealt = keys.repartition("key").sortWithinPartitions("key", "node")
    pairs = dealt.mapInArrow(_pivots, "pivot long, node long, crowded boolean").groupBy("pivot", "node").agg(F.max("crowded").alias("crowded"))
    for name in ("pivot", "node"):
        known = classes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name[0]}_size"), F.col("parity").alias(f"{name[0]}_parity"))
        pairs = pairs.join(known, name)
    return pairs.filter(F.col("crowded") | _can_be_linked()).select("pivot", "node", F.col("n_size").alias("size"))


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts whose id may be in ``wanted``: all that are, and few others unless most are wanted.

    The filter has a fixed number of bits, in words of 64, so it can be broadcast at any size.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    word, flag = F.floor(bit / 64).alias("_word"), F.element_at(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]), (bit % 64 + 1).cast("int"))
    bits = F.broadcast(wanted.groupBy(word).agg(F.bit_or(flag).alias("_bits")))
    return texts.withColumn("_word", word).join(bits, "_word").filter(F.col("_bits").bitwiseAND(flag) != 0).drop("_word", "_bits")


def _links(texts: DataFrame, classes: DataFrame, keys: DataFrame, group_shingles: int) -> DataFrame:
    """``a, b``: links that connect the classes as all links between them would."""
    links = []
    while True:
        pairs = stored(_pairs(keys, classes), "shingle-pairs")
        if pairs.isEmpty():
            break
        groups = pairs.groupBy("pivot").agg(F.sum(F.col("size") + _MEMBER).alias("total"))
        groups = groups.select("pivot", F.ceil(F.col("total") / group_shingles).alias("parts"))
        rows = pairs.drop("size").join(groups, "pivot").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).unionByName(
            groups.select("pivot", F.col("pivot").alias("node"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        )
        named = pairs.select(F.explode(F.array("pivot", "node")).alias("node")).distinct()
        wanted = stored(classes.join(named, "node", "left_semi").select("node", "doc_id", "digest"), "compared")
        sets = _likely(texts, wanted).join(wanted, "doc_id").select("node", "digest", "text").mapInArrow(_sets, "node long, shingles binary")
        rows = rows.join(sets, "node").withColumn("other", F.col("pivot") != F.col("node"))
        rows = rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "other")
        found = stored(rows.select("pivot", "part", "parts", "node", "shingles").mapInArrow(_compare, _LINK), "shingle-links")
        links.append(found.filter("key is null").select("a", "b"))
        keys = found.filter("key is not null").select("key", F.col("a").alias("node"))
    return reduce(DataFrame.unionByName, links) if links else pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b"))


def linked_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", group_shingles: int = GROUP_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` that has an id.

    Two documents are linked when their sets of three-word shingles have at least nine
    tenths of their union in common; ``component_id`` is the smallest id reachable over
    links.  Only A-Z are lower-cased.  A text of one or two words is one shingle; null
    texts and texts without words have none and are linked with nothing.  Rows that
    share an id are separate texts that can each be linked.
    """
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, parity array<long>, keys array<long>"), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles", "parity").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    keys = sketches.join(classes, ["digest", "n_shingles", "doc_id"]).select("node", F.explode("keys").alias("key"))
    roots = connected_components(_links(texts, classes, keys, group_shingles))
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("digest", "component_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its component of documents that share nine tenths of their shingles."""
    return linked_documents(table(spark, location, "documents"))
