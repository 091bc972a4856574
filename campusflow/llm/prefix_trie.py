"""The prefix tree of conversations: which openings they share and what reuse would save.

Every distinct sequence of first turns is a node.  Conversations are grouped by
blocks of several turns first: a block's key is the digest of everything before it
together with the digests of its own turns, so whole runs of turns that many
conversations share are counted at once.  Only where blocks with the same past
differ are they taken apart turn by turn.

No step needs a whole conversation, or all conversations below a node, in one task:
turns are numbered over a range sort, digests are carried forward in two levels, and
what a node sums over its subtree is a sum over the conversations that pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.common import stored
from campusflow.operators.ordering import global_prefix_sum

BLOCK_TURNS = 4

_SPAN_BLOCKS = 1 << 12
_IDS_PER_PIECE = 1 << 12
_NODE = ["d1", "d2", "depth", "p1", "p2", "words_before"]


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """``turns`` with ``position``, counted from 1 within each ``conv_id`` in the given order (nulls first)."""
    placed = global_prefix_sum(turns, ["conv_id", *order], F.lit(1), "_at")
    starts = placed.groupBy("conv_id").agg(F.min("_at").alias("_start"))
    return placed.join(starts, "conv_id").withColumn("position", F.col("_at") - F.col("_start") + 1).drop("_at", "_start")


def _xor(a: Column | str, b: Column | str) -> Column:
    return (F.col(a) if isinstance(a, str) else a).bitwiseXOR(F.col(b) if isinstance(b, str) else b)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and block: its turns, and digest and words of all that came before it.

    A digest is the exclusive or of two 64-bit hashes of each turn and its position.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("h1"),
        F.xxhash64("text", F.lit("said by"), "role").alias("h2"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = number_turns(said, ["turn", "h1", "h2"]).select(
        "conv_id",
        F.floor((F.col("position") - 1) / block_turns).alias("block"),
        F.col("position").alias("depth"),
        F.xxhash64("position", "h1", "h2").alias("e1"),
        F.xxhash64("h2", "position", "h1").alias("e2"),
        "words",
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    run = F.struct(
        "depth",
        F.bit_xor("e1").over(within).alias("x1"),
        F.bit_xor("e2").over(within).alias("x2"),
        F.sum("words").over(within).alias("through"),
        "words",
    )
    blocks = (
        placed.select("conv_id", "block", run.alias("turn"))
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("end", F.element_at("turns", -1))
        .withColumn("span", F.floor(F.col("block") / _SPAN_BLOCKS))
    )
    totals = {"x1": F.bit_xor("end.x1"), "x2": F.bit_xor("end.x2"), "words": F.sum("end.through")}
    earlier = Window.partitionBy("conv_id", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inner = blocks.select("*", *[F.coalesce(t.over(earlier), F.lit(0)).alias(f"in_{n}") for n, t in totals.items()])
    spans = blocks.groupBy("conv_id", "span").agg(*[t.alias(f"of_{n}") for n, t in totals.items()])
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"x1": F.bit_xor("of_x1"), "x2": F.bit_xor("of_x2"), "words": F.sum("of_words")}
    spans = spans.select("conv_id", "span", *[F.coalesce(t.over(earlier), F.lit(0)).alias(f"to_{n}") for n, t in sums.items()])
    return inner.join(spans, ["conv_id", "span"]).select(
        "conv_id",
        "block",
        "turns",
        _xor("in_x1", "to_x1").alias("b1"),
        _xor("in_x2", "to_x2").alias("b2"),
        (F.col("in_words") + F.col("to_words")).alias("before"),
    )


def _nodes(blocks: DataFrame, **values: Column) -> DataFrame:
    """The nodes below the root with ``values``, aggregates over the conversations through each node.

    Aggregates must be sums or minima, so that those of equal blocks can be combined.
    """
    whole = blocks.groupBy("b1", "b2", "before", "turns").agg(*[v.alias(n) for n, v in values.items()])
    siblings = whole.groupBy("b1", "b2").agg((F.count("*") > 1).alias("diverges"))

    def node(turn: Column, i: Column) -> Column:
        last = F.when(i > 0, F.get("turns", i - 1))
        return F.struct(
            _xor("b1", turn.x1).alias("d1"),
            _xor("b2", turn.x2).alias("d2"),
            turn.depth.alias("depth"),
            _xor("b1", F.coalesce(last.x1, F.lit(0))).alias("p1"),
            _xor("b2", F.coalesce(last.x2, F.lit(0))).alias("p2"),
            (F.col("before") + turn.through - turn.words).alias("words_before"),
        )

    steps = whole.join(siblings, ["b1", "b2"]).select("diverges", *values, F.inline(F.transform("turns", node)))
    again = [(F.min if n.startswith("first") else F.sum)(n).alias(n) for n in values]
    split = steps.filter("diverges").groupBy(*_NODE).agg(*again)
    return steps.filter("not diverges").select(*_NODE, *values).unionByName(split.select(*_NODE, *values))


def _ends(ends: DataFrame) -> DataFrame:
    """``d1, d2, ends_sha256``: SHA-256 of the ascending ids, comma-joined, of the conversations that end at a node.

    Ids are joined in pieces of a bounded range, and a node's pieces are hashed as a stream.
    """
    pieces = ends.groupBy("d1", "d2", F.floor(F.col("conv_id") / _IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sha, done = None, None, []

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                ["d1", "d2", "ends_sha256"],
            )

        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("d1", "d2", "ids")), strict=True):
                if key == at:
                    sha.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, sha.hexdigest()))
                at, sha = key, hashlib.sha256(ids.encode())
            yield out(done)
            done = []
        if at:
            yield out([(*at, sha.hexdigest())])

    dealt = pieces.repartition("d1", "d2").sortWithinPartitions("d1", "d2", "piece")
    return dealt.mapInArrow(digest, "d1 long, d2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns count in the order of ``turn``, nulls first; turns that tie are put in an
    order that depends on their content alone.  A null role or text is an empty one,
    and rows without a conversation id are left out.  ``conversations`` (``conv_id``)
    may name more conversations, which have no turns if ``turns`` has none of theirs.

    Returns ``conv_id`` (the smallest conversation with this opening), ``depth`` (its
    number of turns; 0 for the root, which all share), ``parent_conv_id``, ``n_convs``
    (conversations with this opening), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (words that need not be
    read again if each node of the subtree is read once instead of once per
    conversation) and ``ends_sha256`` (of the ids that end here, ascending and
    comma-joined).  No conversations give no rows.
    """
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    blocks = stored(_blocks(turns, block_turns), "conversation-blocks")
    last = F.element_at("turns", -1)
    per_conv = blocks.groupBy("conv_id").agg(
        F.bit_xor(last.x1).alias("d1"), F.bit_xor(last.x2).alias("d2"), F.sum(last.through).alias("total")
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        per_conv = per_conv.join(named, "conv_id", "full").na.fill(0, ["d1", "d2", "total"])
    per_conv = stored(per_conv, "conversation-ends")

    def with_root(nodes: DataFrame, convs: DataFrame, **values: Column) -> DataFrame:
        zero = [F.lit(0).cast("long").alias(c) for c in _NODE]
        root = convs.agg(F.count("*").alias("_n"), *[v.alias(n) for n, v in values.items()]).filter("_n > 0")
        return nodes.unionByName(root.select(*zero, *values))

    counted = {"first_conv": F.min("conv_id"), "n_convs": F.count("*")}
    nodes = with_root(_nodes(blocks, **counted), per_conv, **counted)
    children = nodes.filter("depth > 0").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(nodes.join(children, ["d1", "d2"], "left").na.fill(0, ["n_children"]), "conversation-nodes")

    # A node belongs to its smallest conversation.  What a conversation shares is the part before the first node of its own.
    own = nodes.groupBy(F.col("first_conv").alias("conv_id")).agg(
        F.min("words_before").alias("shared"), F.count_if(F.col("n_children") == 0).alias("leaf")
    )
    known = stored(
        per_conv.join(own, "conv_id", "left").select(
            "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
        ),
        "conversation-shares",
    )
    summed = {"shared": F.sum("shared"), "n_leaves": F.sum("leaf")}
    below = with_root(_nodes(blocks.join(known, "conv_id"), **summed), known, **summed).select("d1", "d2", "shared", "n_leaves")
    first = known.select(F.col("conv_id").alias("first_conv"), F.col("shared").alias("first_shared"))
    parents = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("first_conv").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("words_before")
    return (
        nodes.join(below, ["d1", "d2"])
        .join(first, "first_conv")
        .join(parents, ["p1", "p2"])
        .join(_ends(per_conv), ["d1", "d2"], "left")
        .select(
            F.col("first_conv").alias("conv_id"),
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
