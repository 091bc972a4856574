"""Remove every byte that lies in a long string occurring more than once in a corpus.

Every window of ``WINDOW`` bytes belongs to an anchor: the place in its first half whose
next eight bytes have the smallest hash.  Equal windows have equal anchors, so only
windows whose anchors are followed by the same bytes need comparing.  Neighbouring
windows mostly share an anchor and are compared as one stretch.  Where stretches with one
anchor differ, that is around the ends of a repeated passage, they are cut into short
pieces and compared again; single windows are looked at only where pieces differ that
have most of their bytes in common.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import stored, table

WINDOW = 400

_HALF = WINDOW // 2
_PIECE = 16
_BLOCK = 1 << 17
_PLACE = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 2 * WINDOW, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

# A run of windows from ``begin`` to ``last``: windows can only be equal where ``outer`` is,
# and all of them are where ``inner`` is.
_STRETCHES = "row long, begin int, last int, anchor int, outer long, inner long"
_EXCERPTS = "row long, begin int, last int, anchor int, bytes binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, order included."""
    x = a * np.uint64(_BASE) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def string_hashes(data: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function that gives the hashes of all strings of one length in a block of bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _UP[: len(data)], out=total[1:])
    return lambda length: (total[length:] - total[:-length]) * _DOWN[: len(total) - length]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def _whole(full: np.ndarray, begin: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A hash of all windows from ``begin`` to ``last`` and of their place around the anchor."""
    return _mix(_mix(full[begin], full[last]), ((last - begin) << 20 | (anchor - begin)).astype(np.uint64))


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """``text, begin, last, anchor, outer, inner`` arrays: runs of windows with one anchor.

    ``text`` is a place in the list; the next three are places in that text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    for at in range(0, len(data) - WINDOW + 1, _BLOCK):
        block = data[at : at + _BLOCK + WINDOW - 1]
        hashes = string_hashes(block)
        eight, half, full = hashes(8), hashes(_HALF), hashes(WINDOW)
        placed = (eight & ~_PLACE) | np.arange(len(eight), dtype=np.uint64)
        anchors = (_smallest(placed, _HALF)[: len(full)] & _PLACE).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, at, at + len(block)), prepend=at))
        inside = owner[: len(full)] == owner[WINDOW - 1 :]
        begin = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])]))
        last = np.append(begin[1:], len(full)) - 1
        begin, last = begin[inside[begin]], last[inside[begin]]
        anchor, text = anchors[begin], owner[begin]
        shift = at - (ends - lengths)[text]
        yield text, begin + shift, last + shift, anchor + shift, half[anchor], _whole(full, begin, last, anchor)


def _columns(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (np.int64, np.int32, np.int32, np.int32, np.int64, np.int64)
    names = [c.split()[0] for c in _STRETCHES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)], names)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts (``row, text``), many short texts at a time."""

    def found() -> Iterator[pa.RecordBatch]:
        for text, *rest in stretches(texts):
            yield _columns(np.array(rows)[text], *rest)

    rows, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows.append(row)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= _BLOCK:
                yield from found()
                rows, texts, size = [], [], 0
    yield from found()


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed for each text."""
    for batch in batches:
        for row, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = text.as_py().encode()
            found = [{"row": row, **w, "bytes": data[w["begin"] : w["last"] + WINDOW]} for w in wanted]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            names = [c.split()[0] for c in _EXCERPTS.split(", ")]
            yield pa.RecordBatch.from_pylist(found, pa.schema(list(zip(names, types, strict=True))))


def _cut(size: int) -> Callable:
    """Cut excerpts into pieces of up to ``size`` windows, at fixed distances from the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK // (2 * WINDOW)):
                batch = whole.slice(at, _BLOCK // (2 * WINDOW))
                row, begin, last, anchor = (batch.column(i).to_numpy().astype(np.int64) for i in range(4))
                texts = batch.column(4).to_pylist()
                hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8))
                shift = np.cumsum([0, *map(len, texts)])[:-1] - begin
                count = last - begin + 1
                owner = np.repeat(np.arange(len(texts)), count)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
                step = (anchor[owner] - start) // size
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (step[1:] != step[:-1])]))
                final, own, step = np.append(first[1:], len(owner)) - 1, owner[first], step[first]
                # What all windows of an uncut piece have in common.
                core = hashes(WINDOW - size + 1)[anchor[own] - step * size + shift[own]]
                inner = _whole(hashes(WINDOW), start[first] + shift[own], start[final] + shift[own], anchor[own] + shift[own])
                yield _columns(row[own], start[first], start[final], anchor[own], _mix(core, step.astype(np.uint64)), inner)

    return cut


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            edges = np.zeros(len(data) + 1, np.int64)
            for span in spans or ():
                edges[span["begin"]] += 1
                edges[span["last"] + WINDOW] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
            starts = int((removed & ~np.concatenate([[False], removed[:-1]])).sum()) if len(data) else 0
            rows.append((doc, len(data), int(removed.sum()), starts, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _compare(found: DataFrame, again: Column) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur ``again`` as they are, and one of each kind that may share single windows with another."""
    groups = found.groupBy("outer").agg(again.alias("again"), (F.min("inner") != F.max("inner")).alias("mixed"))
    # Written first, so that the join can split a group that holds much of the data.
    groups = stored(groups.filter("again").drop("again"), "stretch-groups")
    shared = stored(found.join(groups, "outer"), "shared-stretches")
    one = F.min(F.struct("row", "begin", "last", "anchor")).alias("one")
    kinds = stored(shared.filter("mixed").groupBy("outer", "inner").agg(again.alias("again"), one), "stretch-kinds")
    alike = shared.filter("mixed").join(kinds.filter("again"), ["outer", "inner"], "left_semi")
    spans = shared.filter("not mixed").select("row", "begin", "last").unionByName(alike.select("row", "begin", "last"))
    return spans, kinds.select("one.*")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    A byte goes if some string of 400 bytes over it starts anywhere else too, in the same
    text or another; all copies go.  ``kept`` is what remains, with broken characters at
    the cuts replaced; the check sum is of the bytes themselves.  Null texts count as
    empty.  Repeated rows are copies of each other.  Rows without an id are treated alike.
    """
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    found = stored(texts.select("row", "text").mapInArrow(_find_stretches, _STRETCHES), "stretches")
    spans, unclear = _compare(found, F.count("*") > 1)
    wanted = unclear.groupBy("row").agg(F.collect_list(F.struct("begin", "last", "anchor")).alias("wanted"))
    excerpts = stored(texts.select("row", "text").join(wanted, "row").mapInArrow(_excerpts, _EXCERPTS), "stretch-excerpts")
    # Repeated rows give the same excerpts twice, so from here on only different places count.
    place = F.struct("row", "begin")
    elsewhere = F.min(place) != F.max(place)
    pieces, unclear = _compare(excerpts.mapInArrow(_cut(_PIECE), _STRETCHES), elsewhere)
    parts = unclear.groupBy("row", "anchor").agg(F.collect_list(F.struct("begin", "last")).alias("parts"))
    shorter = excerpts.withColumnRenamed("begin", "from").drop("last").join(parts, ["row", "anchor"]).select(
        "row", "anchor", F.explode(F.expr(
            "transform(filter(parts, p -> p.begin >= from and p.last + {0} <= from + length(bytes)),"
            " p -> struct(p.begin, p.last, substring(bytes, p.begin - from + 1, p.last - p.begin + {0}) as bytes))".format(WINDOW)
        )).alias("part"),
    )
    windows = shorter.select("row", "part.begin", "part.last", "anchor", "part.bytes").mapInArrow(_cut(1), _STRETCHES)
    single, _ = _compare(windows, elsewhere)
    by_row = spans.unionByName(pieces).unionByName(single).groupBy("row").agg(F.collect_set(F.struct("begin", "last")).alias("spans"))
    return texts.join(by_row, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )


def document_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without the passages that repeat."""
    return remove_repeats(table(spark, location, "documents")).drop("kept")
