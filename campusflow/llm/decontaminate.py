"""Find passages of a benchmark in documents, edited copies included.

An item of n words leaks into a document when some stretch of the document can be
turned into the item with at most 20 % of n word edits.  Comparing words rather
than characters makes a changed, added or lost word one edit.

The search embeds strings so that edit distance becomes Hamming distance: a random
walk copies the current word to the output and then, by a random bit that depends
on the step and the word, stays or moves on.  Two strings with few edits fall back
into step after each edit and agree in most places.  Every window of an item's
length is embedded, a few output places are sampled as a key, and equal keys make a
candidate; repeating this with new walks and places brings the recall up.  Each
candidate is then checked by its exact edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import table

SIMILARITY = 0.8

_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: An odd number whose product has a well-mixed top bit.
_SPREAD, _TOP_BIT = np.uint64(0x9E3779B97F4A7C15), np.uint64(63)
_FOUND = "doc_id long, item_id long, similarity double, first_word long, last_word long"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_SPACED).split()


def _allowed(words: int) -> int:
    """How many word edits an item of ``words`` words may have."""
    return int((1 - SIMILARITY) * words + 1e-9)


def _repeats(codes: np.ndarray) -> np.ndarray:
    """How many times in a row each word has just been said."""
    at = np.arange(len(codes))
    return at - np.maximum.accumulate(np.where(np.concatenate([[True], codes[1:] != codes[:-1]]), at, 0)) + 1


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``region``, and where that stretch ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """Benchmark items under the keys of their embedded words, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[int, str]], tables: int = 24, places: int = 2, seed: int = 7):
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        self.codes = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        self.items = [(item, np.array([self.codes[w] for w in words])) for item, words in texts]
        pairs = [c[:-1] * (len(self.codes) + 1) + c[1:] for _, c in self.items]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.repeats = max((int(_repeats(c).max()) for _, c in self.items), default=0)
        self.bags = [Counter(c.tolist()) for _, c in self.items]
        self.lengths = sorted({len(codes) for _, codes in self.items})
        self.longest = max(self.lengths, default=0)
        draw = np.random.default_rng(seed)
        # Whether a walk moves on is a hash of the word's and the step's numbers.  It takes two steps for each word on average.
        self.word_bits = draw.integers(0, 1 << 64, (2, len(self.codes) + 1), dtype=np.uint64)
        self.step_bits = draw.integers(0, 1 << 64, 2 * self.longest, dtype=np.uint64)
        self.places = draw.random((tables, places))
        self.of_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for n in self.lengths:
            own = [i for i, (_, codes) in enumerate(self.items) if len(codes) == n]
            flat = np.concatenate([self.items[i][1] for i in own])
            keys = self._keys(flat, np.arange(len(own)) * n, n)
            order = np.argsort(keys, axis=0)
            self.of_length[n] = [(keys[o, t], np.array(own)[o]) for t, o in enumerate(order.T)]

    def _keys(self, codes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """The sampled keys of the windows of ``n`` words at ``starts``: one row per window, one column per table."""
        keys = np.empty((len(starts), len(self.places)), np.int64)
        steps = (self.places * 2 * n).astype(int)
        sampled = set(steps.ravel().tolist())
        for walk, word_bits in enumerate(self.word_bits):
            out = {}
            at = np.zeros(len(starts), np.int64)
            for step in range(2 * n):
                inside = at < n
                word = np.where(inside, codes[starts + np.minimum(at, n - 1)], -1)
                if step in sampled:
                    out[step] = word
                at += ((word_bits[word] ^ self.step_bits[step]) * _SPREAD >> _TOP_BIT).astype(np.int64) * inside
            for t in range(walk, len(self.places), len(self.word_bits)):
                key = np.zeros(len(starts), np.int64)
                for place in steps[t].tolist():
                    # A word that no item has can match nothing.
                    key = np.where((key < 0) | (out[place] == 0), -2, key * (len(self.codes) + 2) + out[place] + 1)
                keys[:, t] = key
        return keys

    def _windows(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each item length, the starts of all windows that an item of that length can be turned into.

        This only rules out what no number of allowed edits explains: an edit
        replaces at most one word and breaks at most two of the word pairs that
        occur in some item, and one more pair may straddle the passage's end.  Where
        one word is repeated more often than in any item, each repeat is an edit.
        """
        pairs = codes[:-1] * (len(self.codes) + 1) + codes[1:]
        both = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        strange = np.ones(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs[both]), len(self.pairs) - 1)
        strange[both] = self.pairs[at] != pairs[both]
        # A window of n words has at most 0.4 n + 1 strange pairs: a first pass for all lengths at once.
        excess = np.concatenate([[0], np.cumsum(5 * strange - 2)])
        least = np.minimum.accumulate(excess[::-1])[::-1]
        shortest = self.lengths[0] - 1
        starts = np.flatnonzero(least[shortest:] <= excess[: len(excess) - shortest] + 7)
        strange = np.concatenate([[0], np.cumsum(strange)])
        foreign = np.concatenate([[0], np.cumsum(codes == 0)])
        repeats = np.concatenate([[0], np.cumsum(_repeats(codes) > self.repeats)])
        for n in self.lengths:
            edits = _allowed(n)
            own = starts[starts + n <= len(codes)]
            own = own[foreign[own + n] - foreign[own] <= edits]
            own = own[repeats[own + n] - repeats[own] <= edits + self.repeats]
            yield n, own[strange[own + n - 1] - strange[own] <= 2 * edits + 1]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text number, item id, similarity, first word, last word)``, the best match of each text and item."""
        if not self.items:
            return
        parts, begins, at = [], [], 0
        for text in texts:
            words = words_of(text)
            begins.append(at)
            # More foreign words than any item may have edits keep windows from running into the next text.
            part = np.zeros(len(words) + _allowed(self.longest) + 1, np.int64)
            part[: len(words)] = np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))
            parts.append(part)
            at += len(part)
        codes, bounds = np.concatenate(parts), np.array([*begins, at])
        found: dict[tuple[int, int], list[int]] = {}
        for n, own in self._windows(codes):
            for some in np.array_split(own, len(own) // 50_000 + 1) if len(own) else []:
                keys = self._keys(codes, some, n)
                for t, (known, items) in enumerate(self.of_length[n]):
                    low, high = np.searchsorted(known, keys[:, t]), np.searchsorted(known, keys[:, t], "right")
                    for hit in np.flatnonzero((high > low) & (keys[:, t] >= 0)):
                        document = int(np.searchsorted(bounds, some[hit], "right")) - 1
                        for item in items[low[hit] : high[hit]]:
                            found.setdefault((document, int(item)), []).append(int(some[hit]))
        for (document, item), places in sorted(found.items()):
            item_id, wanted = self.items[item]
            n, best = len(wanted), (0.0, 0, 0)
            slack = _allowed(n)
            places = sorted(set(places))
            while places:
                low = places[0]
                high = next((b for a, b in zip(places, places[1:], strict=False) if b - a > n), None)
                last = places[-1] if high is None else places[places.index(high) - 1]
                places = places[places.index(last) + 1 :]
                begin = max(begins[document], low - slack)
                region = codes[begin : min(bounds[document + 1], last + n + slack)]
                if (Counter(region.tolist()) & self.bags[item]).total() < n - slack:
                    continue
                edits, end = edit_distance(wanted, region)
                if edits <= slack:
                    best = max(best, (1 - edits / n, begin + end - begins[document] - n, begin + end - begins[document] - 1))
            if best[0]:
                yield document, item_id, best[0], max(0, best[1]), best[2]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block: int = 20_000,
) -> DataFrame:
    """Each pair of a document and a benchmark item it holds, with the similarity and the words it covers.

    ``first_word`` and ``last_word`` count the document's words from 0 and are
    exact to the number of edits.  All documents are read in full, once for every
    ``block`` items, so the benchmark may be of any size.  Items of fewer than five
    words allow no edit: they are found wherever their words stand in a row.  Null or
    empty texts hold and leak nothing; rows without an id are passed over.
    """
    items = benchmark.filter(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")
    )
    blocks = max(1, -(-items.count() // block))
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                    ids = part.column(0).to_pylist()
                    rows = [(ids[d], *rest) for d, *rest in index.value.search(part.column(1).to_pylist())]
                    columns = list(zip(*rows, strict=True)) or [()] * 5
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    names = ["doc_id", "item_id", "similarity", "first_word", "last_word"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        return texts.mapInArrow(run, _FOUND)

    found = None
    for number in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        index = ItemIndex([tuple(r) for r in own.distinct().orderBy("item_id", "text").collect()])
        part = search(docs.sparkSession.sparkContext.broadcast(index))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"),
        F.max_by("first_word", "similarity").alias("first_word"),
        F.max_by("last_word", "similarity").alias("last_word"),
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(table(spark, location, "documents"), table(spark, location, "benchmark"))
