"""Ranked search for texts by the words they share with an item, in one scan of the texts.

The words of all items form one Aho-Corasick automaton.  Each word carries a space on
either side, so it only matches whole words, and the scan of a text gives how often
each of them occurs there; no index of the texts exists.  What the automaton found is
kept per text until the corpus counts are known, then scored for all items at once.

Items are taken in blocks with a bounded number of words, so that what every task
receives doesn't grow with the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.common import stored, table
from campusflow.operators.ordering import global_prefix_sum

BLOCK_WORDS = 200_000
"""(item, word) pairs searched at once; an item with more words than that has a block to itself."""

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_CELLS = 1 << 21


def _item_words(items: DataFrame, item_col: str, text_col: str, block_words: int) -> DataFrame:
    """``block, item, word`` for every distinct word of an item."""
    folded = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (
        items.filter(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item"), F.explode(F.split(folded, _SEPARATORS)).alias("word"))
        .filter("word != ''")
        .distinct()
    )
    sizes = global_prefix_sum(words.groupBy("item").agg(F.count("*").alias("size")), ["item"], "size", "at")
    return words.join(sizes.select("item", F.floor(F.col("at") / block_words).alias("block")), "item")


def _count(words: list[str]):
    """Count ``words`` in texts: the number of all words, and which of ``words`` occur how often."""
    automaton = ahocorasick.Automaton()
    for i, word in enumerate(words):
        automaton.add_word(f" {word.encode().decode('latin-1')} ", i)
    automaton.make_automaton()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("text"):
                folded = text.as_py().translate(_FOLDED)
                lengths.append(len(folded.split()))
                hits = Counter(map(itemgetter(1), automaton.iter(f" {folded.decode('latin-1')} ")))
                found.append(np.fromiter(hits.keys(), np.int32, len(hits)).tobytes())
                times.append(np.fromiter(hits.values(), np.int64, len(hits)).tobytes())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "words", "times"])

    return count


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, df``: in how many of the texts of this task each word occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        part = np.bincount(np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int32), minlength=len(total))
        part[: len(total)] += total
        total = part
    words = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(total[words])], ["word", "df"])


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` best of every item, best first; ties go to the smaller document."""
    order = np.lexsort((doc, -score, item))
    starts = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - starts < top]


def _score(weights: np.ndarray, first: np.ndarray, owners: np.ndarray, n_items: int, n_docs: int, n_words: int, top: int):
    """The best documents of a task for each item.  ``owners[first[w]:first[w + 1]]`` are the items with word w."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(n_items, np.int64)
        rows = max(1, _CELLS // n_items)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                found = batch.column("words").to_pylist()
                hits = np.array([len(f) // 4 for f in found])
                word = np.frombuffer(b"".join(found), np.int32)
                tf = np.frombuffer(b"".join(batch.column("times").to_pylist()), np.int64)
                longer = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_words
                row = np.repeat(np.arange(len(hits)), hits)
                gain = weights[word] * (1_000_000_000 * tf // (1000 * tf + 8 * longer[row]))
                shared = first[word + 1] - first[word]
                place = np.repeat(first[word] - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())
                scores = np.zeros(batch.num_rows * n_items, np.int64)
                np.add.at(scores, np.repeat(row, shared) * n_items + owners[place], np.repeat(gain, shared))
                doc, item = np.nonzero(scores.reshape(-1, n_items) >= least)
                new = (item, scores[doc * n_items + item], batch.column("doc_id").to_numpy()[doc])
                best = tuple(np.concatenate(c) for c in zip(best, new, strict=True))
                kept = _best(*best, top)
                best = tuple(c[kept] for c in best)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item_no", "score", "doc_id"])

    return score


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each item, best first.

    Words are runs of ASCII letters, digits and any characters beyond ASCII; only A-Z
    are lower-cased.  A word weighs more the fewer documents hold it and counts once
    per item; repeats in a document add less and less, and less in a long document.
    All arithmetic but the logarithm is on integers, so results are the same everywhere.

    Only documents with a score above zero are returned, equal scores by ascending id.
    Null and empty texts have no words and are not counted as documents.  Rows without
    an id, on either side, are left out.  Items that share an id are one item with the
    words of all; repeated documents count and are ranked as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    words = stored(_item_words(items, item_col, item_text_col, block_words), "item-words")
    item_type = words.schema["item"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")]
    for (block,) in words.select("block").distinct().sort("block").collect():
        pairs = words.filter(F.col("block") == block).select("item", "word").toPandas()
        item_no, names = pairs["item"].factorize(sort=True)
        word_no, vocabulary = pairs["word"].factorize()
        counts = stored(texts.mapInArrow(_count(list(vocabulary)), "doc_id long, n long, words binary, times binary"), "word-counts")
        n_docs, n_words = counts.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = counts.select("words").mapInArrow(_documents_with, "word long, df long").groupBy("word").agg(F.sum("df"))
        weights = np.zeros(len(vocabulary), np.int64)
        for word, df in holding.collect():  # at most the words of one block
            weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        order = np.argsort(word_no, kind="stable")
        first = np.searchsorted(word_no[order], np.arange(len(vocabulary) + 1))
        score = _score(weights, first, item_no[order], len(names), n_docs, n_words, top)
        best = counts.filter("n > 0").mapInArrow(score, "item_no long, score long, doc_id long")
        by_item = Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(by_item)).filter(F.col("rank") <= top)
        ids = spark.createDataFrame([(i, name) for i, name in enumerate(names.tolist())], f"item_no long, item_id {item_type}")
        results.append(stored(ranked.join(ids, "item_no").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.unionByName, results)


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search(table(spark, location, "documents"), table(spark, location, "benchmark"))
