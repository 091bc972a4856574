"""Pack tokenized documents into sequences of one length with little padding.

Documents longer than a sequence fill whole sequences and leave a rest, which is cut
into pieces of at most a quarter of a sequence, since large pieces rarely fit together.
These are packed by patterns, each saying how many pieces of which sizes share a sequence; the
patterns come from a linear program over the histogram of sizes (see ``patterns``).
Only that histogram reaches the driver.  Documents are ranked within their size, and
the rank says which sequence a piece goes to.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.common import stored, table
from campusflow.llm.patterns import filling_patterns
from campusflow.llm.tokens import shared_encoder, tokenizer_file

SEQUENCE = 2048
END_ID = 1

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, part int, nth long"
)
_TYPES = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64()]
_NAMES = [c.split()[0] for c in _PIECES.split(", ")]


def size_class(length: int) -> int:
    """The size a piece is planned with: exact up to 32 tokens, then the next multiple of 8."""
    return length if length <= 32 else -(-length // 8) * 8


def _cut(encoder, end_id: int, sequence: int):
    """Pieces of each document, numbered within their size and partition."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text) + end
                whole = len(ids) // (4 * sequence) * 4 * sequence
                cuts = [*range(0, whole, 4 * sequence), *range(whole, len(ids), sequence), len(ids)]
                for at, stop in zip(cuts, cuts[1:], strict=False):
                    piece = ids[at:stop]
                    size = size_class(len(piece) // 4)
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, size, part, seen[size]))
                    seen[size] += 1
            columns = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

    return cut


def _places(spark: SparkSession, histogram: dict[int, int], sequence: int) -> DataFrame:
    """Which ranks of each size go to which sequences: ``size, low, high, each, first``.

    Ranks from ``low`` up to ``high`` go to the sequences from ``first`` on, ``each``
    to a sequence.  There are a few rows per size, whatever the number of pieces.
    """
    sizes = sorted(histogram)
    given, first, rows = Counter(), 0, []
    for pattern, copies in filling_patterns(sizes, [histogram[s] for s in sizes], sequence):
        for size, each in zip(sizes, pattern.tolist(), strict=True):
            if each:
                rows.append((size, given[size], given[size] + each * copies, each, first))
                given[size] += each * copies
        first += copies
    return spark.createDataFrame(rows, "size int, low long, high long, each long, first long")


def pack(
    docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, sequence: int = SEQUENCE
) -> DataFrame:
    """One row per piece: its document, place in the document, check sum, sequence and offset there.

    Every row of ``docs`` is encoded whole and followed by ``end_id``, so a null or
    empty text is a piece of one token.  Repeated rows and rows without an id are
    packed like any other.  Offsets within a sequence have no gaps; only the end of a
    sequence is padded.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    pieces = stored(texts.mapInArrow(_cut(shared_encoder(spark, vocabulary), end_id, sequence), _PIECES), "pieces")
    counts = stored(pieces.groupBy("size", "part").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["size"]: r["pieces"] for r in counts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect()}
    # One row per size and partition, not per piece, goes through this window.
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    places = F.broadcast(_places(spark, histogram, sequence))
    inside = (ranked["size"] == places["size"]) & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"])
    put = ranked.join(places, inside).withColumn(
        "sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))
    )
    # A sequence holds at most as many pieces as tokens.
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "part", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return put.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))
