"""Token ids in Arrow files that training jobs read at random without copying.

Documents are written in ascending id order, one file per range of ids.  Their ids run
on through sequences of one length, stored as fixed-size lists; a mask of the same shape
marks the padding at the end of a file.  A memory-mapped file gives any sequence, and any
document by its place in the index, as a view of the file.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.common import table
from campusflow.llm.tokens import shared_encoder, tokenizer_file
from campusflow.workspace import run_folder

SEQUENCE = 2048
BATCH = 256
END_ID = 2


class TokenFileWriter:
    """Appends ids to one Arrow file, which appears under its name only when complete."""

    def __init__(self, folder: str, name: str, id_type: str, sequence: int):
        self.files, base = fs.FileSystem.from_uri(folder)
        self.files.create_dir(base, recursive=True)
        self.path = posixpath.join(base, name)
        self.draft = f"{self.path}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.draft"
        self.dtype, self.sequence = np.dtype(id_type), sequence
        self.list = pa.list_(pa.from_numpy_dtype(self.dtype), sequence)
        schema = pa.schema([("ids", self.list), ("mask", pa.list_(pa.bool_(), sequence))])
        self.stream = self.files.open_output_stream(self.draft)
        self.file = pa.ipc.new_file(self.stream, schema)
        self.waiting, self.count = [], 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.count += len(ids)
        if self.count >= BATCH * self.sequence:
            self._write(BATCH * self.sequence)

    def _write(self, at_once: int) -> None:
        ids = np.concatenate(self.waiting)
        while len(ids) and (len(ids) >= at_once or at_once == 0):
            now, ids = (ids[:at_once], ids[at_once:]) if at_once else (ids, ids[:0])
            padded = np.zeros(-(-len(now) // self.sequence) * self.sequence, self.dtype)
            padded[: len(now)] = now
            mask = np.arange(len(padded)) < len(now)
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(padded), type=self.list),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.sequence),
            ]
            self.file.write_batch(pa.RecordBatch.from_arrays(columns, ["ids", "mask"]))
        self.waiting, self.count = [ids], len(ids)

    def close(self) -> None:
        if self.count:
            self._write(0)
        self.file.close()
        self.stream.close()
        self.files.move(self.draft, self.path)


class TokenFile:
    """Random access to the ids of one file, memory-mapped where the storage allows it."""

    def __init__(self, folder: str, name: str):
        files, base = fs.FileSystem.from_uri(folder)
        path = posixpath.join(base, name)
        local = isinstance(files, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.sequence = self.file.schema.field("ids").type.list_size

    @lru_cache(maxsize=4)
    def _batch(self, number: int) -> np.ndarray:
        return self.file.get_batch(number).column(0).values.to_numpy()

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on; a view of the file unless they span two batches."""
        size = BATCH * self.sequence
        parts = []
        while count > 0:
            part = self._batch(start // size)[start % size : start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, *, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, id_type: str = "uint16", sequence: int = SEQUENCE,
) -> DataFrame:
    """Write the ids of every row under ``folder`` and return the index.

    The index, kept as Parquet beside the files, has ``doc_id, file, begin, n_tokens``
    for each row; ``begin`` counts the ids before it in its file.  Files sort by name in
    the order of their documents.  A null or empty text has only the end id; rows without
    an id come first.  ``id_type`` must hold every id of the vocabulary.
    """
    encoder = shared_encoder(docs.sparkSession, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, begin, out = encoder(), np.array([end_id], "<u4"), 0, None
        name = f"part-{TaskContext.get().partitionId():06d}.arrow"
        for batch in batches:
            out = out or TokenFileWriter(f"{folder}/ids", name, id_type, sequence)
            begins, counts = [], []
            for text in batch.column(1).to_pylist():
                ids = np.concatenate([np.frombuffer(encode(text), "<u4"), end])
                out.append(ids)
                begins.append(begin)
                counts.append(len(ids))
                begin += len(ids)
            columns = [batch.column(0), pa.array([name] * len(counts)), pa.array(begins, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "begin", "n_tokens"])
        if out:
            out.close()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "doc_id long, file string, begin long, n_tokens long").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_check_sums(index: DataFrame, folder: str) -> DataFrame:
    """The index with ``ids_crc32``, the check sum of each document's ids as read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for own, begin, count in zip(*(batch.column(c).to_pylist() for c in ("file", "begin", "n_tokens")), strict=True):
                if own != name:
                    name, file = own, TokenFile(f"{folder}/ids", own)
                sums.append(zlib.crc32(file.ids(begin, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    columns = index.select("doc_id", "file", "begin", "n_tokens")
    return columns.mapInArrow(read, "doc_id long, file string, begin long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to token files, read them back, and say where each one lies."""
    folder = run_folder(spark, "token-files")
    index = write_token_files(table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    # One row per file goes through this window.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return read_check_sums(index, folder).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )
