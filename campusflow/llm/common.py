"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.workspace import run_folder, write_and_read


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` under ``location``: one Parquet file or folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so no later step computes it again."""
    return write_and_read(df, run_folder(df.sparkSession, job))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Regroup key-sorted batches so that no run of equal keys (the first column) is cut.

    Yields tuples of arrays, one per column.  Only the run still open at the
    end of a batch is held back.
    """
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        keys = columns[0]
        if keys[0] == keys[-1] and (not held or held[0][0][0] == keys[0]):
            held.append(columns)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        done = [*held, tuple(c[:last] for c in columns)]
        yield tuple(np.concatenate(parts) for parts in zip(*done, strict=True))
        held = [tuple(c[last:] for c in columns)]
    if held:
        yield tuple(np.concatenate(parts) for parts in zip(*held, strict=True))
