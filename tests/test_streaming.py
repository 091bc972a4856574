"""Streaming jobs over request logs split into files, with a restart between runs.

The logs are cut into files by seq range; the first run sees all but the
last file, one file per micro-batch, and the second run, resuming from
the same work folder, sees the rest.  Final outcomes must equal the batch
operators over the whole log, with exactly one row per request.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from campusflow.operators import requests as request_ops
from campusflow.sources.tables import load_school, scan_table
from campusflow.streaming import jobs

from tests.conftest import data_dir

SCALE = "sf0.01"
PIECES = 3


def _split(table: str, folder: str, pieces: int = PIECES) -> list[str]:
    data = pq.read_table(os.path.join(data_dir(SCALE), f"{table}.parquet")).sort_by("seq")
    n = data.num_rows
    paths = []
    for i in range(pieces):
        part = data.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        paths.append((path, part))
    return paths


def _write(path, part, order):
    pq.write_table(part, path)
    # Files arrive in seq order; the file source takes them oldest first.
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _run_twice(spark, job, table, **options):
    staging = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    pieces = _split(table, staging)
    for i, (path, part) in enumerate(pieces[:-1]):
        _write(path, part, i)
    job(spark, data_dir(SCALE), work=work, source=staging, files_per_trigger=1, **options).count()
    path, part = pieces[-1]
    _write(path, part, len(pieces))
    return job(spark, data_dir(SCALE), work=work, source=staging, files_per_trigger=1, **options)


def _by_seq(df, cols):
    got = {}
    for r in df.collect():
        assert r["seq"] not in got, "a request was published twice"
        got[r["seq"]] = tuple(r[c] for c in cols)
    return got


@pytest.fixture(scope="module")
def db(spark):
    return load_school(spark, data_dir(SCALE))


def test_inquiry_window_counts_include_late_rows(spark):
    streamed = _run_twice(spark, jobs.inquiry_window_counts, "inquiries")
    batch = request_ops.inquiry_window_counts(scan_table(spark, data_dir(SCALE), "inquiries"))
    key = lambda df: {(r["window_start"], r["routine"]): r["n"] for r in df.collect()}
    got = key(streamed)
    assert got == key(batch)
    assert sum(got.values()) == scan_table(spark, data_dir(SCALE), "inquiries").count()


def test_section_demand_stream_equals_batch(spark):
    streamed = _run_twice(spark, jobs.section_demand_stream, "class_requests")
    batch = request_ops.section_demand_by_day(scan_table(spark, data_dir(SCALE), "class_requests"))
    key = lambda df: {(r["class_id"], r["day"]): (r["n_requests"], r["n_students"]) for r in df.collect()}
    assert key(streamed) == key(batch)


def test_replayed_batches_are_skipped(spark):
    from pyspark.sql.types import StructType

    from campusflow.sources.schema import REQUEST_SCHEMAS
    from campusflow.streaming.batchlog import run_to_end, stream_table

    staging = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    for i, (path, part) in enumerate(_split("dorm_requests", staging)):
        _write(path, part, i)
    calls = []

    def handle(batch, batch_id):
        calls.append(batch_id)
        return {"rows": batch.select("seq")}

    def source():
        return stream_table(spark, staging, "dorm_requests", REQUEST_SCHEMAS["dorm_requests"], 1)

    log = run_to_end(source(), work, handle)
    assert calls == [0, 1, 2]
    seq_only = StructType([REQUEST_SCHEMAS["dorm_requests"]["seq"]])
    seqs = sorted(r["seq"] for r in log.read("rows", seq_only).collect())
    assert seqs == sorted(r["seq"] for r in pq.read_table(os.path.join(data_dir(SCALE), "dorm_requests.parquet")).to_pylist())
    # A fresh checkpoint makes Spark deliver batch ids 0, 1 and 2 again.
    replay = run_to_end(source(), work, handle, checkpoint=tempfile.mkdtemp(prefix="stream-ck-", dir="/tmp"))
    assert calls == [0, 1, 2]
    assert [b for b, _, _ in replay.published()] == [0, 1, 2]
    assert sorted(r["seq"] for r in replay.read("rows", seq_only).collect()) == seqs
