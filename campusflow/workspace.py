"""Shared working folder for written results and lineage cuts.

Jobs write their tables under the folder named by ``spark.checkpoint.dir``.
A session without the setting gets a fresh folder under ``/tmp`` of its
default file system, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACKS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the base folder for job output, taken from the session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if sc.applicationId not in _FALLBACKS:
            path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/campusflow-{uuid.uuid4().hex[:12]}")
            fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
            _FALLBACKS[sc.applicationId] = fs.makeQualified(path).toString()
        base = _FALLBACKS[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share output."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used between iterations and wherever a later step must see exactly the
    rows an earlier step produced.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
