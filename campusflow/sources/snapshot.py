"""Versioned, all-or-nothing publication of table sets.

A version is a folder ``<location>/<version>/`` holding one Parquet folder
per table and, written last, a marker file naming the tables and their row
counts.  Readers only take versions whose marker exists, so a half-written
version is never visible, and a version name is never reused.  File system
calls go through Hadoop's FileSystem API so the same code works on HDFS,
object stores and local disk.  Assumes a single writer per location.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists.

    The text is written under another name first, so a file that is there is complete.
    """
    fs, jpath = filesystem(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, jpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def version_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/{version}"


def is_published(spark: SparkSession, location: str, version: str) -> bool:
    return path_exists(spark, f"{version_path(location, version)}/{MARKER}")


def published_versions(spark: SparkSession, location: str) -> list[str]:
    """Versions with a completion marker, in name order."""
    return [v for v in list_dirs(spark, location) if is_published(spark, location, v)]


def publish(spark: SparkSession, location: str, version: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write ``tables`` as version ``version`` and return rows written per table.

    Fails without writing anything if the version folder already exists.
    """
    root = version_path(location, version)
    if path_exists(spark, root):
        raise FileExistsError(f"version {version} already exists under {location}")
    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return name, spark.read.parquet(f"{root}/{name}").count()

    # Tables are independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(pool.map(write, tables.items()))
    write_text(spark, f"{root}/{MARKER}", json.dumps({"version": version, "tables": counts}))
    return counts


def read_version(spark: SparkSession, location: str, version: str, name: str, schema=None) -> DataFrame:
    """One table of a published version."""
    if not is_published(spark, location, version):
        raise FileNotFoundError(f"version {version} is not published under {location}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{version_path(location, version)}/{name}")


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], location: str, version: str) -> DataFrame:
    """Publish a table set as one version; one row per table: table_name, version, row_count."""
    counts = publish(spark, location, version, tables)
    return spark.createDataFrame(
        [(name, version, n) for name, n in counts.items()],
        "table_name string, version string, row_count bigint",
    )
