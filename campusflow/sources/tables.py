"""Typed scans of the school tables and request logs.

Every table is read with its declared schema, never inferred, so column
pruning and filter pushdown reach the Parquet scan and a file with another
layout fails instead of being reinterpreted.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.schema import ALL_SCHEMAS, SCHOOL_TABLES
from campusflow.sources.snapshot import filesystem


# The tables compress so well that sorted or grouped rows take up to 40 times as much memory
# as they take in a file or a shuffle, so tasks get less than Spark's usual 128 and 64 MB.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Spark merges small shuffle partitions but never splits large ones, so there must be enough
# of them at first: its usual 200 would outgrow the size above with 1.6 GB of shuffled data.
FIRST_PARTITIONS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "2000")
# A session's own number of partitions stays until a table has more bytes than this for each;
# many partitions would only slow small tables down.
OWN_PARTITION_SIZE = 2 << 20


def limit_task_sizes(spark: SparkSession, table_size: int = 0) -> None:
    """Set ``TASK_SIZES`` and ``FIRST_PARTITIONS`` for the session, except where it has settings of its own.

    Its own number of shuffle partitions is only kept if it is enough for ``table_size`` bytes.
    """
    for key, size in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    key, count = FIRST_PARTITIONS
    own = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    if spark.conf.get(key, None) is None and own < int(count) and table_size >= own * OWN_PARTITION_SIZE:
        spark.conf.set(key, count)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` under ``location`` with its declared schema."""
    path = table_path(location, name)
    rows = spark.read.schema(ALL_SCHEMAS[name]).parquet(path)
    files, folder = filesystem(spark, path)
    limit_task_sizes(spark, files.getContentSummary(folder).getLength())
    return rows


def check_layout(spark: SparkSession, location: str, name: str) -> None:
    """Fail when the table is missing or a column's stored type differs.

    Reads only Parquet footers.
    """
    declared = ALL_SCHEMAS[name]
    try:
        found = spark.read.parquet(table_path(location, name)).schema
    except Exception as exc:  # the path is missing or unreadable
        raise FileNotFoundError(f"table {name} not found under {location}") from exc
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise ValueError(f"table {name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(
                f"table {name}: column {field.name} is stored as "
                f"{stored[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


@dataclass(frozen=True)
class School:
    """The seven school tables as DataFrames."""

    student: DataFrame
    dormitory: DataFrame
    employee: DataFrame
    course: DataFrame
    class_section: DataFrame
    exam_score: DataFrame
    salary: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_tables(self, **changes: DataFrame) -> "School":
        return replace(self, **changes)


def rows_for(table: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``table`` whose ``col`` occurs in ``keys``, which names it alike.

    Requests name few of the rows of a large table, so this semi-join comes
    before anything that shuffles the table.
    """
    return table.join(keys.select(col).filter(F.col(col).isNotNull()).distinct(), col, "left_semi")


def load_school(spark: SparkSession, location: str) -> School:
    """Scan the seven school tables under ``location``."""
    return School(**{name: scan_table(spark, location, name) for name in SCHOOL_TABLES})


def school_from_paths(spark: SparkSession, paths: dict[str, str]) -> School:
    """Scan the seven school tables from explicit folders (e.g. a snapshot)."""
    return School(
        **{name: spark.read.schema(ALL_SCHEMAS[name]).parquet(paths[name]) for name in SCHOOL_TABLES}
    )
