"""Differences between two versions of the school tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.tables import School


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that ``before`` and ``after`` hold in different numbers, with the copies ``removed`` and ``added``.

    Rows are equal if all their columns are, NULL included.  ``before`` less the removed
    copies plus the added ones is ``after``.
    """
    sides = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    counted = sides.groupBy(*before.columns).agg(F.sum("_copies").alias("_more")).filter("_more != 0")
    return counted.select(
        *before.columns,
        F.greatest(-F.col("_more"), F.lit(0)).alias("removed"),
        F.greatest(F.col("_more"), F.lit(0)).alias("added"),
    )


def version_changes(before: School, after: School, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per table and key, how many rows were removed and added between two versions.

    ``store`` writes the changed rows of a table in full under its name and returns what
    was written.  Columns: table_name, key_1 (the table's first column), key_2 (the student
    of a score, else NULL), removed, added.
    """
    parts = []
    for table, rows in before.items():
        changed = store(row_changes(rows, after.table(table)), table)
        second = F.col("stu_id") if table == "exam_score" else F.lit(None).cast("string")
        keyed = changed.select(
            F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("key_1"), second.alias("key_2"), "removed", "added"
        )
        parts.append(keyed.groupBy("table_name", "key_1", "key_2").agg(F.sum("removed").alias("removed"), F.sum("added").alias("added")))
    return reduce(DataFrame.unionByName, parts)
