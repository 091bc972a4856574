"""Recounting the stored counters of rooms and sections from who is there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recount(table: DataFrame, members: DataFrame, key: str, counter: str) -> DataFrame:
    """``table`` with ``counted``: the distinct ``stu_id`` that ``members`` (key, stu_id) has per key, NULL for none."""
    counts = members.select(key, "stu_id").filter(F.col(key).isNotNull()).distinct()
    counts = counts.groupBy(key).agg(F.count("stu_id").alias("counted"))
    return table.join(counts, key, "left").select(*table.columns, "counted")


def rebuild_counters(
    dormitory: DataFrame, student: DataFrame, class_section: DataFrame, enrollment: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set rooms' residents and sections' headcount to the number of students who are there.

    A room without students has 0 residents.  A section that ``enrollment`` never names
    has no roster on record and keeps its headcount.  Returns (changes, dormitory,
    class_section); changes has a row (table_name, id, stored, counted) for every table
    row whose counter was NULL or different.
    """
    rooms = recount(dormitory, student, "dorm_id", "residents").na.fill(0, ["counted"])
    sections = recount(class_section, enrollment, "class_id", "headcount")
    changes, tables = [], []
    for name, df, key, counter in (("dormitory", rooms, "dorm_id", "residents"), ("class_section", sections, "class_id", "headcount")):
        differs = F.col("counted").isNotNull() & ~F.col(counter).eqNullSafe(F.col("counted"))
        changes.append(df.filter(differs).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.col(counter).alias("stored"), "counted"))
        tables.append(df.withColumn(counter, F.coalesce("counted", counter).cast("int")).drop("counted"))
    return reduce(DataFrame.unionByName, changes), *tables


REBUILD_COUNTERS_SQL = """
WITH r AS (SELECT d.dorm_id, d.residents, count(DISTINCT s.stu_id) AS counted
           FROM (SELECT DISTINCT dorm_id, residents FROM dormitory) d LEFT JOIN student s ON s.dorm_id = d.dorm_id GROUP BY ALL),
h AS (SELECT class_id, count(DISTINCT stu_id) AS counted FROM section_enrollment GROUP BY class_id)
SELECT 'dormitory' AS table_name, d.dorm_id AS id, d.residents AS stored, r.counted
FROM dormitory d JOIN r ON r.dorm_id = d.dorm_id AND r.residents IS NOT DISTINCT FROM d.residents
WHERE d.residents IS DISTINCT FROM r.counted
UNION ALL
SELECT 'class_section', c.class_id, c.headcount, h.counted
FROM class_section c JOIN h ON h.class_id = c.class_id WHERE c.headcount IS DISTINCT FROM h.counted
"""
