"""Conversion of the legacy export layout into the declared layout.

In the legacy layout a course row carries a class id (one row per course
and section, class id NULL for a course without sections) and section rows
carry no course id.  The link is moved to the section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTION_COLUMNS = (
    "class_id", "teacher_id", "semester", "start_time", "end_time", "room", "headcount", "evaluation",
)


def import_legacy_layout(course4: DataFrame, class8: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (report, course, class_section).

    report has one row per legacy section row: class_id, course_id and
    link_status OK (exactly one course names the class), MISSING (none) or
    REPEATED (several different courses; course_id NULL).  class_section
    holds the OK rows in the declared layout; course is course4's distinct
    (course_id, course_name, class_hours).
    """
    links = (
        course4.filter(F.col("class_id").isNotNull())
        .groupBy("class_id")
        .agg(F.count_distinct("course_id").alias("_n"), F.min("course_id").alias("_course"))
    )
    joined = class8.join(links, "class_id", "left")
    status = (
        F.when(F.col("_n").isNull() | (F.col("_n") == 0), F.lit("MISSING"))
        .when(F.col("_n") == 1, F.lit("OK"))
        .otherwise(F.lit("REPEATED"))
    )
    linked = joined.withColumn("link_status", status).withColumn(
        "course_id", F.when(F.col("link_status") == "OK", F.col("_course"))
    )
    report = linked.select("class_id", "course_id", "link_status")
    class_section = linked.filter(F.col("link_status") == "OK").select(*SECTION_COLUMNS, "course_id")
    course = course4.select("course_id", "course_name", "class_hours").distinct()
    return report, course, class_section
