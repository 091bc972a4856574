"""Class sections whose weekly hours overlap in a room, for a teacher or for students.

Sections and seats repeat few values, so their files are many times smaller than their
rows.  Joins that could take them for small tables, and send them whole to every machine,
are asked to sort and merge instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A weekly meeting: day, then from and to on the 24-hour clock.
MEETING = r"\A周([一二三四五六日])([01]?[0-9]|2[0-3]):([0-5][0-9])-([01]?[0-9]|2[0-3]):([0-5][0-9])\z"


def meetings(class_section: DataFrame, *keep: str) -> DataFrame:
    """(class_id, *keep, semester, day, begin, finish) of every readable meeting, each once, in minutes.

    Both time columns hold one meeting.  Other text, and a meeting that does not end
    after it begins, is left out, as are rows without a semester or a ``keep`` value.
    """
    sections = class_section.dropna(subset=["semester", *keep])
    slots = sections.select("class_id", *keep, "semester", F.explode(F.array("start_time", "end_time")).alias("_slot"))

    def part(group: int) -> Column:
        return F.regexp_extract("_slot", MEETING, group)

    def minutes(hour: int) -> Column:
        return part(hour).cast("int") * 60 + part(hour + 1).cast("int")

    readable = slots.filter(F.col("_slot").rlike(MEETING))
    timed = readable.select("class_id", *keep, "semester", part(1).alias("day"), minutes(2).alias("begin"), minutes(4).alias("finish"))
    return timed.filter("begin < finish").distinct()


def _plans(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((class_id, plan), (plan, other)): the weekly plan of each section, and the plans that overlap.

    Sections with the same meetings share a plan, so a crowded room or semester is
    compared by its few different plans rather than by pairs of sections.  A plan is
    named by its number of meetings and two 64-bit hashes over them.
    """
    shape = [c for c in held.columns if c != "class_id"]
    name = F.struct(F.count("*"), F.bit_xor(F.xxhash64(*shape)), F.bit_xor(F.xxhash64(*reversed(shape))))
    plan_of = held.groupBy("class_id").agg(name.alias("plan"))
    slots = held.join(plan_of.hint("merge"), "class_id").select("plan", *shape).distinct()
    place = [c for c in shape if c not in ("begin", "finish")]
    others = slots.select(*place, F.col("plan").alias("other"), F.col("begin").alias("_begin"), F.col("finish").alias("_finish"))
    overlaps = slots.join(others.hint("merge"), place).filter("begin < _finish and _begin < finish").select("plan", "other").distinct()
    return plan_of, overlaps


def _clashing_sections(class_section: DataFrame, place: str, out: str) -> DataFrame:
    """(class_id, out): how many other sections overlap with each one in the same ``place``."""
    plan_of, overlaps = _plans(meetings(class_section, place))
    sizes = plan_of.groupBy(F.col("plan").alias("other")).agg(F.count("*").alias("_sections"))
    # Every plan overlaps with itself, so each section has counted itself once.
    per_plan = overlaps.join(sizes.hint("merge"), "other").groupBy("plan").agg((F.sum("_sections") - 1).alias(out))
    return plan_of.hint("merge").join(per_plan.filter(F.col(out) > 0), "plan").select("class_id", out)


def _clashing_students(class_section: DataFrame, enrollment: DataFrame) -> DataFrame:
    """(class_id, students): the section's students who sit in another section at the same time."""
    plan_of, overlaps = _plans(meetings(class_section))
    seats = enrollment.select("class_id", "stu_id").distinct().join(plan_of.hint("merge"), "class_id")
    held = seats.groupBy("stu_id", "plan").agg(F.count("*").alias("_sections"))
    others = held.select("stu_id", F.col("plan").alias("other"), F.col("_sections").alias("_others"))
    busy = held.hint("merge").join(overlaps, "plan").join(others.hint("merge"), ["stu_id", "other"]).filter("plan != other or _others > 1")
    clashing = seats.join(busy.select("stu_id", "plan").distinct().hint("merge"), ["stu_id", "plan"], "left_semi")
    return clashing.groupBy("class_id").agg(F.count("*").alias("students"))


def timetable_clashes(class_section: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Sections that overlap with others of the same semester, one row each: class_id and three counts.

    ``same_room`` and ``same_teacher`` count the other sections that overlap in that room
    or under that teacher; ``students`` counts the section's students who sit in any
    overlapping section.  One section ending when the next begins is no overlap.
    """
    counts = _clashing_sections(class_section, "room", "same_room")
    counts = counts.join(_clashing_sections(class_section, "teacher_id", "same_teacher"), "class_id", "full")
    counts = counts.join(_clashing_students(class_section, enrollment), "class_id", "full")
    return counts.na.fill(0).select("class_id", "same_room", "same_teacher", "students")


TIMETABLE_CLASHES_SQL = r"""
WITH t AS (SELECT DISTINCT class_id, semester, room, teacher_id, unnest([start_time, end_time]) AS slot FROM class_section),
p AS (SELECT *, regexp_extract(slot, '^周([一二三四五六日])(\d{1,2}):(\d\d)-(\d{1,2}):(\d\d)$', ['day', 'h1', 'm1', 'h2', 'm2']) AS x FROM t
      WHERE regexp_full_match(slot, '周[一二三四五六日]([01]?\d|2[0-3]):[0-5]\d-([01]?\d|2[0-3]):[0-5]\d')),
m AS (SELECT class_id, semester, room, teacher_id, x.day AS day, CAST(x.h1 AS INT) * 60 + CAST(x.m1 AS INT) AS b,
             CAST(x.h2 AS INT) * 60 + CAST(x.m2 AS INT) AS e FROM p),
o AS (SELECT DISTINCT a.class_id, z.class_id AS other, a.room = z.room AS room, a.teacher_id = z.teacher_id AS teacher
      FROM m a JOIN m z ON a.semester = z.semester AND a.day = z.day AND a.b < z.e AND z.b < a.e AND a.class_id <> z.class_id
      WHERE a.b < a.e AND z.b < z.e),
s AS (SELECT DISTINCT class_id, stu_id FROM section_enrollment),
k AS (SELECT o.class_id, count(DISTINCT s.stu_id) AS students
      FROM (SELECT DISTINCT class_id, other FROM o) o JOIN s ON s.class_id = o.class_id JOIN s z ON z.class_id = o.other AND z.stu_id = s.stu_id
      GROUP BY o.class_id),
r AS (SELECT class_id, count(DISTINCT other) FILTER (room) AS same_room, count(DISTINCT other) FILTER (teacher) AS same_teacher
      FROM o GROUP BY class_id)
SELECT r.class_id, same_room, same_teacher, coalesce(students, 0) AS students
FROM r LEFT JOIN k ON k.class_id = r.class_id WHERE same_room + same_teacher + coalesce(students, 0) > 0
"""
