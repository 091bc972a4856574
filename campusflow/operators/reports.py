"""Reports over students, staff, courses and scores.

Parameters default to the values of the school's standard reports.  Values
compare exactly as stored: a trailing space or another Unicode form is a
different value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.numbers import calendar_age
from campusflow.functions.pay import TEACHER
from campusflow.sources.tables import School, rows_for

MALE = "男"
FEMALE = "女"


def course_average(db: School, sex: str = MALE, course_name: str = "计算机导论") -> DataFrame:
    """Mean score of students of ``sex`` in the courses named ``course_name``.

    Exactly one row; NULL when nothing matches.  Each score row counts once
    per matching student row and course row.
    """
    courses = db.course.filter(F.col("course_name") == course_name).select("course_id")
    students = db.student.filter(F.col("sex") == sex).select("stu_id")
    scores = db.exam_score.select("course_id", "stu_id", "score")
    matched = scores.join(courses, "course_id").join(students, "stu_id")
    return matched.agg(F.avg("score").alias("avg_score"))


COURSE_AVERAGE_SQL = """
SELECT avg(e.score) AS avg_score
FROM exam_score e
JOIN course c ON c.course_id = e.course_id
JOIN student s ON s.stu_id = e.stu_id
WHERE s.sex = '男' AND c.course_name = '计算机导论'
"""


def people_roster(db: School, sex: str = MALE) -> DataFrame:
    """Students and teachers of one sex in one list: role, name, birth date, id card."""
    students = db.student.filter(F.col("sex") == sex).select(
        F.lit("student").alias("role"),
        F.col("stu_name").alias("name"),
        "birth_date",
        "id_card",
    )
    teachers = db.employee.filter((F.col("sex") == sex) & (F.col("category") == TEACHER)).select(
        F.lit("teacher").alias("role"),
        F.col("emp_name").alias("name"),
        "birth_date",
        "id_card",
    )
    return students.unionByName(teachers)


PEOPLE_ROSTER_SQL = """
SELECT 'student' AS role, stu_name AS name, birth_date, id_card FROM student WHERE sex = '男'
UNION ALL
SELECT 'teacher', emp_name, birth_date, id_card FROM employee WHERE sex = '男' AND category = '教师'
"""


def female_students(db: School, view_name: str | None = "female_students") -> DataFrame:
    """Name, birth date and id card of students whose sex is exactly female.

    When ``view_name`` is given the result is also registered as a lazy temp
    view, so later reads reflect the table at that time.
    """
    result = db.student.filter(F.col("sex") == FEMALE).select("stu_name", "birth_date", "id_card")
    if view_name:
        result.createOrReplaceTempView(view_name)
    return result


FEMALE_STUDENTS_SQL = """
SELECT stu_name, birth_date, id_card FROM student WHERE sex = '女'
"""


def students_by_sex(db: School) -> DataFrame:
    """Student rows per stored value of sex; NULL is its own group."""
    return db.student.groupBy("sex").agg(F.count(F.lit(1)).alias("n"))


STUDENTS_BY_SEX_SQL = """
SELECT sex, count(*) AS n FROM student GROUP BY sex
"""


def average_age(
    db: School,
    sex: str = FEMALE,
    above: float = 20,
    as_of: dt.date | None = dt.date(2023, 6, 15),
) -> DataFrame:
    """Mean calendar-year age of students of ``sex``; a row only when above ``above``.

    ``as_of=None`` uses the current date.
    """
    when = F.lit(as_of) if as_of is not None else F.current_date()
    ages = db.student.filter((F.col("sex") == sex) & F.col("birth_date").isNotNull())
    return (
        ages.groupBy("sex")
        .agg(F.avg(calendar_age(F.col("birth_date"), when)).alias("avg_age"))
        .filter(F.col("avg_age") > above)
    )


AVERAGE_AGE_SQL = """
SELECT sex, avg(2023 - year(birth_date)) AS avg_age
FROM student WHERE sex = '女' AND birth_date IS NOT NULL
GROUP BY sex HAVING avg(2023 - year(birth_date)) > 20
"""


def honor_roll(db: School, minimum: float = 90) -> DataFrame:
    """(stu_id, stu_name) groups whose lowest non-NULL score is at least ``minimum``.

    Scores are reduced to one lowest score per student before the join, so
    the join carries one row per student instead of one per score.
    """
    lowest = db.exam_score.groupBy("stu_id").agg(F.min("score").alias("_low"))
    names = db.student.select("stu_id", "stu_name").distinct()
    return (
        names.join(lowest, "stu_id")
        .filter(F.col("_low") >= minimum)
        .select("stu_id", "stu_name")
    )


HONOR_ROLL_SQL = """
SELECT s.stu_id, s.stu_name
FROM student s JOIN exam_score e ON e.stu_id = s.stu_id
GROUP BY s.stu_id, s.stu_name
HAVING min(e.score) >= 90
"""


def transcript_scores(db: School, students: DataFrame | None = None) -> DataFrame:
    """One row per score of a known student in a known course: stu_id, course_id, course_name, score.

    ``students`` (a table with stu_id) limits the transcript to those named in it,
    before anything is joined.
    """
    wanted = db.student if students is None else students.join(db.student, "stu_id", "left_semi")
    return (
        db.exam_score.join(wanted.select("stu_id").distinct(), "stu_id", "left_semi")
        .join(db.course.select("course_id", "course_name"), "course_id")
        .select("stu_id", "course_id", "course_name", "score")
    )


TRANSCRIPT_SCORES_SQL = """
SELECT x.stu_id, x.course_id, c.course_name, x.score
FROM exam_score x JOIN course c ON c.course_id = x.course_id
WHERE x.stu_id IN (SELECT stu_id FROM student)
"""


def course_teachers(db: School) -> DataFrame:
    """Who teaches each course: course_id, teacher_id, emp_name, n_sections, for teachers on file."""
    return (
        db.class_section.groupBy("course_id", "teacher_id")
        .agg(F.count(F.lit(1)).alias("n_sections"))
        .join(db.employee.select(F.col("emp_id").alias("teacher_id"), "emp_name"), "teacher_id")
        .select("course_id", "teacher_id", "emp_name", "n_sections")
    )


COURSE_TEACHERS_SQL = """
SELECT s.course_id, s.teacher_id, e.emp_name, count(*) AS n_sections
FROM class_section s JOIN employee e ON e.emp_id = s.teacher_id
GROUP BY s.course_id, s.teacher_id, e.emp_name
"""


def section_roster(enrollment: DataFrame, sections: DataFrame, students: DataFrame) -> DataFrame:
    """The students of each class section: class_id, stu_id, known_student, stu_name.

    Only sections on file have a roster.  A name is given if all records of the
    student that have one agree.
    """
    names = students.groupBy("stu_id").agg(
        F.min("stu_name").alias("low"), F.max("stu_name").alias("high"), F.lit(True).alias("known")
    )
    seats = enrollment.select("class_id", "stu_id").join(sections.select("class_id").distinct(), "class_id", "left_semi")
    return seats.distinct().join(names, "stu_id", "left").select(
        "class_id",
        "stu_id",
        F.coalesce("known", F.lit(False)).alias("known_student"),
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("stu_name"),
    )


SECTION_ROSTER_SQL = """
SELECT e.class_id, e.stu_id, count(s.stu_id) > 0 AS known_student,
       CASE WHEN count(DISTINCT s.stu_name) = 1 THEN min(s.stu_name) END AS stu_name
FROM (SELECT DISTINCT class_id, stu_id FROM section_enrollment
      WHERE class_id IN (SELECT class_id FROM class_section)) e
LEFT JOIN student s ON s.stu_id = e.stu_id
GROUP BY e.class_id, e.stu_id
"""


def transcripts_on_request(
    requests: DataFrame, students: DataFrame, scores: DataFrame, courses: DataFrame, enrollment: DataFrame, sections: DataFrame, staff: DataFrame
) -> DataFrame:
    """Transcripts of the students who proved their identity in a request (stu_id, id_card).

    One row per course, distinct score and teacher of the student's own section: stu_id,
    course_id, course_name, score, teacher_id, emp_name.  No course is left out because a
    name, section or teacher is missing.  Teachers come from the sections the student sits
    in, never from all sections of the course, so rows grow with the students' scores.
    """
    proven = students.join(requests.select("stu_id", "id_card").distinct(), ["stu_id", "id_card"], "left_semi").select("stu_id").distinct()
    taken = rows_for(scores, proven, "stu_id").select("stu_id", "course_id", "score").distinct()
    seats = rows_for(enrollment.select("class_id", "stu_id"), proven, "stu_id").distinct()
    taught = seats.join(sections.select("class_id", "course_id", "teacher_id").distinct(), "class_id")
    taught = taught.select("stu_id", "course_id", "teacher_id").distinct()
    course_names = courses.groupBy("course_id").agg(F.min("course_name").alias("course_name"))
    staff_names = staff.groupBy(F.col("emp_id").alias("teacher_id")).agg(F.min("emp_name").alias("emp_name"))
    return (
        taken.join(taught, ["stu_id", "course_id"], "left")
        .join(course_names, "course_id", "left")
        .join(staff_names, "teacher_id", "left")
        .select("stu_id", "course_id", "course_name", "score", "teacher_id", "emp_name")
    )


TRANSCRIPTS_ON_REQUEST_SQL = """
WITH p AS (SELECT DISTINCT s.stu_id FROM student s JOIN inquiries i ON i.person_id = s.stu_id AND i.id_card = s.id_card
           WHERE i.routine = 'score_summary'),
e AS (SELECT DISTINCT stu_id, course_id, score FROM exam_score WHERE stu_id IN (SELECT stu_id FROM p)),
t AS (SELECT DISTINCT n.stu_id, c.course_id, c.teacher_id FROM section_enrollment n JOIN class_section c ON c.class_id = n.class_id)
SELECT e.stu_id, e.course_id, c.course_name, e.score, t.teacher_id, f.emp_name
FROM e LEFT JOIN t ON t.stu_id = e.stu_id AND t.course_id = e.course_id
LEFT JOIN course c ON c.course_id = e.course_id LEFT JOIN employee f ON f.emp_id = t.teacher_id
"""
