"""The read routines as SQL table functions, callable by name.

``register_routines`` registers temporary views of the per-key aggregates
the DataFrame operators use, and temporary SQL table functions over them:

* ``score_summary(stu_id, id_card)``
* ``class_score(stu_id, id_card, class_id)``
* ``payroll(emp_id, pay_month)``
* ``class_exam_stats(emp_id, id_card, class_id)``
* ``available_rooms(stu_id)``, ``available_room_count(stu_id)``

A single call answers one request, as a stored-procedure call did:
``SELECT * FROM score_summary('S210012345', '...')``.  A table of requests
is answered with ``LATERAL``, which Spark decorrelates into joins against
the aggregate views, so a million calls are one plan, not a million:
``SELECT r.seq, s.* FROM requests r, LATERAL score_summary(r.stu_id, r.id_card) s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.numbers import half_up_int, mean_half_up
from campusflow.functions.pay import pay_scale
from campusflow.operators.grades import BANDS, course_score_stats, student_score_totals
from campusflow.operators.housing import free_rooms, student_sex
from campusflow.operators.payroll import pay_records, teaching_hours
from campusflow.plans.common import school
from campusflow.sources.tables import School, rows_for, scan_table

PREFIX = "routine_"


def _views(db: School, callers: DataFrame | None) -> dict[str, DataFrame]:
    student, scores = db.student, db.exam_score
    if callers is not None:
        student, scores = rows_for(student, callers, "stu_id"), rows_for(scores, callers, "stu_id")
    student_scores = student_score_totals(scores, db.course).select(
        "stu_id",
        F.col("_courses").cast("int").alias("total_courses"),
        F.col("_credits").cast("long").alias("total_credits"),
        half_up_int(F.col("_best")).alias("best_score"),
        half_up_int(F.col("_worst")).alias("worst_score"),
        mean_half_up(F.col("_total"), F.col("_graded")).alias("average_score"),
    )
    base, rate = pay_scale(F.col("category"), F.col("title"))
    return {
        "student_cards": student.select("stu_id", "id_card").filter(F.col("id_card").isNotNull()).distinct(),
        "employee_cards": db.employee.select("emp_id", "id_card").filter(F.col("id_card").isNotNull()).distinct(),
        "known_students": student.select("stu_id").distinct(),
        "student_scores": student_scores,
        "section_links": db.class_section.select("class_id", "course_id")
        .distinct()
        .join(db.course.select("course_id").distinct(), "course_id", "left_semi"),
        "scores": scores.select("stu_id", "course_id", "score"),
        "pay_scale": db.employee.select("emp_id", base.alias("base"), rate.alias("rate")),
        "teaching_hours": teaching_hours(db),
        "pay_records": pay_records(db),
        "owned_sections": db.class_section.select("class_id", F.col("teacher_id").alias("emp_id"), "course_id")
        .distinct()
        .join(db.course.select("course_id").distinct(), "course_id", "left_semi"),
        "course_stats": course_score_stats(db.exam_score),
        "free_rooms": free_rooms(db),
        "free_room_counts": free_rooms(db).groupBy("sex_limit").agg(F.countDistinct("dorm_id").alias("n_rooms")),
        "student_sex": student_sex(student),
    }


_BANDS_SUM = ", ".join(f"coalesce(sum(st.{b}), 0) AS {b}" for b, _, _ in BANDS)
_BANDS_TYPED = ", ".join(f"{b} BIGINT" for b, _, _ in BANDS)

ROUTINES_SQL = {
    "score_summary": f"""
CREATE OR REPLACE TEMPORARY FUNCTION score_summary(p_stu_id STRING, p_id_card STRING)
RETURNS TABLE (stu_id STRING, verified BOOLEAN, total_courses INT, best_score INT, worst_score INT,
               average_score DECIMAL(5,2), total_credits BIGINT)
RETURN SELECT r.stu_id, c.stu_id IS NOT NULL,
              CASE WHEN c.stu_id IS NOT NULL THEN coalesce(t.total_courses, 0) ELSE 0 END,
              t.best_score, t.worst_score, t.average_score,
              CASE WHEN c.stu_id IS NOT NULL THEN t.total_credits END
       FROM (SELECT p_stu_id AS stu_id, p_id_card AS id_card) r
       LEFT JOIN {PREFIX}student_cards c ON c.stu_id = r.stu_id AND c.id_card = r.id_card
       LEFT JOIN {PREFIX}student_scores t ON t.stu_id = r.stu_id
""",
    "class_score": f"""
CREATE OR REPLACE TEMPORARY FUNCTION class_score(p_stu_id STRING, p_id_card STRING, p_class_id STRING)
RETURNS TABLE (stu_id STRING, class_id STRING, matches BIGINT, score INT, verified BOOLEAN)
RETURN SELECT r.stu_id, r.class_id, count(e.stu_id),
              CASE WHEN min(e.score) = max(e.score) THEN CAST(round(min(e.score)) AS INT) END,
              max(c.stu_id IS NOT NULL)
       FROM (SELECT p_stu_id AS stu_id, p_id_card AS id_card, p_class_id AS class_id) r
       LEFT JOIN {PREFIX}student_cards c ON c.stu_id = r.stu_id AND c.id_card = r.id_card
       LEFT JOIN {PREFIX}known_students k ON k.stu_id = r.stu_id
       LEFT JOIN {PREFIX}section_links l ON l.class_id = r.class_id AND k.stu_id IS NOT NULL
       LEFT JOIN {PREFIX}scores e ON e.stu_id = r.stu_id AND e.course_id = l.course_id
       GROUP BY r.stu_id, r.class_id
""",
    "payroll": f"""
CREATE OR REPLACE TEMPORARY FUNCTION payroll(p_emp_id STRING, p_pay_month DATE)
RETURNS TABLE (emp_id STRING, pay_month DATE, semester STRING, base DECIMAL(18,2), rate DECIMAL(18,2),
               hours BIGINT, gross DECIMAL(18,2), tax DECIMAL(18,2), net DECIMAL(18,2),
               record_count BIGINT, is_correct BOOLEAN)
RETURN SELECT emp_id, pay_month, semester, base, rate, hours, gross, tax,
              CAST(gross - tax AS DECIMAL(18,2)), record_count, record_count = 1
       FROM (SELECT *, CAST(round(CASE WHEN gross >= 5000 THEN (gross - 5000) * 0.10 + 150
                                       WHEN gross >= 3500 THEN (gross - 3500) * 0.03 ELSE 0 END, 2) AS DECIMAL(18,2)) AS tax
             FROM (SELECT r.emp_id, r.pay_month, r.semester, r.base, r.rate, h.hours,
                          CAST(r.base + r.rate * h.hours AS DECIMAL(18,2)) AS gross,
                          coalesce(p.record_count, 0) AS record_count
                   FROM (SELECT q.emp_id, q.pay_month,
                                concat(CAST(year(q.pay_month) AS STRING), CASE WHEN month(q.pay_month) <= 6 THEN '-01' ELSE '-02' END) AS semester,
                                coalesce(s.base, CAST(3000 AS DECIMAL(18,2))) AS base,
                                coalesce(s.rate, CAST(0 AS DECIMAL(18,2))) AS rate
                         FROM (SELECT p_emp_id AS emp_id, p_pay_month AS pay_month) q
                         LEFT JOIN {PREFIX}pay_scale s ON s.emp_id = q.emp_id) r
                   LEFT JOIN {PREFIX}teaching_hours h ON h.emp_id = r.emp_id AND h.semester = r.semester
                   LEFT JOIN {PREFIX}pay_records p ON p.emp_id = r.emp_id AND p.salary_month = r.pay_month) g) t
""",
    "class_exam_stats": f"""
CREATE OR REPLACE TEMPORARY FUNCTION class_exam_stats(p_emp_id STRING, p_id_card STRING, p_class_id STRING)
RETURNS TABLE (emp_id STRING, class_id STRING, average_score DECIMAL(5,2), {_BANDS_TYPED})
RETURN SELECT r.emp_id, r.class_id,
              CAST(round(CAST(sum(st.total) AS DECIMAL(24,6)) / CAST(nullif(sum(st.n_graded), 0) AS DECIMAL(20,0)), 2) AS DECIMAL(5,2)),
              {_BANDS_SUM}
       FROM (SELECT p_emp_id AS emp_id, p_id_card AS id_card, p_class_id AS class_id) r
       LEFT JOIN {PREFIX}employee_cards c ON c.emp_id = r.emp_id AND c.id_card = r.id_card
       LEFT JOIN {PREFIX}owned_sections o ON o.class_id = r.class_id AND o.emp_id = r.emp_id AND c.emp_id IS NOT NULL
       LEFT JOIN {PREFIX}course_stats st ON st.course_id = o.course_id
       GROUP BY r.emp_id, r.class_id
""",
    "available_rooms": f"""
CREATE OR REPLACE TEMPORARY FUNCTION available_rooms(p_stu_id STRING)
RETURNS TABLE (stu_id STRING, dorm_id STRING)
RETURN SELECT x.stu_id, f.dorm_id
       FROM {PREFIX}student_sex x JOIN {PREFIX}free_rooms f ON f.sex_limit = x.sex
       WHERE x.stu_id = p_stu_id
""",
    "available_room_count": f"""
CREATE OR REPLACE TEMPORARY FUNCTION available_room_count(p_stu_id STRING)
RETURNS TABLE (stu_id STRING, n_rooms BIGINT)
RETURN SELECT r.stu_id, coalesce(max(f.n_rooms), 0)
       FROM (SELECT p_stu_id AS stu_id) r
       LEFT JOIN {PREFIX}student_sex x ON x.stu_id = r.stu_id
       LEFT JOIN {PREFIX}free_room_counts f ON f.sex_limit = x.sex
       GROUP BY r.stu_id
""",
}


def register_routines(spark: SparkSession, db: School, callers: DataFrame | None = None) -> list[str]:
    """Register the aggregate views and the routine table functions; returns the routine names.

    With ``callers`` (stu_id), the functions answer only those students, and
    nobody else's scores are aggregated.
    """
    for name, df in _views(db, callers).items():
        df.createOrReplaceTempView(PREFIX + name)
    for sql in ROUTINES_SQL.values():
        spark.sql(sql)
    return list(ROUTINES_SQL)


def sql_routines(spark: SparkSession, location: str) -> DataFrame:
    """Answer every portal call by calling its routine by name from SQL.

    One row per call: routine, seq and the answer as JSON.  Room lists are counted per call (n_rooms) rather
    than listed, so the answer stays one row per call.
    """
    inquiries = scan_table(spark, location, "inquiries")
    register_routines(spark, school(spark, location), inquiries.select(F.col("person_id").alias("stu_id")))
    inquiries.createOrReplaceTempView(PREFIX + "inquiries")
    i = PREFIX + "inquiries"
    return spark.sql(
        f"""
SELECT 'score_summary' AS routine, i.seq, to_json(named_struct('verified', a.verified, 'total_courses', a.total_courses,
       'best_score', a.best_score, 'worst_score', a.worst_score, 'average_score', a.average_score,
       'total_credits', a.total_credits)) AS answer
FROM {i} i, LATERAL score_summary(i.person_id, i.id_card) a WHERE i.routine = 'score_summary'
UNION ALL
SELECT 'class_score', i.seq, to_json(named_struct('matches', a.matches, 'score', a.score, 'verified', a.verified))
FROM {i} i, LATERAL class_score(i.person_id, i.id_card, i.class_id) a WHERE i.routine = 'class_score'
UNION ALL
SELECT 'payroll', i.seq, to_json(named_struct('semester', a.semester, 'hours', a.hours, 'gross', a.gross,
       'tax', a.tax, 'net', a.net, 'record_count', a.record_count))
FROM {i} i, LATERAL payroll(i.person_id, i.pay_month) a WHERE i.routine = 'payroll'
UNION ALL
SELECT 'exam_stats', i.seq, to_json(named_struct('average_score', a.average_score, 'n_90_up', a.n_90_up,
       'n_70_90', a.n_70_90, 'n_60_70', a.n_60_70, 'n_below_60', a.n_below_60))
FROM {i} i, LATERAL class_exam_stats(i.person_id, i.id_card, i.class_id) a WHERE i.routine = 'exam_stats'
UNION ALL
SELECT 'rooms', i.seq, to_json(named_struct('n_rooms', a.n_rooms))
FROM {i} i, LATERAL available_room_count(i.person_id) a WHERE i.routine = 'rooms'
"""
    )


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "sql_routines",
)
