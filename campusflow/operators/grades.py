"""Grade analytics and the score routines of the student and teacher portal.

Routines take a DataFrame of requests and answer all of them in one plan:
scores are aggregated per student or per course first, and only the small
aggregates are joined to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.numbers import exact, half_up_int, mean_half_up
from campusflow.operators.ordering import global_prefix_sum
from campusflow.sources.tables import School, rows_for

PASS_MARK = 60
# Score bands of the exam statistics: [90, inf), [70, 90), [60, 70), (-inf, 60).
BANDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_90_up", 90, None),
    ("n_70_90", 70, 90),
    ("n_60_70", 60, 70),
    ("n_below_60", None, 60),
)


def _in_band(score: Column, lo: float | None, hi: float | None) -> Column:
    cond = score.isNotNull()
    if lo is not None:
        cond = cond & (score >= lo)
    if hi is not None:
        cond = cond & (score < hi)
    return cond


def course_score_stats(scores: DataFrame) -> DataFrame:
    """Per course_id: exact sum and count of non-NULL scores and the four band counts."""
    score = F.col("score")
    return scores.groupBy("course_id").agg(
        F.sum(exact(score)).alias("total"),
        F.count(score).alias("n_graded"),
        *[F.count_if(_in_band(score, lo, hi)).alias(name) for name, lo, hi in BANDS],
    )


def _band_columns(prefix: str = "") -> list[Column]:
    return [F.coalesce(F.col(prefix + name), F.lit(0)).cast("long").alias(name) for name, _, _ in BANDS]


def all_section_exam_stats(db: School) -> DataFrame:
    """Per distinct (class_id, course_id, teacher_id): mean and band counts of its course's scores."""
    stats = course_score_stats(db.exam_score).join(
        db.course.select("course_id").distinct(), "course_id", "left_semi"
    )
    sections = db.class_section.select("class_id", "course_id", "teacher_id").distinct()
    joined = sections.join(stats, "course_id", "left")
    return joined.select(
        "class_id",
        "course_id",
        "teacher_id",
        mean_half_up(F.col("total"), F.col("n_graded")).alias("average_score"),
        *_band_columns(),
    )


ALL_SECTION_EXAM_STATS_SQL = """
WITH st AS (
  SELECT e.course_id,
         sum(CAST(e.score * 2 AS BIGINT)) AS s2, count(e.score) AS n,
         count(*) FILTER (WHERE e.score >= 90) AS n_90_up,
         count(*) FILTER (WHERE e.score >= 70 AND e.score < 90) AS n_70_90,
         count(*) FILTER (WHERE e.score >= 60 AND e.score < 70) AS n_60_70,
         count(*) FILTER (WHERE e.score < 60) AS n_below_60
  FROM exam_score e WHERE e.course_id IN (SELECT course_id FROM course)
  GROUP BY e.course_id)
SELECT s.class_id, s.course_id, s.teacher_id,
       CASE WHEN st.n > 0 THEN CAST(sign(st.s2) * ((100 * abs(st.s2) + st.n) // (2 * st.n)) AS DECIMAL(18,0)) * 0.01 END AS average_score,
       coalesce(st.n_90_up, 0) AS n_90_up, coalesce(st.n_70_90, 0) AS n_70_90,
       coalesce(st.n_60_70, 0) AS n_60_70, coalesce(st.n_below_60, 0) AS n_below_60
FROM (SELECT DISTINCT class_id, course_id, teacher_id FROM class_section) s
LEFT JOIN st ON st.course_id = s.course_id
"""


def grade_distribution(db: School) -> DataFrame:
    """Per course_id of exam_score: rows, graded, mean, lowest, highest and failed scores."""
    score = F.col("score")
    per_course = db.exam_score.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score).alias("n_graded"),
        F.avg(score).alias("avg_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.count_if(score < PASS_MARK).alias("n_fail"),
    )
    return per_course.join(db.course.select("course_id", "course_name"), "course_id", "left").select(
        "course_id", "course_name", "n_rows", "n_graded", "avg_score", "min_score", "max_score", "n_fail"
    )


GRADE_DISTRIBUTION_SQL = """
SELECT e.course_id, c.course_name, e.n_rows, e.n_graded, e.avg_score, e.min_score, e.max_score, e.n_fail
FROM (SELECT course_id, count(*) AS n_rows, count(score) AS n_graded, avg(score) AS avg_score,
             min(score) AS min_score, max(score) AS max_score,
             count(*) FILTER (WHERE score < 60) AS n_fail
      FROM exam_score GROUP BY course_id) e
LEFT JOIN course c ON c.course_id = e.course_id
"""


def course_pass_rates(db: School, pass_mark: float = PASS_MARK) -> DataFrame:
    """Share of graded scores at or above ``pass_mark``, per course with a graded score."""
    score = F.col("score")
    return (
        db.exam_score.groupBy("course_id")
        .agg(F.count(score).alias("n_graded"), F.count_if(score >= pass_mark).alias("n_pass"))
        .filter(F.col("n_graded") > 0)
        .withColumn("pass_rate", F.col("n_pass") / F.col("n_graded"))
    )


COURSE_PASS_RATES_SQL = """
SELECT course_id, count(score) AS n_graded, count(*) FILTER (WHERE score >= 60) AS n_pass,
       count(*) FILTER (WHERE score >= 60) / count(score) AS pass_rate
FROM exam_score GROUP BY course_id HAVING count(score) > 0
"""


def _identity(people: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """(key, id_card, verified) for the people of ``requests``, as their rows hold them."""
    return (
        rows_for(people.select(key, "id_card"), requests, key)
        .filter(F.col("id_card").isNotNull())
        .distinct()
        .withColumn("verified", F.lit(True))
    )


def routine_requests(inquiries: DataFrame, routine: str) -> DataFrame:
    return inquiries.filter(F.col("routine") == routine)


def student_score_totals(scores: DataFrame, course: DataFrame) -> DataFrame:
    """Per stu_id: known courses, their credits, and the best, worst, sum and count of all scores."""
    pairs = scores.groupBy("stu_id", "course_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("score").alias("_best"),
        F.min("score").alias("_worst"),
        F.sum(exact(F.col("score"))).alias("_total"),
        F.count("score").alias("_graded"),
    )
    courses = course.select("course_id", "class_hours", F.lit(True).alias("_known"))
    return (
        pairs.join(courses, "course_id", "left")
        .groupBy("stu_id")
        .agg(
            F.count_if(F.col("_known")).alias("_courses"),
            F.sum(F.when(F.col("_known"), F.col("class_hours") * F.col("_rows"))).alias("_credits"),
            F.max("_best").alias("_best"),
            F.min("_worst").alias("_worst"),
            F.sum("_total").alias("_total"),
            F.sum("_graded").alias("_graded"),
        )
    )


def score_summary(db: School, requests: DataFrame, require_identity: bool = False) -> DataFrame:
    """Answer score-summary requests (seq, stu_id, id_card).

    Count and credits use the student's score rows whose course exists and
    are reported only for a verified id card; best, worst and mean use all
    the student's non-NULL scores regardless of the card, unless
    ``require_identity`` withholds them too.
    """
    per_student = student_score_totals(rows_for(db.exam_score, requests, "stu_id"), db.course)
    ident = _identity(db.student, requests, "stu_id")
    req = requests.select("seq", "stu_id", "id_card")
    answered = req.join(ident, ["stu_id", "id_card"], "left").join(per_student, "stu_id", "left")
    verified = F.coalesce(F.col("verified"), F.lit(False))
    shown = verified if require_identity else F.lit(True)
    return answered.select(
        "seq",
        "stu_id",
        verified.alias("verified"),
        F.when(verified, F.coalesce(F.col("_courses"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("total_courses"),
        F.when(shown, half_up_int(F.col("_best"))).alias("best_score"),
        F.when(shown, half_up_int(F.col("_worst"))).alias("worst_score"),
        F.when(shown, mean_half_up(F.col("_total"), F.col("_graded"))).alias("average_score"),
        F.when(verified, F.col("_credits")).cast("long").alias("total_credits"),
    )


SCORE_SUMMARY_SQL = """
WITH r AS (SELECT seq, person_id AS stu_id, id_card FROM inquiries WHERE routine = 'score_summary'),
v AS (SELECT r.seq, EXISTS (SELECT 1 FROM student s WHERE s.stu_id = r.stu_id AND s.id_card = r.id_card) AS verified FROM r),
k AS (SELECT e.stu_id, count(DISTINCT e.course_id) AS n, sum(c.class_hours) AS credits
      FROM exam_score e JOIN course c ON c.course_id = e.course_id GROUP BY e.stu_id),
a AS (SELECT stu_id, max(score) AS best, min(score) AS worst,
             sum(CAST(score * 2 AS BIGINT)) AS s2, count(score) AS n FROM exam_score GROUP BY stu_id)
SELECT r.seq, r.stu_id, v.verified,
       CAST(CASE WHEN v.verified THEN coalesce(k.n, 0) ELSE 0 END AS INTEGER) AS total_courses,
       CAST(round(a.best) AS INTEGER) AS best_score, CAST(round(a.worst) AS INTEGER) AS worst_score,
       CASE WHEN a.n > 0 THEN CAST(sign(a.s2) * ((100 * abs(a.s2) + a.n) // (2 * a.n)) AS DECIMAL(18,0)) * 0.01 END AS average_score,
       CAST(CASE WHEN v.verified THEN k.credits END AS BIGINT) AS total_credits
FROM r JOIN v ON v.seq = r.seq LEFT JOIN k ON k.stu_id = r.stu_id LEFT JOIN a ON a.stu_id = r.stu_id
"""


def class_score(db: School, requests: DataFrame) -> DataFrame:
    """Answer requests (seq, stu_id, id_card, class_id) for one score in a section's course.

    The score is the one distinct non-NULL score among the matching rows,
    rounded half up; the id card is reported but does not gate the score.
    """
    links = db.class_section.select("class_id", "course_id").distinct().join(
        db.course.select("course_id").distinct(), "course_id", "left_semi"
    )
    known = db.student.select("stu_id").distinct()
    req = requests.select("seq", "stu_id", "id_card", "class_id")
    matched = (
        req.select("seq", "stu_id", "class_id")
        .join(known, "stu_id", "left_semi")
        .join(links, "class_id")
        .join(db.exam_score.select("stu_id", "course_id", "score"), ["stu_id", "course_id"])
        .groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.min("score").alias("_lo"),
            F.max("score").alias("_hi"),
        )
    )
    ident = _identity(db.student, requests, "stu_id")
    answered = req.join(matched, "seq", "left").join(ident, ["stu_id", "id_card"], "left")
    return answered.select(
        "seq",
        "stu_id",
        "class_id",
        F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
        F.when(F.col("_lo") == F.col("_hi"), half_up_int(F.col("_lo"))).alias("score"),
        F.coalesce(F.col("verified"), F.lit(False)).alias("verified"),
    )


CLASS_SCORE_SQL = """
WITH r AS (SELECT seq, person_id AS stu_id, id_card, class_id FROM inquiries WHERE routine = 'class_score'),
l AS (SELECT DISTINCT s.class_id, s.course_id FROM class_section s WHERE s.course_id IN (SELECT course_id FROM course)),
m AS (SELECT r.seq, count(*) AS matches, min(e.score) AS lo, max(e.score) AS hi
      FROM r JOIN l ON l.class_id = r.class_id
      JOIN exam_score e ON e.stu_id = r.stu_id AND e.course_id = l.course_id
      WHERE r.stu_id IN (SELECT stu_id FROM student)
      GROUP BY r.seq)
SELECT r.seq, r.stu_id, r.class_id, coalesce(m.matches, 0) AS matches,
       CASE WHEN m.lo = m.hi THEN CAST(round(m.lo) AS INTEGER) END AS score,
       EXISTS (SELECT 1 FROM student s WHERE s.stu_id = r.stu_id AND s.id_card = r.id_card) AS verified
FROM r LEFT JOIN m ON m.seq = r.seq
"""


def class_exam_stats(db: School, requests: DataFrame) -> DataFrame:
    """Answer teachers' requests (seq, emp_id, id_card, class_id) for section exam statistics.

    Valid when the employee's id card matches and the section is theirs;
    the statistics cover every existing course the section's rows name.
    """
    ident = _identity(db.employee, requests, "emp_id")
    req = requests.select("seq", "emp_id", "id_card", "class_id")
    valid = req.join(ident, ["emp_id", "id_card"], "left_semi")
    owned = db.class_section.select(
        "class_id", F.col("teacher_id").alias("emp_id"), "course_id"
    ).distinct().join(db.course.select("course_id").distinct(), "course_id", "left_semi")
    stats = course_score_stats(db.exam_score)
    per_request = (
        valid.join(owned, ["class_id", "emp_id"])
        .join(stats, "course_id")
        .groupBy("seq")
        .agg(
            F.sum("total").alias("total"),
            F.sum("n_graded").alias("n_graded"),
            *[F.sum(name).alias(name) for name, _, _ in BANDS],
        )
    )
    answered = req.join(per_request, "seq", "left")
    return answered.select(
        "seq",
        "emp_id",
        "class_id",
        mean_half_up(F.col("total"), F.col("n_graded")).alias("average_score"),
        *_band_columns(),
    )


CLASS_EXAM_STATS_SQL = """
WITH r AS (SELECT seq, person_id AS emp_id, id_card, class_id FROM inquiries WHERE routine = 'exam_stats'),
v AS (SELECT * FROM r WHERE EXISTS (SELECT 1 FROM employee e WHERE e.emp_id = r.emp_id AND e.id_card = r.id_card)),
o AS (SELECT DISTINCT class_id, teacher_id, course_id FROM class_section WHERE course_id IN (SELECT course_id FROM course)),
m AS (SELECT v.seq, sum(CAST(e.score * 2 AS BIGINT)) AS s2, count(e.score) AS n,
             count(*) FILTER (WHERE e.score >= 90) AS n_90_up,
             count(*) FILTER (WHERE e.score >= 70 AND e.score < 90) AS n_70_90,
             count(*) FILTER (WHERE e.score >= 60 AND e.score < 70) AS n_60_70,
             count(*) FILTER (WHERE e.score < 60) AS n_below_60
      FROM v JOIN o ON o.class_id = v.class_id AND o.teacher_id = v.emp_id
      JOIN exam_score e ON e.course_id = o.course_id GROUP BY v.seq)
SELECT r.seq, r.emp_id, r.class_id,
       CASE WHEN m.n > 0 THEN CAST(sign(m.s2) * ((100 * abs(m.s2) + m.n) // (2 * m.n)) AS DECIMAL(18,0)) * 0.01 END AS average_score,
       coalesce(m.n_90_up, 0) AS n_90_up, coalesce(m.n_70_90, 0) AS n_70_90,
       coalesce(m.n_60_70, 0) AS n_60_70, coalesce(m.n_below_60, 0) AS n_below_60
FROM r LEFT JOIN m ON m.seq = r.seq
"""


def credits_passed(db: School, pass_mark: float = PASS_MARK) -> DataFrame:
    """Per distinct student: courses and credit hours taken and passed, each course once."""
    taken = db.exam_score.groupBy("stu_id", "course_id").agg(
        F.coalesce(F.max(F.col("score") >= pass_mark), F.lit(False)).alias("_passed")
    )
    hours = db.course.select("course_id", F.coalesce("class_hours", F.lit(0)).alias("_hours"))
    per_student = (
        taken.join(hours, "course_id")
        .groupBy("stu_id")
        .agg(
            F.count(F.lit(1)).alias("n_courses"),
            F.sum("_hours").alias("credits_all"),
            F.count_if("_passed").alias("n_passed"),
            F.sum(F.when(F.col("_passed"), F.col("_hours")).otherwise(F.lit(0))).alias("credits_passed"),
        )
    )
    students = db.student.select("stu_id").distinct()
    return students.join(per_student, "stu_id", "left").select(
        "stu_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_courses", "credits_all", "n_passed", "credits_passed")],
    )


CREDITS_PASSED_SQL = """
WITH t AS (SELECT stu_id, course_id, coalesce(max(score) >= 60, false) AS passed FROM exam_score GROUP BY stu_id, course_id),
p AS (SELECT t.stu_id, count(*) AS n_courses, sum(coalesce(c.class_hours, 0)) AS credits_all,
             count(*) FILTER (WHERE t.passed) AS n_passed,
             sum(CASE WHEN t.passed THEN coalesce(c.class_hours, 0) ELSE 0 END) AS credits_passed
      FROM t JOIN course c ON c.course_id = t.course_id GROUP BY t.stu_id)
SELECT s.stu_id, CAST(coalesce(p.n_courses, 0) AS BIGINT) AS n_courses,
       CAST(coalesce(p.credits_all, 0) AS BIGINT) AS credits_all,
       CAST(coalesce(p.n_passed, 0) AS BIGINT) AS n_passed,
       CAST(coalesce(p.credits_passed, 0) AS BIGINT) AS credits_passed
FROM (SELECT DISTINCT stu_id FROM student) s LEFT JOIN p ON p.stu_id = s.stu_id
"""


def top_students_per_course(db: School, top: int = 3) -> DataFrame:
    """Students ranked within each course by best score; rank = 1 + number strictly better.

    The per-course ordering runs over distinct (course, best score) values
    with their student counts, so a course taken by everyone costs one row
    per distinct score, not one per student.
    """
    best = db.exam_score.groupBy("course_id", "stu_id").agg(F.max("score").alias("best_score")).filter(
        F.col("best_score").isNotNull()
    )
    values = best.groupBy("course_id", "best_score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("course_id").orderBy(F.desc("best_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = values.withColumn(
        "rank", (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int")
    ).filter(F.col("rank") <= top)
    return best.join(ranked.select("course_id", "best_score", "rank"), ["course_id", "best_score"]).select(
        "course_id", "stu_id", "best_score", "rank"
    )


TOP_STUDENTS_PER_COURSE_SQL = """
WITH b AS (SELECT course_id, stu_id, max(score) AS best_score FROM exam_score GROUP BY course_id, stu_id HAVING max(score) IS NOT NULL)
SELECT course_id, stu_id, best_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY course_id ORDER BY best_score DESC) AS rank FROM b) x
WHERE rank <= 3
"""


def student_average_ranking(db: School) -> DataFrame:
    """Rank graded students by mean score; rank = 1 + number with a strictly higher mean.

    Means are exact decimals (sum / count at high scale), so equal fractions
    tie.  Ranks come from a prefix sum over distinct means in one global
    order, computed in parallel over range partitions.
    """
    per_student = db.exam_score.groupBy("stu_id").agg(
        F.count("score").alias("n_scores"),
        F.avg("score").alias("avg_score"),
        F.sum(exact(F.col("score"))).alias("_total"),
    ).filter(F.col("n_scores") > 0)
    per_student = per_student.withColumn(
        "_mean", F.col("_total") / F.col("n_scores").cast("decimal(20,0)")
    )
    means = per_student.groupBy("_mean").agg(F.count(F.lit(1)).alias("_n"))
    means = means.withColumn("_neg", -F.col("_mean"))
    ranked = global_prefix_sum(means, ["_neg"], "_n", "_higher").select(
        "_mean", (F.col("_higher") + 1).cast("long").alias("rank")
    )
    return per_student.join(ranked, "_mean").select("stu_id", "n_scores", "avg_score", "rank")


STUDENT_AVERAGE_RANKING_SQL = """
WITH a AS (SELECT stu_id, count(score) AS n_scores, avg(score) AS avg_score,
                  sum(CAST(score * 2 AS BIGINT)) AS s2 FROM exam_score GROUP BY stu_id HAVING count(score) > 0)
SELECT stu_id, n_scores, avg_score,
       rank() OVER (ORDER BY CAST(s2 AS DOUBLE) / n_scores DESC) AS rank
FROM a
"""
