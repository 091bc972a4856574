"""Predicting scores from the other scores of the course and of the student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS_MARK = 60


def predict_scores(
    exam_score: DataFrame, *, course_weight: float = 5.0, student_weight: float = 1.0, pass_mark: float = PASS_MARK
) -> DataFrame:
    """The expected score of every enrolment: course_id, stu_id, graded, predicted, likely_fail.

    The course's mean score, plus how far the student's scores lie above the means of
    their courses.  Both leave out the scores of the pair itself, so graded pairs show how
    good the predictions are.  ``course_weight`` and ``student_weight`` say how many scores
    the mean of all courses, and an average student, count for; they steady courses and
    students with few scores.  Scores outside 0 to 100 are passed over.  Where there is no
    other score at all, ``pass_mark`` is predicted.

    Sums are decimals, so taking a pair's own scores out again leaves no trace of them.
    """
    score = F.when(F.col("score").between(0, 100), F.col("score").cast("decimal(9,6)"))
    none = F.lit(0).cast("decimal(19,6)")
    pairs = exam_score.groupBy("course_id", "stu_id").agg(
        (F.count("score") > 0).alias("graded"), F.coalesce(F.sum(score), none).alias("own"), F.count(score).alias("n")
    )
    courses = pairs.groupBy("course_id").agg(F.sum("own").alias("course_sum"), F.sum("n").alias("course_n"))
    everything = courses.agg(F.sum("course_sum").alias("total"), F.sum("course_n").alias("n")).first()
    total = F.lit(everything["total"] or 0).cast("decimal(38,6)")
    count = F.lit(everything["n"] or 0)

    mean = F.coalesce((F.col("course_sum") / F.nullif("course_n", F.lit(0))).cast("decimal(9,6)"), none)
    above = (F.col("own") - F.col("n") * mean).cast("decimal(28,6)")
    scored = pairs.join(courses, "course_id").withColumn("above", above)
    students = scored.groupBy("stu_id").agg(F.sum("above").alias("student_above"), F.sum("n").alias("student_n"))

    def double(value: Column) -> Column:
        return value.cast("double")

    usual = F.coalesce(double(total - F.col("own")) / F.nullif(count - F.col("n"), F.lit(0)), F.lit(float(pass_mark)))
    course = (double(F.col("course_sum") - F.col("own")) + course_weight * usual) / (F.col("course_n") - F.col("n") + course_weight)
    student = double(F.col("student_above") - F.col("above")) / (F.col("student_n") - F.col("n") + student_weight)
    predicted = F.greatest(F.lit(0.0), F.least(F.lit(100.0), course + student))
    return (
        scored.join(students, "stu_id")
        .select("course_id", "stu_id", "graded", predicted.alias("predicted"))
        .withColumn("likely_fail", F.col("predicted") < pass_mark)
    )
