"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches map-side, so a course or section holding a large share of rows is
summarised in parallel.  Heavy hitters use a Misra-Gries summary
(``DataFrame.stat.freqItems``), whose candidate list is bounded by
1/support, then count those candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.numbers import utc_day

# Relative standard deviation of the distinct-count sketch; the stated
# error bound (5% or 2) is five standard deviations wide.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_students_per_course(exam_score: DataFrame) -> DataFrame:
    """Estimated number of students per course.

    A sketch takes 13 KB, so scores are first brought into the order of their courses: a
    task then holds the sketches of few courses, not of all, and a large course still
    spans several tasks.
    """
    pairs = exam_score.select("course_id", "stu_id").repartitionByRange("course_id", "stu_id")
    return pairs.groupBy("course_id").agg(
        F.approx_count_distinct("stu_id", DISTINCT_RSD).cast("double").alias("est_students")
    )


def approx_score_quantiles(exam_score: DataFrame) -> DataFrame:
    graded = exam_score.filter(F.col("score").isNotNull())
    return (
        graded.groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("n_graded"),
            F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .select("course_id", "n_graded", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_daily_active_inquirers(inquiries: DataFrame) -> DataFrame:
    return inquiries.groupBy(utc_day(F.col("called_at")).alias("day"), "routine").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.approx_count_distinct("person_id", DISTINCT_RSD).cast("double").alias("est_persons"),
    )


def heavy_sections_approx(class_requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Sections drawing at least ``share`` of all enrolment requests, with their share.

    Candidates come from a Misra-Gries summary at half the support (no
    section above ``share`` can be missed); their shares are then counted
    exactly against the total, and those below 0.95 x ``share`` are dropped.
    """
    asked = class_requests.filter((F.col("action") == "enroll") & F.col("class_id").isNotNull()).select("class_id")
    support = share / 2
    candidates = asked.stat.freqItems(["class_id"], support).select(
        F.explode("class_id_freqItems").alias("class_id")
    )
    total = asked.count()
    # At most 1/support candidates, so the broadcast side has a fixed bound.
    counted = (
        asked.join(F.broadcast(candidates), "class_id", "left_semi")
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        counted.select("class_id", (F.col("_n") / F.lit(max(total, 1))).alias("est_share"))
        .filter(F.col("est_share") >= share * 0.95)
    )
