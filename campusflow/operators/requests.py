"""Analytics over the portal's request logs: lateness, retries and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.numbers import seconds_between, utc_day
from campusflow.operators.ordering import prior_max

IDENTICAL = ("action", "stu_id", "class_id", "from_class_id")


def late_requests(requests: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Requests whose client time is more than ``threshold_seconds`` before that of an
    earlier arrival: lateness = latest earlier requested_at minus own."""
    staged = requests.select("seq", "requested_at").withColumn("_ts", F.unix_micros("requested_at"))
    with_max = prior_max(staged, [], F.col("_ts"), "_latest_before")
    lateness = (F.col("_latest_before") - F.col("_ts")) / F.lit(1_000_000.0)
    return with_max.select("seq", "requested_at", lateness.alias("lateness_seconds")).filter(
        F.col("lateness_seconds") > threshold_seconds
    )


LATE_REQUESTS_SQL = """
SELECT seq, requested_at, lateness_seconds FROM (
  SELECT seq, requested_at,
         (epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(requested_at)) / 1000000.0 AS lateness_seconds
  FROM class_requests) x
WHERE lateness_seconds > 60
"""


def retried_requests(requests: DataFrame, window_seconds: float = 600) -> DataFrame:
    """Rows repeating the previous identical request within ``window_seconds`` either way.

    Identical means equal action, stu_id, class_id and from_class_id, NULL
    matching NULL.  The previous identical row is found with a skew-safe
    running max of seq per content, so one endlessly retried request does
    not gather into one task.
    """
    staged = requests.select("seq", "requested_at", *IDENTICAL)
    with_prev = prior_max(staged, list(IDENTICAL), F.col("seq"), "prev_seq")
    prev = requests.select(F.col("seq").alias("prev_seq"), F.col("requested_at").alias("_prev_at"))
    joined = with_prev.filter(F.col("prev_seq").isNotNull()).join(prev, "prev_seq")
    gap = seconds_between(F.col("requested_at"), F.col("_prev_at"))
    return joined.select("seq", "prev_seq", gap.alias("gap_seconds")).filter(
        F.abs(F.col("gap_seconds")) <= window_seconds
    )


RETRIED_REQUESTS_SQL = """
SELECT seq, prev_seq, gap_seconds FROM (
  SELECT r.seq, r.prev_seq, (epoch_us(r.requested_at) - epoch_us(p.requested_at)) / 1000000.0 AS gap_seconds
  FROM (SELECT seq, requested_at,
               lag(seq) OVER (PARTITION BY action, stu_id, class_id, from_class_id ORDER BY seq) AS prev_seq
        FROM class_requests) r
  JOIN class_requests p ON p.seq = r.prev_seq) x
WHERE abs(gap_seconds) <= 600
"""


def inquiry_window_counts(inquiries: DataFrame) -> DataFrame:
    """Calls per routine in tumbling UTC hours of client time (batch form of the stream job)."""
    return (
        inquiries.groupBy(F.window("called_at", "1 hour"), "routine")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "routine", "n")
    )


INQUIRY_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, called_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, called_at) + INTERVAL 1 HOUR AS window_end, routine, count(*) AS n
FROM inquiries GROUP BY 1, 2, 3
"""


def section_demand_by_day(class_requests: DataFrame) -> DataFrame:
    """Enrolment requests and distinct students per (class_id, UTC day) (batch form of the stream job)."""
    asked = class_requests.filter(F.col("action") == "enroll").withColumn("day", utc_day(F.col("requested_at")))
    per_student = asked.groupBy("class_id", "day", "stu_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_student.groupBy("class_id", "day").agg(
        F.sum("_n").alias("n_requests"), F.count("stu_id").alias("n_students")
    )


SECTION_DEMAND_BY_DAY_SQL = """
SELECT class_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests,
       count(DISTINCT stu_id) AS n_students
FROM class_requests WHERE action = 'enroll' GROUP BY 1, 2
"""
