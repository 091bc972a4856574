"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from campusflow.operators import approx
from campusflow.functions.numbers import utc_day
from campusflow.sources.tables import scan_table
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loc(request):
    return data_dir(request.param)


def test_distinct_students_per_course(spark, loc):
    exact = defaultdict(set)
    for e in rows(loc, "exam_score"):
        exact[e["course_id"]].add(e["stu_id"])
    got = {r["course_id"]: r["est_students"] for r in approx.approx_distinct_students_per_course(scan_table(spark, loc, "exam_score")).collect()}
    assert got.keys() == exact.keys()
    for course, ids in exact.items():
        assert abs(got[course] - len(ids)) <= max(0.05 * len(ids), 2)


def test_sketches_are_made_from_few_courses_at_a_time(spark):
    """Every part of the table names all courses; a task must still hold only some of their sketches."""
    scores = spark.range(0, 4000, 1, 8).selectExpr("concat('C', id % 100) as course_id", "concat('S', id) as stu_id")
    counted = approx.approx_distinct_students_per_course(scores)
    counts = {r["course_id"]: r["est_students"] for r in counted.collect()}
    assert len(counts) == 100 and all(abs(n - 40) <= 2 for n in counts.values())
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [course_id" in plan


def test_score_quantiles_rank_rule(spark, loc):
    scores = defaultdict(list)
    for e in rows(loc, "exam_score"):
        if e["score"] is not None:
            scores[e["course_id"]].append(e["score"])
    got = {r["course_id"]: r for r in approx.approx_score_quantiles(scan_table(spark, loc, "exam_score")).collect()}
    assert got.keys() == scores.keys()
    for course, values in scores.items():
        values.sort()
        n = len(values)
        assert got[course]["n_graded"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[course][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} is not a score of {course}"
            assert min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


def test_daily_active_inquirers(spark, loc):
    inquiries = scan_table(spark, loc, "inquiries")
    exact = defaultdict(set)
    calls = Counter()
    for r in inquiries.select(utc_day(F.col("called_at")).alias("day"), "routine", "person_id").collect():
        calls[(r["day"], r["routine"])] += 1
        if r["person_id"] is not None:
            exact[(r["day"], r["routine"])].add(r["person_id"])
    got = {(r["day"], r["routine"]): r for r in approx.approx_daily_active_inquirers(inquiries).collect()}
    assert got.keys() == calls.keys()
    for key, n in calls.items():
        assert got[key]["n_calls"] == n
        e = len(exact[key])
        assert abs(got[key]["est_persons"] - e) <= max(0.05 * e, 2)


def test_heavy_sections(spark, loc):
    asked = [r["class_id"] for r in rows(loc, "class_requests") if r["action"] == "enroll" and r["class_id"] is not None]
    share = {k: v / len(asked) for k, v in Counter(asked).items()}
    requests = scan_table(spark, loc, "class_requests").filter("action = 'enroll'")
    got = {r["class_id"]: r["est_share"] for r in approx.heavy_sections_approx(requests).collect()}
    for k, s in share.items():
        if s >= 0.01:
            assert k in got
        if s < 0.009:
            assert k not in got
    for k, est in got.items():
        assert abs(est - share[k]) <= 0.001
