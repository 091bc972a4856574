"""Score predictions: accuracy, and that no pair's own score plays a part."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from campusflow.operators.prediction import predict_scores
from campusflow.sources.tables import scan_table
from tests.conftest import data_dir, rows

SCHEMA = "course_id string, stu_id string, score double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_beat_the_course_mean(spark, scale):
    got = predict_scores(scan_table(spark, data_dir(scale), "exam_score")).collect()
    scores, by_course = defaultdict(list), defaultdict(list)
    for r in rows(data_dir(scale), "exam_score"):
        scores[r["course_id"], r["stu_id"]] += [r["score"]] if r["score"] is not None else []
        if r["score"] is not None and 0 <= r["score"] <= 100:
            by_course[r["course_id"]].append(r["score"])
    assert len(got) == len(scores)
    assert all(r["graded"] == bool(scores[r["course_id"], r["stu_id"]]) for r in got)
    assert all(0 <= r["predicted"] <= 100 and r["likely_fail"] == (r["predicted"] < 60) for r in got)
    ours, plain = [], []
    for r in got:
        own = set(scores[r["course_id"], r["stu_id"]])
        if len(own) == 1 and 0 <= min(own) <= 100:
            mean = math.fsum(by_course[r["course_id"]]) / len(by_course[r["course_id"]])
            ours.append((r["predicted"] - min(own)) ** 2)
            plain.append((mean - min(own)) ** 2)
    assert math.sqrt(sum(ours) / sum(plain)) <= 0.8


def test_own_score_leaves_a_prediction_as_it_was(spark):
    others = [("A", "1", 71.3), ("A", "2", 55.1), ("B", "1", 90.7), ("B", "3", 64.9), ("C", "1", None), ("B", "2", 101.0)]
    seen = set()
    for own in ([None], [0.1], [99.9, 33.3], [400.0]):
        table = spark.createDataFrame([*others, *(("A", "3", x) for x in own)], SCHEMA)
        row = predict_scores(table).filter("course_id = 'A' and stu_id = '3'").first()
        seen.add(row["predicted"])
    assert len(seen) == 1


def test_without_any_other_score(spark):
    alone = spark.createDataFrame([("A", "1", 95.0)], SCHEMA)
    assert [tuple(r) for r in predict_scores(alone).collect()] == [("A", "1", True, 60.0, False)]
    assert predict_scores(alone.limit(0)).collect() == []
