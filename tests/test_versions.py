"""Differences between versions: the first plus the differences is the second."""

from __future__ import annotations

from collections import Counter

from campusflow.operators import integrity
from campusflow.operators.versions import row_changes
from campusflow.plans.integrity import version_changes
from campusflow.sources.snapshot import publish
from campusflow.sources.tables import load_school
from campusflow.workspace import run_folder
from tests.conftest import data_dir


def test_changes_turn_one_table_into_the_other(spark):
    schema = "k string, v double"
    before = [("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", None), ("c", 2.0), (None, None)]
    after = [("a", 1.0), ("b", None), ("b", None), ("c", 3.0), ("c ", 2.0), (None, None)]
    changed = row_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    rows = Counter(before)
    for k, v, removed, added in changed:
        assert removed == 0 or added == 0
        rows[k, v] += added - removed
    assert +rows == Counter(after)


def test_published_versions(spark):
    db = load_school(spark, data_dir("odd"))
    fewer = db.with_tables(course=integrity.purge_unused_courses(db)[1], exam_score=db.exam_score.filter("score >= 60"))
    snapshots = run_folder(spark, "versions-test")
    publish(spark, snapshots, "one", dict(db.items()))
    publish(spark, snapshots, "two", dict(fewer.items()))
    assert version_changes(spark, snapshots, "one", "one").isEmpty()
    there = {tuple(r) for r in version_changes(spark, snapshots, "one", "two").collect()}
    back = {tuple(r) for r in version_changes(spark, snapshots, "two", "one").collect()}
    assert {(*k, a, r) for *k, r, a in there} == back
    want = Counter((r["course_id"], r["stu_id"]) for r in db.exam_score.filter("score is null or score < 60").collect())
    assert {(c, s): r for t, c, s, r, _ in there if t == "exam_score"} == want
    assert {t for t, *_ in there} <= {"course", "exam_score"}
