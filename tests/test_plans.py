"""Plan shape: work stays in the JVM, no job pairs every row with every row,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from campusflow.operators import timetable
from campusflow.plans import integrity, payroll, reports, transitions

from tests.conftest import data_dir

JOBS = {
    "course_average": reports.course_average,
    "score_summary": reports.score_summary,
    "class_exam_stats": reports.class_exam_stats,
    "all_section_exam_stats": reports.all_section_exam_stats,
    "payroll": payroll.payroll,
    "payroll_audit_all": payroll.payroll_audit_all,
    "transcript_scores": reports.transcript_scores,
    "top_students_per_course": reports.top_students_per_course,
    "available_room_counts": transitions.available_room_counts,
    "integrity_summary": integrity.integrity_summary,
    "dorm_occupancy_audit": transitions.dorm_occupancy_audit,
    "id_card_validation": reports.id_card_validation,
    "section_demand": reports.section_demand,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_filters_and_pruning_reach_the_scan(spark):
    plan = reports.course_average(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(course_name,计算机导论)" in plan
    assert "EqualTo(sex,男)" in plan
    assert "ReadSchema: struct<stu_id:string,sex:string>" in plan


def test_requests_filtered_at_scan(spark):
    plan = _plan(payroll.payroll(spark, data_dir("sf0.01")))
    assert "EqualTo(routine,payroll)" in plan


def _scores_narrowed_first(plan: str) -> bool:
    """True if every scan of the scores meets a semi-join before a shuffle.

    Reads the tree upwards from each scan: a line's parent is the nearest
    earlier line that is indented less.
    """
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "exam_score.parquet" in line]
    for at in scans:
        while "LeftSemi" not in lines[at]:
            if " hashpartitioning(" in lines[at] or "Exchange hash" in lines[at] or at == 0:
                return False
            at = max((i for i in range(at) if depth[i] < depth[at]), default=0)
    return bool(scans)


def test_nothing_is_shuffled_by_sex(spark):
    plan = _plan(transitions.available_room_counts(spark, data_dir("sf0.01")))
    assert "hashpartitioning(sex#" not in plan


def _window_partitions(plan: str) -> list[str]:
    import re

    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)


def test_timetable_clashes_send_no_table_whole_to_every_machine(spark):
    sections = spark.createDataFrame(
        [("a", "t", "2023-01", "周一8:00-10:00", "周三8:00-10:00", "101"), ("b", "t", "2023-01", "周一9:00-11:00", "周五8:00-10:00", "101")],
        "class_id string, teacher_id string, semester string, start_time string, end_time string, room string",
    )
    seats = spark.createDataFrame([("a", "s"), ("b", "s"), ("b", "u")], "class_id string, stu_id string")
    clashes = timetable.timetable_clashes(sections, seats)
    assert sorted(map(tuple, clashes.collect())) == [("a", 1, 1, 1), ("b", 1, 1, 1)]
    assert "Broadcast" not in _plan(clashes)
