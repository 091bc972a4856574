"""Ingest, snapshots, legacy import, key updates and idempotent runs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campusflow.operators import integrity
from campusflow.plans import payroll as payroll_jobs
from campusflow.sources import ingest, legacy, snapshot
from campusflow.sources.schema import SCHOOL_TABLES
from campusflow.sources.snapshot import list_dirs
from campusflow.sources.tables import load_school

from tests.conftest import data_dir
from tests.seed import seed_school


def test_ingest_splits_every_row_once(spark):
    loc = data_dir("odd")
    target = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/out"
    counts = {r["table_name"]: r for r in ingest.ingest_school_tables(spark, loc, target).collect()}
    db = load_school(spark, loc)
    bad_rows = {
        t: db.table(t).filter(~integrity.row_is_valid(t)).count() for t in SCHOOL_TABLES
    }
    for t in SCHOOL_TABLES:
        total = db.table(t).count()
        assert counts[t]["rows_read"] == total
        assert counts[t]["rows_quarantined"] == bad_rows[t]
        assert counts[t]["rows_kept"] + counts[t]["rows_quarantined"] == total
        kept = spark.read.parquet(f"{target}/{t}")
        assert kept.schema == db.table(t).schema
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.filter(F.size("failed_rules") == 0).count() == 0


def _copy_tables(src: str, dst: str, skip: str | None = None, retype: str | None = None) -> None:
    for t in SCHOOL_TABLES:
        if t == skip:
            continue
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        if t == retype:
            table = table.set_column(
                table.schema.get_field_index("capacity"), "capacity", table.column("capacity").cast(pa.string())
            )
        pq.write_table(table, os.path.join(dst, f"{t}.parquet"))


def test_ingest_fails_on_missing_table(spark):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _copy_tables(data_dir("odd"), src, skip="salary")
    with pytest.raises(FileNotFoundError):
        ingest.ingest_school_tables(spark, src, src + "/out")


def test_ingest_fails_on_type_change(spark):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _copy_tables(data_dir("odd"), src, retype="dormitory")
    with pytest.raises(ValueError, match="capacity"):
        ingest.ingest_school_tables(spark, src, src + "/out")


def test_snapshot_round_trip_and_refusal(spark):
    db = load_school(spark, data_dir("odd"))
    where = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    result = {r["table_name"]: r["row_count"] for r in snapshot.publish_snapshot(spark, dict(db.items()), where, "v1").collect()}
    assert result == {t: db.table(t).count() for t in SCHOOL_TABLES}
    assert snapshot.published_versions(spark, where) == ["v1"]
    for t in SCHOOL_TABLES:
        back = snapshot.read_version(spark, where, "v1", t)
        assert back.exceptAll(db.table(t)).count() == 0 and db.table(t).exceptAll(back).count() == 0
    with pytest.raises(FileExistsError):
        snapshot.publish_snapshot(spark, dict(db.items()), where, "v1")
    # A folder without a completion marker is not a readable version.
    db.course.write.parquet(f"{where}/v2/course")
    assert snapshot.published_versions(spark, where) == ["v1"]
    with pytest.raises(FileNotFoundError):
        snapshot.read_version(spark, where, "v2", "course")


def test_legacy_layout(spark):
    course4 = spark.createDataFrame(
        [
            ("C0001", "TC-2016-001", "计算机导论", 48),
            ("C0002", "TC-2016-002", "高数", 64),
            ("C0003", "TC-2016-002", "英语", 48),
            ("C0004", None, "体育", 32),
        ],
        "course_id string, class_id string, course_name string, class_hours int",
    )
    class8 = spark.createDataFrame(
        [("TC-2016-001", "T0001", "2016-01", None, None, "101", 60, None)] * 2
        + [("TC-2016-002", "T0002", "2016-01", None, None, "102", 50, None), ("TC-2016-009", "T0002", None, None, None, None, None, None)],
        "class_id string, teacher_id string, semester string, start_time string, end_time string, room string, headcount int, evaluation string",
    )
    report, course, sections = legacy.import_legacy_layout(course4, class8)
    got = sorted((r["class_id"], r["course_id"], r["link_status"]) for r in report.collect())
    assert got == [
        ("TC-2016-001", "C0001", "OK"),
        ("TC-2016-001", "C0001", "OK"),
        ("TC-2016-002", None, "REPEATED"),
        ("TC-2016-009", None, "MISSING"),
    ]
    assert course.count() == 4 and "class_id" not in course.columns
    assert sections.count() == 2 and sections.columns[-1] == "course_id"


def test_restrict_key_update(spark):
    db = seed_school(spark, course=[("C0001", "计算机导论", 48), ("C0002", "高数", 64), ("C0003", "英语", 48), ("C0009", "空", 8), ("C0010", "空", 8)])
    changes = spark.createDataFrame(
        [(1, "C0001", "X1"), (2, "C0009", "C0002"), (3, "C0009", "N9"), (4, "C0010", "N9"), (5, "nope", "N5"), (6, "C0009", "N8")],
        "seq long, old_key string, new_key string",
    )
    outcomes, table = integrity.restrict_key_update(db, "course", changes)
    assert {r["seq"]: r["status"] for r in outcomes.collect()} == {
        1: "REFERENCED", 2: "KEY_TAKEN", 3: "UPDATED", 4: "KEY_TAKEN", 5: "UNKNOWN_KEY", 6: "DEFERRED"
    }
    assert sorted(r["course_id"] for r in table.collect()) == ["C0001", "C0002", "C0003", "C0010", "N9"]


def test_purge_keeps_referenced_courses(spark):
    db = seed_school(spark, course=[("C0001", "计算机导论", 48), ("C0002", "高数", 64), ("C0003", "英语", 48), ("C0009", "空", 8)])
    decisions, kept = integrity.purge_unused_courses(db)
    assert {r["course_id"]: r["status"] for r in decisions.collect()} == {
        "C0001": "REFERENCED", "C0002": "REFERENCED", "C0003": "REFERENCED", "C0009": "DELETED"
    }
    assert sorted(r["course_id"] for r in kept.collect()) == ["C0001", "C0002", "C0003"]


def test_monthly_payroll_run_rerun_keeps_one_copy(spark):
    loc = data_dir("odd")
    first = payroll_jobs.monthly_payroll_run(spark, loc).count()
    second = payroll_jobs.monthly_payroll_run(spark, loc).count()
    assert first == second == load_school(spark, loc).employee.count()


def _written(spark, outcomes) -> dict:
    """The tables a job wrote beside its outcomes, read as the plain Parquet folders they are."""
    path = outcomes.inputFiles()[0]
    folder = path[: path.index("/outcomes/")]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in list_dirs(spark, folder)}


def test_transition_jobs_write_readable_tables(spark):
    from campusflow.plans import transitions

    loc = data_dir("odd")
    db = load_school(spark, loc)
    outcomes = transitions.enroll(spark, loc)
    enrolled = outcomes.filter(F.col("status") == "ENROLLED").count()
    tables = _written(spark, outcomes)
    assert tables["exam_score"].count() == db.exam_score.count() + enrolled
    before = db.class_section.agg(F.sum("headcount")).first()[0]
    raised = (
        outcomes.filter(F.col("status") == "ENROLLED")
        .join(db.class_section.filter(F.col("headcount").isNotNull()), "class_id")
        .count()
    )
    assert tables["class_section"].agg(F.sum("headcount")).first()[0] == before + raised
    outcomes = transitions.admit_students(spark, loc)
    admitted = outcomes.filter(F.col("status") == "ADMITTED").count()
    tables = _written(spark, outcomes)
    assert tables["student"].count() == db.student.count() + admitted


def _bag(df):
    out: dict = {}
    for r in df.collect():
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out
