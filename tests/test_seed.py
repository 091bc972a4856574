"""Golden cases on the seed school, derived by hand from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.operators import grades, housing, integrity, payroll, reports
from campusflow.functions.pay import income_tax

from tests.seed import D, seed_school


@pytest.fixture(scope="module")
def db(spark):
    return seed_school(spark)


def test_course_average(db):
    assert reports.course_average(db).first()["avg_score"] == 87.5
    assert reports.course_average(db, course_name="no such course").first()["avg_score"] is None


def test_roster_and_views(db, spark):
    names = sorted(r["name"] for r in reports.people_roster(db).collect())
    assert names == sorted(["张三", "李四", "张老师"])
    reports.female_students(db)
    assert sorted(r["stu_name"] for r in spark.table("female_students").collect()) == ["王五", "赵六"]
    assert {r["sex"]: r["n"] for r in reports.students_by_sex(db).collect()} == {"男": 2, "女": 2}


def test_average_age(db):
    assert [r["avg_age"] for r in reports.average_age(db).collect()] == [25.0]
    assert reports.average_age(db, as_of=dt.date(2018, 6, 15)).count() == 0


def test_honor_roll(db):
    assert reports.honor_roll(db).count() == 0
    assert [r["stu_id"] for r in reports.honor_roll(db, minimum=75).collect()] == ["S160003"]


def _req(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_score_summary(spark, db):
    req = _req(
        spark,
        "seq long, stu_id string, id_card string",
        [(1, "S160001", "110101199801011111"), (2, "S160001", "wrong"), (3, "S160004", "110101199804044444")],
    )
    got = {r["seq"]: r for r in grades.score_summary(db, req).collect()}
    r1 = got[1]
    assert (r1["total_courses"], r1["best_score"], r1["worst_score"], r1["average_score"], r1["total_credits"]) == (
        3, 90, 70, Decimal("80.00"), 160
    )
    r2 = got[2]
    assert (r2["verified"], r2["total_courses"], r2["best_score"], r2["total_credits"]) == (False, 0, 90, None)
    r3 = got[3]
    assert (r3["total_courses"], r3["best_score"], r3["average_score"], r3["total_credits"]) == (0, None, None, None)


def test_class_score_ignores_card(spark, db):
    req = _req(spark, "seq long, stu_id string, id_card string, class_id string", [(1, "S160001", "any", "TC-2016-001")])
    row = grades.class_score(db, req).first()
    assert (row["score"], row["verified"], row["matches"]) == (90, False, 1)


def test_payroll_cases(spark, db):
    req = _req(
        spark,
        "seq long, emp_id string, pay_month date",
        [(1, "T0001", D(2022, 6, 1)), (2, "T0001", D(2022, 1, 1)), (3, "T0001", D(2016, 3, 1)), (4, "T0002", D(2016, 3, 1))],
    )
    got = {r["seq"]: r for r in payroll.payroll(db, req).collect()}
    assert got[1]["net"] is None and got[1]["tax"] == 0 and got[1]["is_correct"] is False
    assert got[2]["net"] is None and got[2]["is_correct"] is True
    assert (got[3]["gross"], got[3]["tax"], got[3]["net"]) == (Decimal("5820.00"), Decimal("232.00"), Decimal("5588.00"))
    assert (got[4]["gross"], got[4]["tax"], got[4]["net"]) == (Decimal("8400.00"), Decimal("490.00"), Decimal("7910.00"))


def test_payroll_reconcile(spark, db):
    req = _req(spark, "seq long, emp_id string, pay_month date", [(1, "T0001", D(2022, 1, 1)), (2, "C0001", D(2022, 1, 1))])
    got = {r["seq"]: r for r in payroll.payroll_reconcile(db, req).collect()}
    assert (got[1]["expected_net"], got[1]["recorded_net"], got[1]["status"]) == (Decimal("1500.00"), Decimal("9000.00"), "MISMATCH")
    assert (got[2]["expected_net"], got[2]["status"]) == (Decimal("3000.00"), "MISSING")


@pytest.mark.parametrize(
    "gross,tax",
    [("3499", "0"), ("3500", "0"), ("4999", "44.97"), ("5000", "150"), ("13500", "1000"), (None, "0")],
)
def test_tax_brackets(spark, gross, tax):
    df = spark.createDataFrame([(None if gross is None else Decimal(gross),)], "gross decimal(18,2)")
    assert df.select(income_tax(F.col("gross")).alias("t")).first()["t"] == Decimal(tax)


def test_class_exam_stats(spark, db):
    req = _req(
        spark,
        "seq long, emp_id string, id_card string, class_id string",
        [(1, "T0001", "110101198001011111", "TC-2016-001"), (2, "T0001", "wrong", "TC-2016-001"), (3, "T0002", "110101198002022222", "TC-2016-001")],
    )
    got = {r["seq"]: r for r in grades.class_exam_stats(db, req).collect()}
    assert (got[1]["average_score"], got[1]["n_90_up"], got[1]["n_70_90"], got[1]["n_60_70"], got[1]["n_below_60"]) == (
        Decimal("90.00"), 2, 1, 0, 0
    )
    for k in (2, 3):
        assert (got[k]["average_score"], got[k]["n_90_up"], got[k]["n_below_60"]) == (None, 0, 0)


def test_score_bands_edges(spark):
    scores = [59.5, 60.0, 69.5, 70.0, 88.5, 89.5, 90.0, None]
    db = seed_school(spark, exam_score=[("C0001", f"S{i}", s) for i, s in enumerate(scores)])
    row = [r for r in grades.all_section_exam_stats(db).collect() if r["class_id"] == "TC-2016-001"][0]
    assert (row["n_90_up"], row["n_70_90"], row["n_60_70"], row["n_below_60"]) == (1, 3, 2, 1)
    # (59.5 + 60 + 69.5 + 70 + 88.5 + 89.5 + 90) / 7 = 75.285714... -> 75.29
    assert row["average_score"] == Decimal("75.29")


def test_rooms_and_assignment(spark, db):
    req = _req(spark, "seq long, stu_id string", [(1, "S160001")])
    counts = housing.available_room_counts(db, req).first()
    assert (counts["n_rooms"], counts["first_room"]) == (1, "11-101")
    req = _req(spark, "seq long, stu_id string, dorm_id string", [(1, "S160001", "11-101")])
    outcomes, _, _ = housing.assign_dormitory(db, req)
    assert outcomes.first()["status"] == "ALREADY_HERE"


def _new_students(spark, n):
    rows = [(i, None, f"S9{i:05d}", f"新{i}", "男", D(2000, 1, 1), None, "11-101") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "seq long, admitted_at timestamp, stu_id string, stu_name string, sex string, birth_date date, id_card string, dorm_id string")


def test_admit_students_uncapped_and_capped(spark, db):
    admissions = _new_students(spark, 3)
    outcomes, students, rooms = housing.admit_students(db, admissions)
    assert {r["status"] for r in outcomes.collect()} == {"ADMITTED"}
    assert {r["dorm_id"]: r["residents"] for r in rooms.collect()}["11-101"] == 7
    assert students.count() == 7
    outcomes, _, rooms = housing.admit_students(db, admissions, capped=True)
    assert [r["status"] for r in outcomes.orderBy("seq").collect()] == ["ADMITTED", "ADMITTED", "FULL"]
    assert {r["dorm_id"]: r["residents"] for r in rooms.collect()}["11-101"] == 6


def test_integrity_on_seed(db):
    assert integrity.check_columns(db).count() == 0
    assert integrity.check_primary_keys(db).count() == 0
    got = sorted((r["constraint_name"], r["missing_key"], r["n"]) for r in integrity.check_foreign_keys(db).collect())
    assert got == [("FK_offer", "T0003", 1), ("FK_pay", "T0003", 1)]


def test_column_rules_catch_bad_rows(spark):
    db = seed_school(
        spark,
        course=[("C0001", "计算机导论", 48), (None, "x" * 21, -1), ("C0002", "高数 ", None)],
        exam_score=[("C0001", "S160001", 101.0), ("C0001", None, None)],
    )
    got = sorted(
        (r["table_name"], r["key_1"], r["column_name"], r["rule"])
        for r in integrity.check_columns(db).collect()
        if r["table_name"] in ("course", "exam_score")
    )
    assert got == [
        ("course", None, "class_hours", "out_of_range"),
        ("course", None, "course_id", "not_null"),
        ("course", None, "course_name", "too_long"),
        ("exam_score", "C0001", "score", "out_of_range"),
        ("exam_score", "C0001", "stu_id", "not_null"),
    ]


def test_empty_tables(spark):
    db = seed_school(spark, exam_score=[], salary=[])
    assert grades.grade_distribution(db).count() == 0
    assert reports.course_average(db).first()["avg_score"] is None
    assert payroll.monthly_payroll_totals(db).count() == 0


def test_id_card_reasons(spark):
    from campusflow.functions.idcard import id_card_problem

    # Made-up id cards for the test: one valid, then one per failing test.
    cards = [
        ("11010519491231002X", D(1949, 12, 31), None),
        ("1101051949123100", D(1949, 12, 31), "LENGTH"),
        ("11010519491231002x", D(1949, 12, 31), "FORMAT"),
        ("11010519491231ab2X", None, "FORMAT"),
        ("110105194912310021", D(1949, 12, 31), "CHECKSUM"),
        ("11010519491231002X", D(1950, 1, 1), "BIRTH_DATE"),
        ("11010519491231002X ", None, "LENGTH"),
    ]
    df = spark.createDataFrame([(c, b) for c, b, _ in cards], "card string, birth date")
    got = [r["reason"] for r in df.select(id_card_problem(F.col("card"), F.col("birth")).alias("reason")).collect()]
    assert got == [reason for _, _, reason in cards]
