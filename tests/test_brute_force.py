"""Jobs without reference SQL, against brute-force Python over the same tables."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from campusflow.operators import housing, people, reports
from campusflow.sources.tables import load_school, scan_table

from tests.conftest import data_dir, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_duplicate_person_groups(spark, scale):
    loc = data_dir(scale)
    groups = defaultdict(set)
    for s in rows(loc, "student"):
        if s["stu_name"] is not None and s["birth_date"] is not None:
            name = "".join(c for c in unicodedata.normalize("NFKC", s["stu_name"]) if not c.isspace())
            groups[(name, s["birth_date"])].add(s["stu_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r["name"], r["birth_date"]): list(r["stu_ids"]) for r in people.duplicate_person_groups(load_school(spark, loc)).collect()}
    assert got == want


def test_available_room_counts(spark, scale):
    loc = data_dir(scale)
    sexes = defaultdict(set)
    for s in rows(loc, "student"):
        if s["sex"] is not None:
            sexes[s["stu_id"]].add(s["sex"])
    free = defaultdict(list)
    for r in rows(loc, "dormitory"):
        if r["sex_limit"] is not None and r["capacity"] is not None and r["residents"] is not None and r["residents"] < r["capacity"]:
            free[r["sex_limit"]].append((r["dorm_id"], r["capacity"] - r["residents"]))
    want = {}
    for q in rows(loc, "inquiries"):
        if q["routine"] != "rooms":
            continue
        sx = sexes.get(q["person_id"], set())
        sex = next(iter(sx)) if len(sx) == 1 else None
        rooms = free.get(sex, []) if sex else []
        want[q["seq"]] = (
            sex,
            len(rooms) if sex else None,
            sum(b for _, b in rooms) if sex else None,
            min((d for d, _ in rooms), default=None),
        )
    requests = scan_table(spark, loc, "inquiries").filter("routine = 'rooms'").withColumnRenamed("person_id", "stu_id")
    got = {
        r["seq"]: (r["sex"], r["n_rooms"], r["free_beds"], r["first_room"])
        for r in housing.available_room_counts(load_school(spark, loc), requests).collect()
    }
    assert got == want


def test_transcript_of_some_students(spark, scale):
    db = load_school(spark, data_dir(scale))
    some = db.student.select("stu_id").distinct().orderBy("stu_id").limit(20)
    named = {r["stu_id"] for r in some.collect()}
    want = sorted(map(str, (r for r in reports.transcript_scores(db).collect() if r["stu_id"] in named)))
    assert sorted(map(str, reports.transcript_scores(db, some).collect())) == want


def test_teachers_who_share_a_name_stay_apart(spark, scale):
    db = load_school(spark, data_dir(scale))
    got = reports.course_teachers(db)
    assert got.select("course_id", "teacher_id").distinct().count() == got.select("course_id", "teacher_id", "emp_name").distinct().count()
