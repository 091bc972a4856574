"""Rehousing: every rule is checked on the written tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from campusflow.operators.rehousing import apply_rehousing, rehouse_students
from campusflow.sources.tables import load_school
from campusflow.workspace import write_and_read, run_folder
from tests.conftest import data_dir, rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_everyone_who_can_be_housed_is(spark, scale):
    location = data_dir(scale)
    db = load_school(spark, location)
    folder = run_folder(spark, "rehousing-test")
    homes = write_and_read(rehouse_students(db), f"{folder}/homes")
    student, dormitory = apply_rehousing(db, homes)
    student, dormitory = write_and_read(student, f"{folder}/student"), write_and_read(dormitory, f"{folder}/dormitory")
    sexes, old = defaultdict(set), defaultdict(set)
    for r in rows(location, "student"):
        sexes[r["stu_id"]] |= {r["sex"]} - {None}
        old[r["stu_id"]] |= {r["dorm_id"]} - {None}
    taking = {s for s in sexes if sexes[s] in ({"男"}, {"女"}) and len(old[s]) <= 1}
    got = {r["stu_id"]: r for r in homes.collect()}
    assert set(got) == taking and homes.count() == len(taking)
    assert all({r["old_dorm_id"]} - {None} == old[s] and {r["sex"]} == sexes[s] for s, r in got.items())

    rooms = {r["dorm_id"]: r for r in rows(location, "dormitory")}
    fixed = Counter(d for s in sexes if s not in taking for d in old[s])
    beds = {d: max(0, (r["capacity"] or 0) - fixed[d]) for d, r in rooms.items()}
    suits = {s for s, r in got.items() if r["old_dorm_id"] in rooms and rooms[r["old_dorm_id"]]["sex_limit"] == r["sex"]}
    kept = Counter(got[s]["dorm_id"] for s in suits if got[s]["dorm_id"] == got[s]["old_dorm_id"])
    before = Counter(got[s]["old_dorm_id"] for s in suits)
    assert all(kept[d] == min(n, beds[d]) for d, n in before.items())
    now = Counter(r["dorm_id"] for r in got.values() if r["dorm_id"] is not None)
    assert all(n <= beds[d] for d, n in now.items())
    assert all(rooms[r["dorm_id"]]["sex_limit"] == r["sex"] for r in got.values() if r["dorm_id"] is not None)
    for sex in "男女":
        free = sum(beds[d] - now[d] for d, r in rooms.items() if r["sex_limit"] == sex)
        assert not free or all(r["dorm_id"] is not None for r in got.values() if r["sex"] == sex)

    def moved(r):
        return tuple({**r, "dorm_id": got[r["stu_id"]]["dorm_id"] if r["stu_id"] in got else r["dorm_id"]}.values())

    written = student.collect()
    assert Counter(map(tuple, written)) == Counter(map(moved, rows(location, "student")))
    residents = Counter(d for _, d in {(r["stu_id"], r["dorm_id"]) for r in written})
    assert Counter(map(tuple, dormitory.collect())) == Counter(
        tuple({**r, "residents": residents[r["dorm_id"]]}.values()) for r in rows(location, "dormitory")
    )
    again = rehouse_students(db.with_tables(student=student, dormitory=dormitory))
    assert again.filter("not (old_dorm_id <=> dorm_id)").isEmpty()
