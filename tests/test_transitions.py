"""Write operators against the plain-Python models on whole sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusflow.operators import housing
from campusflow.sources.tables import load_school, scan_table

from tests import serial_model as model
from tests.conftest import data_dir, rows

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loc(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def db(spark, loc):
    return load_school(spark, loc)


def _statuses(df, key="seq", col="status"):
    return {r[key]: r[col] for r in df.select(key, col).collect()}


def test_assign_dormitory_matches_batch_model(spark, db, loc):
    reqs = rows(loc, "dorm_requests")
    want = model.assign_dormitory_batch(rows(loc, "student"), rows(loc, "dormitory"), reqs)
    outcomes, student, dormitory = housing.assign_dormitory(db, scan_table(spark, loc, "dorm_requests"))
    got = _statuses(outcomes)
    assert got == want
    assert {"ALREADY_ELSEWHERE", "FULL", "ASSIGNED"} <= set(want.values())
    assigned = sum(1 for s in want.values() if s == "ASSIGNED")
    before = db.dormitory.agg(F.sum("residents")).first()[0]
    after = dormitory.agg(F.sum("residents")).first()[0]
    assert after - before == assigned
    assert student.count() == db.student.count()


@pytest.mark.parametrize("capped", [False, True])
def test_admit_students_matches_batch_model(spark, db, loc, capped):
    want = model.admit(rows(loc, "student"), rows(loc, "dormitory"), rows(loc, "admissions"), capped, serial=False)
    outcomes, student, _ = housing.admit_students(db, scan_table(spark, loc, "admissions"), capped=capped)
    assert _statuses(outcomes) == want
    admitted = sum(1 for s in want.values() if s == "ADMITTED")
    assert student.count() == db.student.count() + admitted


def _bag(dicts, cols):
    out: dict = {}
    for d in dicts:
        key = tuple(d[c] for c in cols)
        out[key] = out.get(key, 0) + 1
    return out
