"""Serial operators on random small cases built here, with NULLs, tiny rooms
and students asking many times, against the one-at-a-time model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import serial_model as model
from tests.seed import D, frame, seed_school

STUDENTS = [f"S{i}" for i in range(6)]
ROOMS = ["R0", "R1", "R2"]
SECTIONS = ["K0", "K1", "K2"]

room_rows = st.lists(
    st.tuples(st.sampled_from(ROOMS), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2))),
    min_size=1, max_size=3, unique_by=lambda r: r[0],
)
housing_rows = st.lists(st.tuples(st.sampled_from(STUDENTS), st.one_of(st.none(), st.sampled_from(ROOMS + ["R9"]))), min_size=1, max_size=6)
dorm_requests = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(STUDENTS + ["S9"])), st.one_of(st.none(), st.sampled_from(ROOMS + ["R9"]))),
    max_size=14,
)


section_rows = st.lists(
    st.tuples(st.sampled_from(SECTIONS), st.sampled_from(["C0", "C1"]), st.one_of(st.none(), st.integers(47, 50))),
    min_size=1, max_size=4,
)
score_rows = st.lists(st.tuples(st.sampled_from(["C0", "C1"]), st.sampled_from(STUDENTS)), max_size=4)
enroll_requests = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(STUDENTS + ["S9"])), st.one_of(st.none(), st.sampled_from(SECTIONS + ["K9"]))),
    max_size=14,
)


@settings(max_examples=12, deadline=None)
@given(room_rows, housing_rows, dorm_requests)
def test_assign_batch_equals_batch_model(spark, rooms, housed, requests):
    from campusflow.operators import housing

    students = [(s, "n", "男", D(2000, 1, 1), None, d) for s, d in housed]
    dorms = [(d, cap, res, "男") for d, cap, res in rooms]
    reqs = [(i + 1, None, s, d) for i, (s, d) in enumerate(requests)]
    db = seed_school(spark, student=students, dormitory=dorms)
    want = model.assign_dormitory_batch(
        [dict(zip(("stu_id", "stu_name", "sex", "birth_date", "id_card", "dorm_id"), r)) for r in students],
        [dict(zip(("dorm_id", "capacity", "residents", "sex_limit"), r)) for r in dorms],
        [dict(zip(("seq", "requested_at", "stu_id", "dorm_id"), r)) for r in reqs],
    )
    outcomes, _, _ = housing.assign_dormitory(db, frame(spark, "dorm_requests", reqs))
    assert {r["seq"]: r["status"] for r in outcomes.collect()} == want


admission_rows = st.lists(
    st.tuples(st.sampled_from(STUDENTS + ["N1", "N2", "N3"]), st.one_of(st.none(), st.sampled_from(ROOMS + ["R9"]))),
    max_size=12,
)


registrations = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["K0", "K5", "K6"])),
        st.one_of(st.none(), st.sampled_from(["T0001", "T9"])),
        st.one_of(st.none(), st.sampled_from(["C0001", "C9"])),
    ),
    max_size=12,
)
