"""Dormitories: occupancy audits, free rooms, room assignment and admissions.

``residents`` is the stored count of occupied beds; free beds are
``capacity - residents``.  Writes return new tables derived from the same
accepted requests as the outcomes, and never modify their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.capacity import add_to_counter, count_prior, mark_deferred
from campusflow.sources.changes import update_by_key
from campusflow.sources.schema import SCHOOL_SCHEMAS
from campusflow.sources.tables import School, rows_for


def dorm_occupancy_audit(db: School) -> DataFrame:
    """Per room: stored residents against distinct students housed there."""
    housed = (
        db.student.filter(F.col("dorm_id").isNotNull())
        .select("dorm_id", "stu_id")
        .distinct()
        .groupBy("dorm_id")
        .agg(F.count(F.lit(1)).alias("housed"))
    )
    rooms = db.dormitory.join(housed, "dorm_id", "left").withColumn(
        "housed", F.coalesce("housed", F.lit(0))
    )
    status = (
        F.when(F.col("capacity").isNull(), F.lit("UNKNOWN_CAPACITY"))
        .when(F.col("housed") > F.col("capacity"), F.lit("OVER_CAPACITY"))
        .when(F.col("residents").isNull() | (F.col("residents") != F.col("housed")), F.lit("DRIFT"))
        .otherwise(F.lit("OK"))
    )
    return rooms.select("dorm_id", "capacity", "residents", "housed", status.alias("status"))


DORM_OCCUPANCY_AUDIT_SQL = """
SELECT d.dorm_id, d.capacity, d.residents, coalesce(h.housed, 0) AS housed,
       CASE WHEN d.capacity IS NULL THEN 'UNKNOWN_CAPACITY'
            WHEN coalesce(h.housed, 0) > d.capacity THEN 'OVER_CAPACITY'
            WHEN d.residents IS NULL OR d.residents <> coalesce(h.housed, 0) THEN 'DRIFT'
            ELSE 'OK' END AS status
FROM dormitory d
LEFT JOIN (SELECT dorm_id, count(DISTINCT stu_id) AS housed FROM student WHERE dorm_id IS NOT NULL GROUP BY dorm_id) h
  ON h.dorm_id = d.dorm_id
"""


def unhoused_students(db: School) -> DataFrame:
    """Distinct students none of whose rows holds a room."""
    return (
        db.student.groupBy("stu_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("dorm_id").alias("_rooms"))
        .filter(F.col("_rooms") == 0)
        .select("stu_id", "n_rows")
    )


UNHOUSED_STUDENTS_SQL = """
SELECT stu_id, count(*) AS n_rows FROM student GROUP BY stu_id HAVING count(dorm_id) = 0
"""


def room_sex_mismatch(db: School) -> DataFrame:
    """Students housed in a room whose sex limit differs exactly from their sex."""
    rooms = db.dormitory.filter(F.col("sex_limit").isNotNull()).select("dorm_id", "sex_limit")
    return (
        db.student.filter(F.col("sex").isNotNull())
        .select("stu_id", "sex", "dorm_id")
        .join(rooms, "dorm_id")
        .filter(F.col("sex") != F.col("sex_limit"))
        .select("stu_id", "sex", "dorm_id", "sex_limit")
        .distinct()
    )


ROOM_SEX_MISMATCH_SQL = """
SELECT DISTINCT s.stu_id, s.sex, s.dorm_id, d.sex_limit
FROM student s JOIN dormitory d ON d.dorm_id = s.dorm_id
WHERE s.sex IS NOT NULL AND d.sex_limit IS NOT NULL AND s.sex <> d.sex_limit
"""


def student_sex(student: DataFrame) -> DataFrame:
    """(stu_id, sex) for students whose rows carry exactly one distinct non-NULL sex."""
    return (
        student.filter(F.col("sex").isNotNull())
        .groupBy("stu_id")
        .agg(F.min("sex").alias("sex"), F.max("sex").alias("_hi"))
        .filter(F.col("sex") == F.col("_hi"))
        .select("stu_id", "sex")
    )


def free_rooms(db: School) -> DataFrame:
    """Rooms with a free bed: (sex_limit, dorm_id, free_beds)."""
    return db.dormitory.filter(
        F.col("sex_limit").isNotNull() & (F.col("residents") < F.col("capacity"))
    ).select("sex_limit", "dorm_id", (F.col("capacity") - F.col("residents")).alias("free_beds"))


FREE_ROOMS_SQL = """
SELECT sex_limit, dorm_id, capacity - residents AS free_beds FROM dormitory
WHERE sex_limit IS NOT NULL AND residents < capacity
"""


def available_room_counts(db: School, requests: DataFrame) -> DataFrame:
    """Answer room requests (seq, stu_id) with how many rooms of the student's sex have a free bed.

    One row per request: seq, stu_id, sex (NULL for an unknown student or
    one with no or two sexes), n_rooms, free_beds, first_room (smallest
    dorm_id).  Rooms are summarised per sex before the join, so the answer
    never pairs every request with every room; ``free_rooms`` lists them.
    """
    per_sex = free_rooms(db).groupBy(F.col("sex_limit").alias("sex")).agg(
        F.count(F.lit(1)).alias("n_rooms"),
        F.sum("free_beds").cast("long").alias("free_beds"),
        F.min("dorm_id").alias("first_room"),
    )
    req = requests.select("seq", "stu_id").join(
        student_sex(rows_for(db.student, requests, "stu_id")), "stu_id", "left"
    )
    answered = req.join(F.broadcast(per_sex), "sex", "left")  # one row per sex
    return answered.select(
        "seq",
        "stu_id",
        "sex",
        F.when(F.col("sex").isNotNull(), F.coalesce("n_rooms", F.lit(0))).alias("n_rooms"),
        F.when(F.col("sex").isNotNull(), F.coalesce("free_beds", F.lit(0))).alias("free_beds"),
        "first_room",
    )


def _student_rooms(student: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(known students with a housed flag, distinct (stu_id, dorm_id) rooms held)."""
    known = student.groupBy("stu_id").agg((F.count("dorm_id") > 0).alias("_housed"))
    held = (
        student.filter(F.col("dorm_id").isNotNull())
        .select(F.col("stu_id").alias("_hs"), F.col("dorm_id").alias("_hd"))
        .distinct()
    )
    return known, held


def with_student_state(db: School, requests: DataFrame) -> DataFrame:
    """Add _housed (NULL for an unknown student) and _here (holds the requested room)."""
    known, held = _student_rooms(rows_for(db.student.select("stu_id", "dorm_id"), requests, "stu_id"))
    req = requests.join(known, "stu_id", "left")
    req = req.join(held, (req["stu_id"] == held["_hs"]) & (req["dorm_id"] == held["_hd"]), "left")
    return req.withColumn("_here", F.col("_hs").isNotNull()).drop("_hs", "_hd")


def assign_dormitory(db: School, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a batch of room requests (seq, stu_id, dorm_id) under the batch rule.

    Status, first match wins: UNKNOWN_STUDENT, ALREADY_HERE,
    ALREADY_ELSEWHERE, DEFERRED, FULL, ASSIGNED.  Sex is not checked.
    Returns (outcomes, new student table, new dormitory table).
    """
    rooms = db.dormitory.select("dorm_id", "capacity", "residents")
    req = with_student_state(db, requests.select("seq", "stu_id", "dorm_id")).join(rooms, "dorm_id", "left")
    unknown = F.col("stu_id").isNull() | F.col("_housed").isNull()
    eligible = ~unknown & ~F.col("_here") & ~F.col("_housed")
    req = count_prior(mark_deferred(req, eligible, ["stu_id"]), "dorm_id")
    full = (
        F.col("dorm_id").isNull()
        | F.col("capacity").isNull()
        | F.col("residents").isNull()
        | (F.col("residents") + F.col("prior") >= F.col("capacity"))
    )
    status = (
        F.when(unknown, F.lit("UNKNOWN_STUDENT"))
        .when(F.col("_here"), F.lit("ALREADY_HERE"))
        .when(F.col("_housed"), F.lit("ALREADY_ELSEWHERE"))
        .when(F.col("_deferred"), F.lit("DEFERRED"))
        .when(full, F.lit("FULL"))
        .otherwise(F.lit("ASSIGNED"))
    )
    outcomes = req.select("seq", "stu_id", "dorm_id", status.alias("status"))
    return (outcomes, *apply_assignments(db, outcomes.filter(F.col("status") == "ASSIGNED")))


def apply_assignments(db: School, assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (student, dormitory) tables after housing ``assigned`` (stu_id, dorm_id), one room per student."""
    student = update_by_key(db.student, assigned.select("stu_id", "dorm_id"), "stu_id")
    dormitory = add_to_counter(
        db.dormitory, assigned.groupBy("dorm_id").agg(F.count(F.lit(1)).alias("_delta")), "dorm_id", "residents"
    )
    return student, dormitory


def admit_students(db: School, admissions: DataFrame, capped: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert new student records and keep stored room occupancy in step.

    Status, first match wins: DUPLICATE_STUDENT (id already on file),
    UNKNOWN_DORM (non-NULL room not in dormitory), DEFERRED (an earlier
    eligible admission has the same id), then with ``capped`` FULL (room
    capacity or residents NULL, or no free bed left), else ADMITTED.  A NULL
    room is admitted and changes no counter.  Returns (outcomes, new
    student table, new dormitory table).
    """
    on_file = rows_for(db.student.select("stu_id"), admissions, "stu_id").distinct().withColumn("_dup", F.lit(True))
    rooms = db.dormitory.select("dorm_id", "capacity", "residents", F.lit(True).alias("_room"))
    req = admissions.join(on_file, "stu_id", "left").join(rooms, "dorm_id", "left")
    duplicate = F.coalesce(F.col("_dup"), F.lit(False))
    unknown_room = F.col("dorm_id").isNotNull() & F.col("_room").isNull()
    req = mark_deferred(req, ~duplicate & ~unknown_room, ["stu_id"])
    status = F.when(duplicate, F.lit("DUPLICATE_STUDENT")).when(unknown_room, F.lit("UNKNOWN_DORM")).when(
        F.col("_deferred"), F.lit("DEFERRED")
    )
    if capped:
        req = count_prior(req, "dorm_id")
        full = F.col("dorm_id").isNotNull() & (
            F.col("capacity").isNull()
            | F.col("residents").isNull()
            | (F.col("residents") + F.col("prior") >= F.col("capacity"))
        )
        status = status.when(full, F.lit("FULL"))
    status = status.otherwise(F.lit("ADMITTED"))
    outcomes = req.select("seq", "stu_id", "dorm_id", status.alias("status"))
    return (outcomes, *apply_admissions(db, admissions, outcomes))


def admitted_rows(admissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The student rows of ADMITTED admissions, as given."""
    accepted = outcomes.filter(F.col("status") == "ADMITTED").select("seq")
    return admissions.join(accepted, "seq", "left_semi").select(*SCHOOL_SCHEMAS["student"].fieldNames())


def apply_admissions(db: School, admissions: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (student, dormitory) tables from the ADMITTED outcomes of ``admissions``."""
    accepted = outcomes.filter(F.col("status") == "ADMITTED").select("seq")
    admitted = admissions.join(accepted, "seq", "left_semi")
    student = db.student.unionByName(admitted_rows(admissions, outcomes))
    dormitory = add_to_counter(
        db.dormitory,
        admitted.filter(F.col("dorm_id").isNotNull()).groupBy("dorm_id").agg(F.count(F.lit(1)).alias("_delta")),
        "dorm_id",
        "residents",
    )
    return student, dormitory


ADMIT_STUDENTS_SQL = """
WITH a AS (SELECT a.*, a.stu_id IN (SELECT stu_id FROM student) AS dup,
                  a.dorm_id IS NOT NULL AND a.dorm_id NOT IN (SELECT dorm_id FROM dormitory) AS bad_room
           FROM admissions a),
f AS (SELECT stu_id, min(seq) AS first_seq FROM a WHERE NOT dup AND NOT bad_room GROUP BY stu_id)
SELECT a.seq, a.stu_id, a.dorm_id,
       CASE WHEN a.dup THEN 'DUPLICATE_STUDENT' WHEN a.bad_room THEN 'UNKNOWN_DORM'
            WHEN a.seq > f.first_seq THEN 'DEFERRED' ELSE 'ADMITTED' END AS status
FROM a LEFT JOIN f ON f.stu_id = a.stu_id
"""

AVAILABLE_ROOM_COUNTS_SQL = """
WITH x AS (SELECT stu_id, min(sex) AS sex FROM student WHERE sex IS NOT NULL GROUP BY stu_id HAVING min(sex) = max(sex)),
f AS (SELECT sex_limit AS sex, count(*) AS n_rooms, CAST(sum(capacity - residents) AS BIGINT) AS free_beds, min(dorm_id) AS first_room
      FROM dormitory WHERE sex_limit IS NOT NULL AND residents < capacity GROUP BY sex_limit)
SELECT i.seq, i.person_id AS stu_id, x.sex,
       CASE WHEN x.sex IS NOT NULL THEN coalesce(f.n_rooms, 0) END AS n_rooms,
       CASE WHEN x.sex IS NOT NULL THEN coalesce(f.free_beds, 0) END AS free_beds, f.first_room
FROM inquiries i LEFT JOIN x ON x.stu_id = i.person_id LEFT JOIN f ON f.sex = x.sex
WHERE i.routine = 'rooms'
"""


ASSIGN_DORMITORY_SQL = """
WITH k AS (SELECT stu_id, count(dorm_id) > 0 AS housed FROM student GROUP BY stu_id),
r AS (SELECT q.seq, q.stu_id, q.dorm_id, k.stu_id IS NULL AS unknown, k.housed,
             EXISTS (SELECT 1 FROM student s WHERE s.stu_id = q.stu_id AND s.dorm_id = q.dorm_id) AS here,
             d.capacity, d.residents
      FROM dorm_requests q LEFT JOIN k ON k.stu_id = q.stu_id LEFT JOIN dormitory d ON d.dorm_id = q.dorm_id),
e AS (SELECT *, NOT unknown AND NOT here AND NOT housed AS eligible FROM r),
f AS (SELECT stu_id, min(seq) AS first_seq FROM e WHERE eligible GROUP BY stu_id),
p AS (SELECT e.*, e.eligible AND e.seq > f.first_seq AS deferred FROM e LEFT JOIN f ON f.stu_id = e.stu_id),
c AS (SELECT *, coalesce(sum(CASE WHEN eligible AND NOT deferred THEN 1 ELSE 0 END)
                OVER (PARTITION BY dorm_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM p)
SELECT seq, stu_id, dorm_id,
       CASE WHEN unknown THEN 'UNKNOWN_STUDENT' WHEN here THEN 'ALREADY_HERE' WHEN housed THEN 'ALREADY_ELSEWHERE'
            WHEN deferred THEN 'DEFERRED'
            WHEN dorm_id IS NULL OR capacity IS NULL OR residents IS NULL OR residents + prior >= capacity THEN 'FULL'
            ELSE 'ASSIGNED' END AS status
FROM c
"""

ADMIT_STUDENTS_CAPPED_SQL = """
WITH a AS (SELECT a.*, a.stu_id IN (SELECT stu_id FROM student) AS dup,
                  a.dorm_id IS NOT NULL AND a.dorm_id NOT IN (SELECT dorm_id FROM dormitory) AS bad_room,
                  d.capacity, d.residents
           FROM admissions a LEFT JOIN dormitory d ON d.dorm_id = a.dorm_id),
f AS (SELECT stu_id, min(seq) AS first_seq FROM a WHERE NOT dup AND NOT bad_room GROUP BY stu_id),
p AS (SELECT a.*, NOT dup AND NOT bad_room AS eligible, NOT dup AND NOT bad_room AND a.seq > f.first_seq AS deferred
      FROM a LEFT JOIN f ON f.stu_id = a.stu_id),
c AS (SELECT *, coalesce(sum(CASE WHEN eligible AND NOT deferred THEN 1 ELSE 0 END)
                OVER (PARTITION BY dorm_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM p)
SELECT seq, stu_id, dorm_id,
       CASE WHEN dup THEN 'DUPLICATE_STUDENT' WHEN bad_room THEN 'UNKNOWN_DORM' WHEN deferred THEN 'DEFERRED'
            WHEN dorm_id IS NOT NULL AND (capacity IS NULL OR residents IS NULL OR residents + prior >= capacity) THEN 'FULL'
            ELSE 'ADMITTED' END AS status
FROM c
"""
