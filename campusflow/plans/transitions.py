"""Jobs that apply request batches and write the new tables.

Every job writes its outcomes once and derives the new tables from that
written copy, under a fresh run folder in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import enrollment, housing, rehousing, season, settle
from campusflow.operators.seats import enroll_and_transfer as enroll_and_transfer_op
from campusflow.plans.common import class_requests, inquiries, school, write_transition
from campusflow.sources.snapshot import publish
from campusflow.sources.tables import School, scan_table, table_path
from campusflow.workspace import run_folder, shared_dir, write_and_read


def _housing_tables(db: School, assigned: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(("student", "dormitory"), housing.apply_assignments(db, assigned.select("stu_id", "dorm_id")), strict=True))


def _dorm_requests(spark: SparkSession, location: str) -> DataFrame:
    return scan_table(spark, location, "dorm_requests").select("seq", "stu_id", "dorm_id")


def assign_dormitory(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    outcomes, _, _ = housing.assign_dormitory(db, _dorm_requests(spark, location))
    return write_transition(
        spark,
        "assign_dormitory",
        outcomes,
        lambda out: _housing_tables(db, out.filter(F.col("status") == "ASSIGNED")),
    )


def assign_dormitory_settled(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    outcomes, _, _ = settle.assign_dormitory_settled(db, _dorm_requests(spark, location))
    return write_transition(
        spark,
        "assign_dormitory_settled",
        outcomes,
        lambda out: _housing_tables(db, out.filter(F.col("status") == "ASSIGNED")),
    )


def allocate_rooms_first_fit(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    allocation, _, _ = settle.allocate_rooms_first_fit(db)
    return write_transition(
        spark,
        "allocate_rooms_first_fit",
        allocation,
        lambda out: _housing_tables(db, out.filter(F.col("dorm_id").isNotNull())),
    )


def rehouse_students(spark: SparkSession, location: str) -> DataFrame:
    """Move students out of overfull and unsuitable rooms, house the unhoused and recount the rooms."""
    db = school(spark, location)
    return write_transition(
        spark,
        "rehouse_students",
        rehousing.rehouse_students(db),
        lambda homes: dict(zip(("student", "dormitory"), rehousing.apply_rehousing(db, homes), strict=True)),
    )


def _admissions(spark: SparkSession, location: str) -> DataFrame:
    return scan_table(spark, location, "admissions")


def _admission_tables(db: School, admissions: DataFrame, outcomes: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(("student", "dormitory"), housing.apply_admissions(db, admissions, outcomes), strict=True))


def _admit(spark: SparkSession, location: str, job: str, capped: bool) -> DataFrame:
    db = school(spark, location)
    admissions = _admissions(spark, location)
    outcomes, _, _ = housing.admit_students(db, admissions, capped=capped)
    return write_transition(spark, job, outcomes, lambda out: _admission_tables(db, admissions, out))


def admit_students_settled(spark: SparkSession, location: str) -> DataFrame:
    """New student records handled one at a time, refusing full rooms (batch form of the stream)."""
    db = school(spark, location)
    admissions = _admissions(spark, location)
    outcomes, _, _ = settle.admit_students_settled(db, admissions)
    return write_transition(spark, "admit_students_settled", outcomes, lambda out: _admission_tables(db, admissions, out))


def register_class_settled(spark: SparkSession, location: str) -> DataFrame:
    """Section registrations handled one at a time (batch form of the stream)."""
    db = school(spark, location)
    requests = scan_table(spark, location, "section_requests")
    outcomes, _ = settle.register_class_settled(db, requests)
    return write_transition(
        spark,
        "register_class_settled",
        outcomes,
        lambda out: {"class_section": enrollment.apply_registrations(db, requests, out)},
    )


def admit_students(spark: SparkSession, location: str) -> DataFrame:
    return _admit(spark, location, "admit_students", capped=False)


def admit_students_capped(spark: SparkSession, location: str) -> DataFrame:
    return _admit(spark, location, "admit_students_capped", capped=True)


def _enroll_requests(spark: SparkSession, location: str) -> DataFrame:
    return class_requests(spark, location, "enroll").select("seq", "stu_id", "class_id")


def _enrolment_tables(db: School, outcomes: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(("exam_score", "class_section"), enrollment.apply_enrolments(db, outcomes), strict=True))


def enroll(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    outcomes, _, _ = enrollment.enroll(db, _enroll_requests(spark, location))
    return write_transition(
        spark,
        "enroll",
        outcomes,
        lambda out: _enrolment_tables(db, out),
    )


def enroll_settled(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    outcomes, _, _ = settle.enroll_settled(db, _enroll_requests(spark, location))
    return write_transition(
        spark,
        "enroll_settled",
        outcomes,
        lambda out: _enrolment_tables(db, out),
    )


def transfer_counts(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    requests = class_requests(spark, location, "transfer").select("seq", "stu_id", "class_id")
    outcomes, _ = enrollment.transfer_counts(db, requests)
    return write_transition(
        spark,
        "transfer_counts",
        outcomes,
        lambda out: {"class_section": enrollment.apply_transfer_counts(db, out)},
    )


def _transfer_tables(db: School, outcomes: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(("exam_score", "class_section"), enrollment.apply_transfer_enrollment(db, outcomes), strict=True))


def transfer_enrollment(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    requests = class_requests(spark, location, "transfer").select("seq", "stu_id", "from_class_id", "class_id")
    outcomes, _, _ = enrollment.transfer_enrollment(db, requests)
    sections = enrollment.section_courses(db).filter(F.col("n_courses") == 1)
    detailed = outcomes.join(
        sections.select(F.col("class_id").alias("from_class_id"), F.col("course_id").alias("_old_course")),
        "from_class_id",
        "left",
    ).join(sections.select("class_id", F.col("course_id").alias("_new_course")), "class_id", "left")
    return write_transition(
        spark,
        "transfer_enrollment",
        detailed,
        lambda out: _transfer_tables(db, out),
        ["seq", "stu_id", "from_class_id", "class_id", "status"],
    )


def enroll_and_transfer(spark: SparkSession, location: str) -> DataFrame:
    """Enrolments and transfers in one sequence, so that freed seats can be taken again."""
    db = school(spark, location)
    seats = spark.read.parquet(table_path(location, "section_enrollment"))
    requests = scan_table(spark, location, "class_requests")
    outcomes, enrolled, sections = enroll_and_transfer_op(db.class_section, db.student, seats, requests)
    return write_transition(
        spark, "enroll_and_transfer", outcomes, lambda _: {"section_enrollment": enrolled, "class_section": sections}
    )


def registration_season(spark: SparkSession, location: str, start: str | None = None) -> DataFrame:
    """Handle all request logs under ``location`` and publish the four final tables as one version.

    ``start`` is the folder of a published version to start from; without it the tables
    under ``location`` are used.  Versions go to ``seasons`` in the shared folder.
    """
    db = school(spark, location)
    if start:
        tables = {name: spark.read.parquet(f"{start.rstrip('/')}/{name}") for name in season.TABLES}
    else:
        seats = spark.read.parquet(table_path(location, "section_enrollment"))
        tables = {name: seats if name == "section_enrollment" else db.table(name) for name in season.TABLES}
    logs = {name: scan_table(spark, location, name) for name in season.LOGS}
    folder = run_folder(spark, "registration_season")
    outcomes, final = season.registration_season(
        db, tables, logs, lambda df, name: write_and_read(df, f"{folder}/{name}")
    )
    publish(spark, f"{shared_dir(spark)}/seasons", folder.rsplit("/", 1)[1], final)
    return write_and_read(outcomes, f"{folder}/outcomes")


def register_class(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    requests = scan_table(spark, location, "section_requests")
    outcomes, _ = enrollment.register_class(db, requests)
    return write_transition(
        spark,
        "register_class",
        outcomes,
        lambda out: {"class_section": enrollment.apply_registrations(db, requests, out)},
    )


def unhoused_students(spark: SparkSession, location: str) -> DataFrame:
    return housing.unhoused_students(school(spark, location))


def dorm_occupancy_audit(spark: SparkSession, location: str) -> DataFrame:
    return housing.dorm_occupancy_audit(school(spark, location))


def room_sex_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return housing.room_sex_mismatch(school(spark, location))


def free_rooms(spark: SparkSession, location: str) -> DataFrame:
    return housing.free_rooms(school(spark, location))


def available_room_counts(spark: SparkSession, location: str) -> DataFrame:
    return housing.available_room_counts(school(spark, location), inquiries(spark, location, "rooms", "stu_id"))


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "admit_students_settled",
    "register_class_settled",
    "assign_dormitory",
    "assign_dormitory_settled",
    "allocate_rooms_first_fit",
    "rehouse_students",
    "admit_students",
    "admit_students_capped",
    "enroll",
    "enroll_settled",
    "transfer_counts",
    "transfer_enrollment",
    "register_class",
    "enroll_and_transfer",
    "registration_season",
    "unhoused_students",
    "dorm_occupancy_audit",
    "room_sex_mismatch",
    "free_rooms",
    "available_room_counts",
)
