"""Streaming jobs: requests and records applied as they arrive.

Every job reads its log as a file stream and handles each micro-batch with
``foreachBatch``, exactly once per batch id (see ``batchlog``).  Stateful
jobs read the current tables as base tables plus the deltas of all earlier
published batches, apply the serial operator to the batch, and publish the
batch's outcomes and deltas.  Because request ``seq`` grows with arrival,
handling batches in order equals handling all requests one at a time.

Each job takes ``work``, the folder holding its checkpoint and log; calling
it again with the same folder resumes where it stopped.  ``source`` is the
folder the stream reads (default: ``location``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from campusflow.functions.numbers import utc_day
from campusflow.operators import enrollment, settle
from campusflow.operators.capacity import add_to_counter
from campusflow.operators.housing import apply_assignments
from campusflow.sources.schema import REQUEST_SCHEMAS, SCHOOL_SCHEMAS
from campusflow.sources.tables import School, load_school, rows_for
from campusflow.streaming.batchlog import BatchLog, run_to_end, stream_table
from campusflow.workspace import cut_lineage, run_folder

DELTA = StructType([StructField("key", StringType()), StructField("_delta", LongType())])


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


OUTCOME_SCHEMAS = {
    "enroll": _schema(("seq", LongType()), ("stu_id", StringType()), ("class_id", StringType()), ("course_id", StringType()), ("status", StringType())),
    "dorm": _schema(("seq", LongType()), ("stu_id", StringType()), ("dorm_id", StringType()), ("status", StringType())),
    "transfer": _schema(("seq", LongType()), ("stu_id", StringType()), ("old_class_id", StringType()), ("new_class_id", StringType()), ("status", StringType())),
    "register": StructType([StructField("seq", LongType()), StructField("class_id", StringType()), StructField("status", StringType()), StructField("headcount", SCHOOL_SCHEMAS["class_section"]["headcount"].dataType)]),
}


ASSIGNED = StructType([StructField("stu_id", StringType()), StructField("dorm_id", StringType())])


def _deltas(log: BatchLog, name: str, key: str) -> DataFrame:
    return log.read(name, DELTA).withColumnRenamed("key", key)


def _counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("_delta"))


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or run_folder(spark, job)


def request_stream(
    spark: SparkSession,
    location: str,
    table: str,
    step: Callable[[School, DataFrame, BatchLog], dict[str, DataFrame]],
    schemas: dict[str, StructType],
    job: str,
    work: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> BatchLog:
    """Apply ``step`` to each micro-batch of ``table`` as it arrives, exactly once.

    ``step(base, batch, log)`` gets the base tables under ``location``, the
    batch, and the log of earlier published batches, and returns the tables
    to publish for the batch (``schemas`` names them, for reading and
    compaction).  Returns the log.
    """
    work = _work(spark, job, work)
    base = load_school(spark, location)
    log = BatchLog(spark, f"{work}/log")
    src = stream_table(spark, source or location, table, REQUEST_SCHEMAS[table], files_per_trigger)
    run_to_end(src, work, lambda batch, batch_id: step(base, batch, log), schemas, compact_every)
    return log


# Enrolment ------------------------------------------------------------------


def enrollment_version(base: School, log: BatchLog) -> School:
    """The tables after every published enrolment batch."""
    added = log.read("exam_score_added", SCHOOL_SCHEMAS["exam_score"])
    return base.with_tables(
        exam_score=base.exam_score.unionByName(added),
        class_section=add_to_counter(base.class_section, _deltas(log, "headcount_delta", "class_id"), "class_id", "headcount"),
    )


def _enroll_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    requests = batch.filter(F.col("action") == "enroll").select("seq", "stu_id", "class_id")
    db = enrollment_version(base, log)
    db = db.with_tables(
        class_section=rows_for(db.class_section, requests, "class_id"),
    )
    outcomes = cut_lineage(settle.enroll_settled(db, requests)[0])
    accepted = outcomes.filter(F.col("status") == "ENROLLED")
    return {
        "outcomes": outcomes,
        "exam_score_added": accepted.select("course_id", "stu_id", F.lit(None).cast("double").alias("score")),
        "headcount_delta": _counts(accepted, "class_id"),
    }


def enroll_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Enrolment requests applied as they arrive; returns every outcome so far."""
    schemas = {"outcomes": OUTCOME_SCHEMAS["enroll"], "exam_score_added": SCHOOL_SCHEMAS["exam_score"], "headcount_delta": DELTA}
    log = request_stream(
        spark, location, "class_requests", _enroll_step, schemas, "enroll_stream", work, source, files_per_trigger, compact_every
    )
    return log.read("outcomes", OUTCOME_SCHEMAS["enroll"])


# Rooms ----------------------------------------------------------------------


def housing_version(base: School, log: BatchLog) -> School:
    """Student and dormitory tables after every published room or admission batch."""
    assigned = log.read("assigned", ASSIGNED)
    added = log.read("student_added", SCHOOL_SCHEMAS["student"])
    student, _ = apply_assignments(base, assigned)
    dormitory = add_to_counter(base.dormitory, _deltas(log, "residents_delta", "dorm_id"), "dorm_id", "residents")
    return base.with_tables(student=student.unionByName(added), dormitory=dormitory)


def _dorm_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    requests = batch.select("seq", "stu_id", "dorm_id")
    db = housing_version(base, log)
    db = db.with_tables(dormitory=rows_for(db.dormitory, requests, "dorm_id"))
    outcomes = cut_lineage(settle.assign_dormitory_settled(db, requests)[0])
    accepted = outcomes.filter(F.col("status") == "ASSIGNED")
    return {
        "outcomes": outcomes,
        "assigned": accepted.select("stu_id", "dorm_id"),
        "residents_delta": _counts(accepted, "dorm_id"),
    }


def dorm_assign_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Room requests applied as they arrive; returns every outcome so far."""
    schemas = {"outcomes": OUTCOME_SCHEMAS["dorm"], "assigned": ASSIGNED, "residents_delta": DELTA}
    log = request_stream(
        spark, location, "dorm_requests", _dorm_step, schemas, "dorm_assign_stream", work, source, files_per_trigger, compact_every
    )
    return log.read("outcomes", OUTCOME_SCHEMAS["dorm"])


def _admission_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    db = housing_version(base, log)
    db = db.with_tables(dormitory=rows_for(db.dormitory, batch, "dorm_id"))
    outcomes = cut_lineage(settle.admit_students_settled(db, batch)[0])
    admitted = batch.join(outcomes.filter(F.col("status") == "ADMITTED").select("seq"), "seq", "left_semi")
    return {
        "outcomes": outcomes,
        "student_added": admitted.select(*SCHOOL_SCHEMAS["student"].fieldNames()),
        "residents_delta": _counts(admitted.filter(F.col("dorm_id").isNotNull()), "dorm_id"),
    }


def admission_stream_capped(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """New student records inserted as they arrive, refusing full rooms."""
    schemas = {"outcomes": OUTCOME_SCHEMAS["dorm"], "student_added": SCHOOL_SCHEMAS["student"], "residents_delta": DELTA}
    log = request_stream(
        spark, location, "admissions", _admission_step, schemas, "admission_stream_capped", work, source, files_per_trigger,
        compact_every,
    )
    return log.read("outcomes", OUTCOME_SCHEMAS["dorm"])


ACCEPTED = _schema(("seq", LongType()), ("stu_id", StringType()), ("dorm_id", StringType()))


def _room_totals(base: School, accepted: DataFrame) -> DataFrame:
    per_room = accepted.filter(F.col("dorm_id").isNotNull()).groupBy("dorm_id").agg(F.count(F.lit(1)).alias("admitted"))
    return per_room.join(base.dormitory.select("dorm_id", "residents"), "dorm_id").select(
        "dorm_id", "admitted", (F.col("residents") + F.col("admitted")).cast("int").alias("residents")
    )


def _occupancy_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    earlier = log.read("accepted", ACCEPTED)
    on_file = rows_for(base.student.select("stu_id").unionByName(earlier.select("stu_id")), batch, "stu_id")
    decided = cut_lineage(settle.accepted_admissions(on_file, rows_for(base.dormitory, batch, "dorm_id"), batch))
    accepted = decided.filter(F.col("status") == "ADMITTED").select("seq", "stu_id", "dorm_id")
    touched = accepted.select("dorm_id").distinct()
    updated = _room_totals(base, earlier.unionByName(accepted)).join(touched, "dorm_id", "left_semi")
    return {"accepted": accepted, "room_updates": updated}


def occupancy_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Room occupancy kept current as new student records arrive, with no capacity limit.

    Each batch publishes its accepted records and the updated counts of the
    rooms it touched.  Returns one row per room with an accepted record:
    dorm_id, admitted, residents (stored + admitted; NULL stays NULL).
    """
    log = request_stream(
        spark, location, "admissions", _occupancy_step, {"accepted": ACCEPTED}, "occupancy_stream", work, source,
        files_per_trigger, compact_every,
    )
    return _room_totals(load_school(spark, location), log.read("accepted", ACCEPTED))


# Sections -------------------------------------------------------------------


def _transfer_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    requests = batch.filter(F.col("action") == "transfer").select("seq", "stu_id", "class_id")
    scores = rows_for(base.exam_score, requests, "stu_id")
    db = base.with_tables(exam_score=scores, class_section=rows_for(base.class_section, scores, "course_id"))
    outcomes = cut_lineage(enrollment.transfer_counts(db, requests)[0])
    deltas = enrollment.transfer_deltas(outcomes).select(F.col("class_id").alias("key"), F.col("_delta").cast("long"))
    return {"outcomes": outcomes, "headcount_delta": deltas}


def transfer_counts_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Transfer requests applied to headcounts as they arrive, each delta once.

    Outcomes are judged against the tables before the stream, so they do
    not depend on batching.
    """
    schemas = {"outcomes": OUTCOME_SCHEMAS["transfer"], "headcount_delta": DELTA}
    log = request_stream(
        spark, location, "class_requests", _transfer_step, schemas, "transfer_counts_stream", work, source,
        files_per_trigger, compact_every,
    )
    return log.read("outcomes", OUTCOME_SCHEMAS["transfer"])


def registration_version(base: School, log: BatchLog) -> School:
    added = log.read("class_section_added", SCHOOL_SCHEMAS["class_section"])
    return base.with_tables(class_section=base.class_section.unionByName(added))


def _registration_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    db = registration_version(base, log)
    db = db.with_tables(
        class_section=rows_for(db.class_section, batch, "class_id"),
        employee=rows_for(db.employee, batch.select(F.col("teacher_id").alias("emp_id")), "emp_id"),
        course=rows_for(db.course, batch, "course_id"),
    )
    outcomes = cut_lineage(settle.register_class_settled(db, batch)[0])
    return {"outcomes": outcomes, "class_section_added": enrollment.registration_rows(batch, outcomes)}


def section_registration_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Section registrations handled one at a time as they arrive."""
    schemas = {"outcomes": OUTCOME_SCHEMAS["register"], "class_section_added": SCHOOL_SCHEMAS["class_section"]}
    log = request_stream(
        spark, location, "section_requests", _registration_step, schemas, "section_registration_stream", work, source,
        files_per_trigger, compact_every,
    )
    return log.read("outcomes", OUTCOME_SCHEMAS["register"])


# Counting -------------------------------------------------------------------


def inquiry_window_counts(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Portal calls per routine in tumbling UTC hours of client time, late calls included.

    A streaming aggregation in update mode keeps one counter per (hour,
    routine) in the checkpointed state store; there is no watermark, so a
    call however late still lands in its own hour.  Each batch publishes
    the counters it changed; the result takes each counter's latest value.
    """
    work = _work(spark, "inquiry_window_counts", work)
    src = stream_table(spark, source or location, "inquiries", REQUEST_SCHEMAS["inquiries"], files_per_trigger)
    counts = src.groupBy(F.window("called_at", "1 hour"), "routine").agg(F.count(F.lit(1)).alias("n"))
    log = BatchLog(spark, f"{work}/log")
    schema = _schema(
        ("window_start", TimestampType()),
        ("window_end", TimestampType()),
        ("routine", StringType()),
        ("n", LongType()),
        ("batch_id", LongType()),
    )

    def handle(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        updates = batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "routine",
            "n",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        return {"updates": updates}

    run_to_end(counts, work, handle, {"updates": schema}, compact_every, output_mode="update")
    updates = log.read("updates", schema)
    return updates.groupBy("window_start", "window_end", "routine").agg(F.max("n").alias("n"))


TRIPLES = _schema(("class_id", StringType()), ("day", DateType()), ("stu_id", StringType()))
DAY_COUNTS = _schema(("class_id", StringType()), ("day", DateType()), ("n", LongType()))


def _demand_step(base: School, batch: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    asked = batch.filter(F.col("action") == "enroll").select("class_id", utc_day(F.col("requested_at")).alias("day"), "stu_id")
    counts = asked.groupBy("class_id", "day").agg(F.count(F.lit(1)).alias("n"))
    seen = rows_for(log.read("students", TRIPLES), asked, "day")
    fresh = asked.filter(F.col("stu_id").isNotNull()).distinct()
    cond = fresh["class_id"].eqNullSafe(seen["class_id"]) & (fresh["day"] == seen["day"]) & (fresh["stu_id"] == seen["stu_id"])
    return {"requests": counts, "students": fresh.join(seen, cond, "left_anti")}


def section_demand_stream(
    spark: SparkSession, location: str, work: str | None = None, source: str | None = None, files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Enrolment requests and exact distinct students per (class_id, UTC day), as requests arrive.

    Each batch publishes its request counts and the (class_id, day, stu_id)
    triples not seen in earlier batches of the same days; the result sums
    both.
    """
    log = request_stream(
        spark, location, "class_requests", _demand_step, {"requests": DAY_COUNTS, "students": TRIPLES},
        "section_demand_stream", work, source, files_per_trigger, compact_every,
    )
    requests = log.read("requests", DAY_COUNTS).groupBy("class_id", "day").agg(F.sum("n").alias("n_requests"))
    students = log.read("students", TRIPLES).groupBy("class_id", "day").agg(F.count(F.lit(1)).alias("n_students"))
    cond = requests["class_id"].eqNullSafe(students["class_id"]) & (requests["day"] == students["day"])
    return requests.join(students, cond, "left").select(
        requests["class_id"], requests["day"], "n_requests", F.coalesce("n_students", F.lit(0)).alias("n_students")
    )


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "enroll_stream",
    "dorm_assign_stream",
    "admission_stream_capped",
    "occupancy_stream",
    "transfer_counts_stream",
    "section_registration_stream",
    "inquiry_window_counts",
    "section_demand_stream",
)
