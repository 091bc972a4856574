"""Integrity, ingest, publication and clean-up jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import counters, integrity as ops, loading, versions
from campusflow.plans.common import school
from campusflow.sources import ingest, snapshot
from campusflow.sources.schema import SCHOOL_SCHEMAS
from campusflow.sources.tables import School, table_path
from campusflow.workspace import run_folder, shared_dir, write_and_read


def check_columns(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_columns(school(spark, location))


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_primary_keys(school(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_foreign_keys(school(spark, location))


def integrity_summary(spark: SparkSession, location: str) -> DataFrame:
    return ops.integrity_summary(school(spark, location))


def ingest_school_tables(spark: SparkSession, location: str) -> DataFrame:
    """Validate and write typed tables plus a quarantine under a fresh run folder."""
    return ingest.ingest_school_tables(spark, location, run_folder(spark, "ingest_school_tables"))


def purge_unused_courses(spark: SparkSession, location: str) -> DataFrame:
    """Write the course table without unreferenced courses; report each decision."""
    db = school(spark, location)
    decisions, kept = ops.purge_unused_courses(db)
    folder = run_folder(spark, "purge_unused_courses")
    decisions.write.parquet(f"{folder}/decisions")
    written = spark.read.parquet(f"{folder}/decisions")
    referenced = written.filter(written["status"] == "REFERENCED").select("course_id")
    db.course.join(referenced, "course_id", "left_semi").write.parquet(f"{folder}/course")
    return written


def load_school_database(spark: SparkSession, location: str) -> DataFrame:
    """Write the seven tables so that all declared rules and keys hold, and the refused rows with the reason."""
    folder = run_folder(spark, "load_school_database")
    return loading.load_school_database(school(spark, location), lambda df, name: write_and_read(df, f"{folder}/{name}"))


def rebuild_counters(spark: SparkSession, location: str) -> DataFrame:
    """Write the room and section tables with recounted counters; return every change."""
    db = school(spark, location)
    enrollment = spark.read.parquet(table_path(location, "section_enrollment"))
    changes, dormitory, sections = counters.rebuild_counters(db.dormitory, db.student, db.class_section, enrollment)
    folder = run_folder(spark, "rebuild_counters")
    for name, df in (("dormitory", dormitory), ("class_section", sections)):
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return write_and_read(changes, f"{folder}/changes")


def publish_snapshot(spark: SparkSession, location: str, version: str | None = None) -> DataFrame:
    """Publish the seven tables as a new version under the shared snapshots folder."""
    db = school(spark, location)
    name = version or f"v-{uuid.uuid4().hex[:12]}"
    return snapshot.publish_snapshot(spark, dict(db.items()), f"{shared_dir(spark)}/snapshots", name)


def version_changes(spark: SparkSession, snapshots: str, before: str, after: str) -> DataFrame:
    """Compare two versions published under ``snapshots``; write every changed row and count them per key."""

    def tables(version: str) -> School:
        return School(**{t: snapshot.read_version(spark, snapshots, version, t, s) for t, s in SCHOOL_SCHEMAS.items()})

    folder = run_folder(spark, "version_changes")
    return versions.version_changes(tables(before), tables(after), lambda df, name: write_and_read(df, f"{folder}/{name}"))


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "check_columns",
    "check_primary_keys",
    "check_foreign_keys",
    "integrity_summary",
    "ingest_school_tables",
    "purge_unused_courses",
    "load_school_database",
    "rebuild_counters",
    "publish_snapshot",
)
