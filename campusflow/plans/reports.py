"""Report and grade-analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import approx, grades, people, prediction, reports, sections, timetable
from campusflow.plans.common import class_requests, inquiries, school
from campusflow.sources.tables import scan_table, table_path


def course_average(spark: SparkSession, location: str) -> DataFrame:
    return reports.course_average(school(spark, location))


def people_roster(spark: SparkSession, location: str) -> DataFrame:
    return reports.people_roster(school(spark, location))


def female_students(spark: SparkSession, location: str) -> DataFrame:
    return reports.female_students(school(spark, location))


def students_by_sex(spark: SparkSession, location: str) -> DataFrame:
    return reports.students_by_sex(school(spark, location))


def average_age(spark: SparkSession, location: str) -> DataFrame:
    return reports.average_age(school(spark, location))


def honor_roll(spark: SparkSession, location: str) -> DataFrame:
    return reports.honor_roll(school(spark, location))


def transcript_scores(spark: SparkSession, location: str) -> DataFrame:
    return reports.transcript_scores(school(spark, location))


def course_teachers(spark: SparkSession, location: str) -> DataFrame:
    return reports.course_teachers(school(spark, location))


def section_roster(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    enrollment = spark.read.parquet(f"{location.rstrip('/')}/section_enrollment.parquet")
    return reports.section_roster(enrollment, db.class_section, db.student)


def transcripts_on_request(spark: SparkSession, location: str) -> DataFrame:
    db = school(spark, location)
    enrollment = spark.read.parquet(table_path(location, "section_enrollment"))
    requests = inquiries(spark, location, "score_summary", "stu_id")
    return reports.transcripts_on_request(
        requests, db.student, db.exam_score, db.course, enrollment, db.class_section, db.employee
    )


def all_section_exam_stats(spark: SparkSession, location: str) -> DataFrame:
    return grades.all_section_exam_stats(school(spark, location))


def grade_distribution(spark: SparkSession, location: str) -> DataFrame:
    return grades.grade_distribution(school(spark, location))


def course_pass_rates(spark: SparkSession, location: str) -> DataFrame:
    return grades.course_pass_rates(school(spark, location))


def score_summary(spark: SparkSession, location: str) -> DataFrame:
    return grades.score_summary(school(spark, location), inquiries(spark, location, "score_summary", "stu_id"))


def class_score(spark: SparkSession, location: str) -> DataFrame:
    return grades.class_score(school(spark, location), inquiries(spark, location, "class_score", "stu_id"))


def class_exam_stats(spark: SparkSession, location: str) -> DataFrame:
    return grades.class_exam_stats(school(spark, location), inquiries(spark, location, "exam_stats", "emp_id"))


def credits_passed(spark: SparkSession, location: str) -> DataFrame:
    return grades.credits_passed(school(spark, location))


def top_students_per_course(spark: SparkSession, location: str) -> DataFrame:
    return grades.top_students_per_course(school(spark, location))


def student_average_ranking(spark: SparkSession, location: str) -> DataFrame:
    return grades.student_average_ranking(school(spark, location))


def semester_offerings(spark: SparkSession, location: str) -> DataFrame:
    return sections.semester_offerings(school(spark, location))


def teaching_load(spark: SparkSession, location: str) -> DataFrame:
    return sections.teaching_load(school(spark, location))


def headcount_audit(spark: SparkSession, location: str) -> DataFrame:
    return sections.headcount_audit(school(spark, location))


def full_sections(spark: SparkSession, location: str) -> DataFrame:
    return sections.full_sections(school(spark, location))


def room_double_booking(spark: SparkSession, location: str) -> DataFrame:
    return sections.room_double_booking(school(spark, location))


def teacher_double_booking(spark: SparkSession, location: str) -> DataFrame:
    return sections.teacher_double_booking(school(spark, location))


def teacher_evaluations(spark: SparkSession, location: str) -> DataFrame:
    return sections.teacher_evaluations(school(spark, location))


def duplicate_course_names(spark: SparkSession, location: str) -> DataFrame:
    return sections.duplicate_course_names(school(spark, location))


def section_demand(spark: SparkSession, location: str) -> DataFrame:
    return sections.section_demand(school(spark, location), scan_table(spark, location, "class_requests"))


def id_card_validation(spark: SparkSession, location: str) -> DataFrame:
    return people.id_card_validation(school(spark, location))


def shared_id_cards(spark: SparkSession, location: str) -> DataFrame:
    return people.shared_id_cards(school(spark, location))


def duplicate_person_groups(spark: SparkSession, location: str) -> DataFrame:
    return people.duplicate_person_groups(school(spark, location))


def inquiry_identity_failures(spark: SparkSession, location: str) -> DataFrame:
    return people.inquiry_identity_failures(school(spark, location), scan_table(spark, location, "inquiries"))


def approx_distinct_students_per_course(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_students_per_course(scan_table(spark, location, "exam_score"))


def approx_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_score_quantiles(scan_table(spark, location, "exam_score"))


def approx_daily_active_inquirers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_daily_active_inquirers(scan_table(spark, location, "inquiries"))


def heavy_sections_approx(spark: SparkSession, location: str) -> DataFrame:
    return approx.heavy_sections_approx(class_requests(spark, location, "enroll"))


def timetable_clashes(spark: SparkSession, location: str) -> DataFrame:
    enrollment = spark.read.parquet(table_path(location, "section_enrollment"))
    return timetable.timetable_clashes(scan_table(spark, location, "class_section"), enrollment)


def predict_scores(spark: SparkSession, location: str) -> DataFrame:
    return prediction.predict_scores(scan_table(spark, location, "exam_score"))


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "course_average",
    "people_roster",
    "female_students",
    "students_by_sex",
    "average_age",
    "honor_roll",
    "transcript_scores",
    "course_teachers",
    "section_roster",
    "transcripts_on_request",
    "all_section_exam_stats",
    "grade_distribution",
    "course_pass_rates",
    "score_summary",
    "class_score",
    "class_exam_stats",
    "credits_passed",
    "top_students_per_course",
    "student_average_ranking",
    "semester_offerings",
    "teaching_load",
    "headcount_audit",
    "full_sections",
    "room_double_booking",
    "teacher_double_booking",
    "teacher_evaluations",
    "duplicate_course_names",
    "section_demand",
    "id_card_validation",
    "shared_id_cards",
    "duplicate_person_groups",
    "inquiry_identity_failures",
    "approx_distinct_students_per_course",
    "approx_score_quantiles",
    "approx_daily_active_inquirers",
    "heavy_sections_approx",
    "timetable_clashes",
    "predict_scores",
)
