"""Declared schemas and column rules of the seven school tables.

Strings keep ``StringType`` (no ``CharType``, which pads on read); counts are
``IntegerType``; scores are doubles and money is ``decimal(8,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(8, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHOOL_SCHEMAS: dict[str, StructType] = {
    "student": _schema(
        ("stu_id", StringType()),
        ("stu_name", StringType()),
        ("sex", StringType()),
        ("birth_date", DateType()),
        ("id_card", StringType()),
        ("dorm_id", StringType()),
    ),
    "dormitory": _schema(
        ("dorm_id", StringType()),
        ("capacity", IntegerType()),
        ("residents", IntegerType()),
        ("sex_limit", StringType()),
    ),
    "employee": _schema(
        ("emp_id", StringType()),
        ("emp_name", StringType()),
        ("category", StringType()),
        ("birth_date", DateType()),
        ("id_card", StringType()),
        ("sex", StringType()),
        ("title", StringType()),
    ),
    "course": _schema(
        ("course_id", StringType()),
        ("course_name", StringType()),
        ("class_hours", IntegerType()),
    ),
    "class_section": _schema(
        ("class_id", StringType()),
        ("teacher_id", StringType()),
        ("semester", StringType()),
        ("start_time", StringType()),
        ("end_time", StringType()),
        ("room", StringType()),
        ("headcount", IntegerType()),
        ("evaluation", StringType()),
        ("course_id", StringType()),
    ),
    "exam_score": _schema(
        ("course_id", StringType()),
        ("stu_id", StringType()),
        ("score", DoubleType()),
    ),
    "salary": _schema(
        ("emp_id", StringType()),
        ("salary_month", DateType()),
        ("base_pay", MONEY),
        ("hourly_pay", MONEY),
        ("tax", MONEY),
        ("net_pay", MONEY),
    ),
}

SCHOOL_TABLES: tuple[str, ...] = tuple(SCHOOL_SCHEMAS)

REQUEST_SCHEMAS: dict[str, StructType] = {
    "inquiries": _schema(
        ("seq", LongType()),
        ("called_at", TimestampType()),
        ("routine", StringType()),
        ("person_id", StringType()),
        ("id_card", StringType()),
        ("class_id", StringType()),
        ("pay_month", DateType()),
    ),
    "class_requests": _schema(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("action", StringType()),
        ("stu_id", StringType()),
        ("class_id", StringType()),
        ("from_class_id", StringType()),
    ),
    "dorm_requests": _schema(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("stu_id", StringType()),
        ("dorm_id", StringType()),
    ),
    "section_requests": _schema(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("class_id", StringType()),
        ("teacher_id", StringType()),
        ("course_id", StringType()),
        ("semester", StringType()),
        ("start_time", StringType()),
        ("end_time", StringType()),
        ("room", StringType()),
    ),
    "admissions": _schema(
        ("seq", LongType()),
        ("admitted_at", TimestampType()),
        ("stu_id", StringType()),
        ("stu_name", StringType()),
        ("sex", StringType()),
        ("birth_date", DateType()),
        ("id_card", StringType()),
        ("dorm_id", StringType()),
    ),
}

ALL_SCHEMAS: dict[str, StructType] = {**SCHOOL_SCHEMAS, **REQUEST_SCHEMAS}

# Declared maximum length, in characters, of each string column.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "student": {"stu_id": 10, "stu_name": 8, "sex": 2, "id_card": 18, "dorm_id": 10},
    "dormitory": {"dorm_id": 10, "sex_limit": 2},
    "employee": {
        "emp_id": 10, "emp_name": 8, "category": 4, "id_card": 18, "sex": 2, "title": 8,
    },
    "course": {"course_id": 10, "course_name": 20},
    "class_section": {
        "class_id": 20, "teacher_id": 10, "semester": 10, "start_time": 20,
        "end_time": 20, "room": 6, "evaluation": 6, "course_id": 10,
    },
    "exam_score": {"course_id": 10, "stu_id": 10},
    "salary": {"emp_id": 10},
}

# Columns that must hold a value: each table's key column plus the section's
# teacher and course and the score's student.
REQUIRED: dict[str, tuple[str, ...]] = {
    "student": ("stu_id",),
    "dormitory": ("dorm_id",),
    "employee": ("emp_id",),
    "course": ("course_id",),
    "class_section": ("class_id", "teacher_id", "course_id"),
    "exam_score": ("course_id", "stu_id"),
    "salary": ("emp_id",),
}

# Numeric ranges: (column, lowest allowed, highest allowed or None).
RANGES: dict[str, tuple[tuple[str, float, float | None], ...]] = {
    "student": (),
    "dormitory": (("capacity", 0, None), ("residents", 0, None)),
    "employee": (),
    "course": (("class_hours", 0, None),),
    "class_section": (("headcount", 0, None),),
    "exam_score": (("score", 0, 100),),
    "salary": (
        ("base_pay", 0, None), ("hourly_pay", 0, None), ("tax", 0, None), ("net_pay", 0, None),
    ),
}

# Primary keys; salary has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "student": ("stu_id",),
    "dormitory": ("dorm_id",),
    "employee": ("emp_id",),
    "course": ("course_id",),
    "class_section": ("class_id",),
    "exam_score": ("course_id", "stu_id"),
}

# Foreign keys: name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS: dict[str, tuple[str, str, str, str]] = {
    "FK_contain": ("class_section", "course_id", "course", "course_id"),
    "FK_offer": ("class_section", "teacher_id", "employee", "emp_id"),
    "FK_ExamScore1": ("exam_score", "course_id", "course", "course_id"),
    "FK_ExamScore2": ("exam_score", "stu_id", "student", "stu_id"),
    "FK_pay": ("salary", "emp_id", "employee", "emp_id"),
    "FK_reside": ("student", "dorm_id", "dormitory", "dorm_id"),
}


def first_column(table: str) -> str:
    return SCHOOL_SCHEMAS[table].fieldNames()[0]
